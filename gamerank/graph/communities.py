"""Community detection: find groups of players who mostly play each other.

Implements a parallel version of the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008):
each vertex joins the neighbouring community with the highest modularity gain, and the communities then
become the vertices of the next level. Modularity discounts the games expected from vertex degrees alone,
so a bot that plays everyone does not pull all players into one community.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, try_divide, when, xxhash64

from gamerank.graph.adjacency import open_adjacency, with_self_loops
from gamerank.graph.blocks import Block, PackedAdjacency, make_column_sender
from gamerank.graph.components import name_groups_by_min_member
from gamerank.graph.model import symmetrize_edges, assign_player_ids
from gamerank.operators.games import filter_two_player_games
from gamerank.plans.packing import Arrays, register_pickle_by_value
from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize
from gamerank.plans.skew import lookup_join, with_group_aggregates

register_pickle_by_value(__name__)

# Only a sample of vertices may move per iteration; otherwise neighbours would keep swapping communities.
_MOVE_PROBABILITY_PERCENT = 70
# Smallest modularity gain that counts as an improvement. Modularity is at most 1.
_MIN_MODULARITY_GAIN = 1e-3


def _sum_games(edges: DataFrame) -> MaterializedFrame:
    weighted_edges = edges.groupBy("src", "dst").agg(
        coalesce(F.sum("games"), lit(0)).alias("games")
    )
    return materialize(weighted_edges, {"total": F.sum("games")})


def _aggregate_neighbor_labels(block: Block, heard: Arrays) -> Arrays:
    """Aggregate incoming messages by `dst` and `label`, sorted in that order.

    `games` excludes self-loops, `with_own_games` includes them, and `is_own` marks the vertex's current label.
    """
    dst, games, is_loop = (
        block.edges[column] for column in ("dst", "games", "is_loop")
    )
    unique_labels, label_index = np.unique(heard["label"], return_inverse=True)
    group_keys = dst.astype(np.int64) * len(unique_labels) + label_index
    order = np.argsort(group_keys)
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    return {
        **{
            name: values[order[group_starts]]
            for name, values in {"dst": dst, **heard}.items()
        },
        "games": np.add.reduceat(np.where(is_loop, 0, games)[order], group_starts),
        "with_own_games": np.add.reduceat(games[order], group_starts),
        "is_own": np.logical_or.reduceat(is_loop[order], group_starts),
    }


def _select_best_labels(
    resolution: float,
    least_share: float,
    total: int,
    block: Block,
    _: Arrays,
    heard: Arrays,
) -> tuple[Arrays, Arrays]:
    """Select each vertex's highest-gain label as `wanted`. Ties go to the current label, then to the largest."""
    candidates = _aggregate_neighbor_labels(block, heard)
    degrees = block.total(block.edges["games"]).astype(np.int64)
    dst, label, games, volume, is_own = (
        candidates[name] for name in ("dst", "label", "games", "volume", "is_own")
    )
    degree = degrees[dst]
    group_starts = np.flatnonzero(np.diff(dst, prepend=-1))
    expected_rate = resolution * degree / total
    gain = np.where(
        is_own | (games >= least_share * degree),
        games - expected_rate * (volume - is_own * degree),
        -np.inf,
    )
    max_gain = np.maximum.reduceat(gain, group_starts)
    best_index = np.maximum.reduceat(
        np.where(gain == max_gain[dst], np.arange(len(dst)), 0), group_starts
    )
    moves = {
        "id": block.ids,
        "label": label[is_own],
        "wanted": np.where(gain[is_own] == max_gain, label[is_own], label[best_index]),
        "degree": degrees,
        "surplus": (candidates["with_own_games"] - expected_rate * volume)[is_own],
        "promise": max_gain - gain[is_own],
    }
    return moves, {}


def _relabel_edges(block: Block, own: Arrays, heard: Arrays) -> tuple[Arrays, Arrays]:
    """Replace both endpoints of each edge with their community labels."""
    by_label = _aggregate_neighbor_labels(block, heard)
    return {
        "src": by_label["label"],
        "dst": own["label"][by_label["dst"]],
        "games": by_label["with_own_games"],
    }, {}


def _count_community_games(
    block: Block, own: Arrays, heard: Arrays
) -> tuple[Arrays, Arrays]:
    """Count each vertex's total `games` and those played `inside` its community."""
    games = block.edges["games"]
    is_inside = heard["label"] == own["label"][block.edges["dst"]]
    counts = {
        "games": block.total(games).astype(np.int64),
        "inside": block.total(games * is_inside).astype(np.int64),
    }
    return {"id": block.ids, **own, **counts}, {}


def _run_local_moving(
    edges: MaterializedFrame,
    adjacency: PackedAdjacency,
    resolution: float,
    least_share: float,
) -> tuple[MaterializedFrame, float]:
    """Run the Louvain local moving phase and return each vertex's `label` and the resulting modularity.

    `edges` must be symmetric and include self-loops. Iteration stops when the expected gain becomes negligible.
    A vertex's `degree` is its game count, and a community's `volume` is the sum of its vertices' degrees.
    """
    total = edges.metrics["total"] or 1
    state = edges.frame.groupBy(col("src").alias("id")).agg(
        F.sum("games").alias("volume")
    )
    state = state.withColumn("label", col("id"))
    send_labels = make_column_sender("label", "volume", keep=False)
    select_labels = partial(_select_best_labels, resolution, least_share, total)
    schema = "id bigint, label bigint, wanted bigint, degree bigint, surplus double, promise double"
    metrics = {
        "modularity": F.sum("surplus") / total,
        "promise": 2 * F.sum("promise") / total,
    }

    best_labels = None
    best_modularity = -math.inf
    stalled_iterations = 0
    for iteration in itertools.count():
        moves = materialize(
            adjacency.run(state, send_labels, [select_labels], schema), metrics
        )
        modularity, potential_gain = (moves.metrics[name] or 0.0 for name in metrics)
        stalled_iterations = (
            0
            if modularity >= best_modularity + _MIN_MODULARITY_GAIN
            else stalled_iterations + 1
        )
        if modularity > best_modularity:
            best_labels = moves.select("id", "label")
            best_modularity = modularity
        # Simultaneous moves can cancel out, so retry a stalled iteration while the potential gain is large enough.
        if (
            potential_gain * (1 - _MOVE_PROBABILITY_PERCENT / 100) ** stalled_iterations
            < _MIN_MODULARITY_GAIN
        ):
            return best_labels, best_modularity
        may_move = (
            pmod(xxhash64("id", lit(iteration)), lit(100)) < _MOVE_PROBABILITY_PERCENT
        )
        label = when(may_move, col("wanted")).otherwise(col("label")).alias("label")
        updated = with_group_aggregates(
            moves.select("id", label, "degree"), ["label"], {"volume": F.sum("degree")}
        )
        state = updated.drop("degree")


def _merge_communities(
    edges: MaterializedFrame,
    player_adjacency: PackedAdjacency,
    resolution: float,
    merging_share: float,
) -> MaterializedFrame:
    """Return each player's `label` at the last Louvain level that improves modularity."""
    labels, modularity = _run_local_moving(edges, player_adjacency, resolution, 0.0)
    while True:
        community_edges = player_adjacency.run(
            labels.frame,
            make_column_sender("label"),
            [_relabel_edges],
            "src bigint, dst bigint, games bigint",
        )
        with open_adjacency(
            merged_edges := _sum_games(community_edges), packed=True
        ) as community_adjacency:
            parents, merged_modularity = _run_local_moving(
                merged_edges, community_adjacency, resolution, merging_share
            )
        if merged_modularity < modularity + _MIN_MODULARITY_GAIN:
            return labels
        parents = parents.select(col("id").alias("label"), col("label").alias("parent"))
        labels = materialize(
            lookup_join(labels, parents, ["label"]).select(
                "id", col("parent").alias("label")
            )
        )
        modularity = merged_modularity


@frees_scratch
def find_communities(
    games: DataFrame, resolution: float = 1.0, merging_share: float = 0.1
) -> DataFrame:
    """Assign each player a `community`, identified by its smallest member name, using games of every kind.

    `inside_share` is the fraction of the members' games played within the community. Communities merge level by
    level while modularity improves, but one joins another only if it plays at least `merging_share` of its games
    against it: on a large graph, modularity alone would merge barely connected communities. A higher
    `resolution` produces smaller communities.
    """
    vertices, id_fn = assign_player_ids(games)
    game_edges = filter_two_player_games(games).select(
        id_fn(col("white")).alias("src"), id_fn(col("black")).alias("dst")
    )
    player_edges = _sum_games(
        with_self_loops(
            symmetrize_edges(game_edges).withColumn("games", lit(1)), vertices
        )
    )
    with open_adjacency(player_edges, packed=True) as adjacency:
        labels = _merge_communities(player_edges, adjacency, resolution, merging_share)
        schema = "id bigint, label bigint, games bigint, inside bigint"
        members = materialize(
            adjacency.run(
                labels.frame,
                make_column_sender("label"),
                [_count_community_games],
                schema,
            )
        ).frame
    communities = name_groups_by_min_member(
        vertices,
        members,
        "community",
        all_games=F.sum("games"),
        inside_games=F.sum("inside"),
    )
    inside_share = coalesce(try_divide("inside_games", "all_games"), lit(0.0))
    return communities.select(
        "name", "community", "members", inside_share.alias("inside_share")
    )
