"""Shortest paths and reachability in the player graph."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from gamerank.graph.adjacency import (
    is_self_loop,
    open_adjacency,
    self_loop_value,
    with_self_loops,
)
from gamerank.graph.model import PlayerGraph
from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize
from gamerank.plans.skew import (
    Salting,
    estimate_usable_cores,
    lookup_join,
    may_be_skewed,
)
from gamerank.session import job_settings, bind_to_job_session

# 2^11 registers per sketch give a standard error of about 2%.
_SKETCH_PRECISION = 11
# A task holds this many players' sketches, and merges the partial sketches of an eighth as many players.
_SKETCHES_PER_TASK = 200_000
_MERGING_TASKS = 8
# Each hop reads the visited set twice, doubling the query plan, so truncate the lineage every few hops.
_HOPS_PER_CHECKPOINT = 3


def _expand_frontier(
    edges: MaterializedFrame, frontier: DataFrame, distance: int
) -> MaterializedFrame:
    """Return the BFS `frontier` at `distance` plus the players within `_HOPS_PER_CHECKPOINT` more hops.

    Each hop sends messages only from the vertices discovered in the previous hop.
    """
    reached = frontier
    with open_adjacency(edges) as adjacency:
        for hop in range(distance, distance + _HOPS_PER_CHECKPOINT):
            messages = adjacency.send(reached.where(col("distance") == hop))
            neighbors = messages.select(
                col("dst").alias("id"), (col("distance") + 1).alias("distance")
            )
            reached = (
                reached.unionByName(neighbors)
                .groupBy("id")
                .agg(F.min("distance").alias("distance"))
            )
        return materialize(reached, {"farthest": F.max("distance")})


@frees_scratch
def distance_to_champion(graph: PlayerGraph) -> DataFrame:
    """Return the shortest path `distance`, in wins, from each player to the player with the most wins.

    `via` is the next player on that path. Both are null if no path exists.
    """
    win_counts = graph.edges.groupBy(col("src").alias("id")).count()
    champion_ids = [
        row.id
        for row in graph.vertices.join(win_counts, "id", "left")
        .orderBy(desc("count"), "name")
        .take(1)
    ]
    is_champion = col("id").isin(champion_ids)

    # Run BFS from the champion on the reversed graph, keeping only the edges to unvisited players.
    all_edges = remaining_edges = materialize(graph.reverse().arcs())
    visited = frontier = graph.vertices.where(is_champion).select(
        "id", lit(0).alias("distance")
    )
    for depth in itertools.count(0, _HOPS_PER_CHECKPOINT):
        reached = _expand_frontier(remaining_edges, frontier, depth)
        visited = visited.unionByName(reached.frame.where(col("distance") > depth))
        if reached.metrics["farthest"] != depth + _HOPS_PER_CHECKPOINT:
            break
        frontier = reached.frame.where(col("distance") == reached.metrics["farthest"])
        edges_with_distance = lookup_join(
            remaining_edges, reached.select(col("id").alias("dst"), "distance"), ["dst"]
        )
        remaining_edges = materialize(
            edges_with_distance.where(col("distance").isNull()).select("src", "dst")
        )

    next_hop = F.min(struct("distance", "name"))
    distance = when(is_champion, 0).otherwise(col("distance"))
    shortest_paths = (
        lookup_join(
            all_edges,
            visited.join(graph.vertices, "id").withColumnRenamed("id", "src"),
            ["src"],
            "inner",
        )
        .groupBy(col("dst").alias("id"))
        .agg(
            (next_hop["distance"] + 1).alias("distance"), next_hop["name"].alias("via")
        )
        .where(~is_champion)
    )
    return graph.vertices.join(shortest_paths, "id", "left").select(
        "name", distance.alias("distance"), "via"
    )


@contextmanager
def _sketch_merge_context(
    edges: MaterializedFrame, players: int
) -> Iterator[Callable[..., DataFrame]]:
    """Yield an equivalent of `Adjacency.gather` tuned for large values such as sketches.

    Each edge partition shuffles one sketch per destination, so use only as many partitions as cores and memory
    require. Partitions are sorted by `dst`, so sketches merge in a streaming aggregation without an external sort.
    This costs a second shuffle per hop, which is not worthwhile for a small graph.
    """
    if not may_be_skewed(edges.frame.sparkSession, edges.rows):
        with open_adjacency(edges) as adjacency:
            yield adjacency.gather
        return
    num_partitions = max(
        estimate_usable_cores(edges), math.ceil(players / _SKETCHES_PER_TASK)
    )
    merge_conf = {
        "spark.sql.execution.useObjectHashAggregateExec": "false",
        "spark.sql.shuffle.partitions": str(num_partitions * _MERGING_TASKS),
    }
    with job_settings(edges.frame.sparkSession, merge_conf):
        salting = Salting(edges.frame, ["src"], edges.rows)
        partitioned_edges = (
            salting.spread(edges.frame)
            .repartition(num_partitions, *salting.join_keys)
            .sortWithinPartitions("dst")
        )

        def gather(values: DataFrame, *aggregates: Column) -> DataFrame:
            salted_values = salting.copy(
                values.withColumnRenamed("id", "src")
            ).repartition(num_partitions, *salting.join_keys)
            messages = partitioned_edges.join(
                salted_values.hint("shuffle_hash"), salting.join_keys
            )
            return messages.groupBy(col("dst").alias("id")).agg(*aggregates)

        try:
            bind_to_job_session(partitioned_edges).persist().write.format("noop").mode(
                "overwrite"
            ).save()
            yield gather
        finally:
            partitioned_edges.unpersist()


@frees_scratch
def approximate_reach(graph: PlayerGraph, hops: int = 3) -> DataFrame:
    """Estimate how many players each player reaches within 1, 2, ... `hops` wins, including themselves.

    The one-hop count is exact. Further hops merge the HyperLogLog sketches of each player's defeated opponents
    (Boldi, Rosa and Vigna, "HyperANF", 2011), so the work per hop is linear in the number of edges.
    """
    reversed_edges = materialize(
        with_self_loops(graph.reverse().arcs(), graph.vertices),
        {"players": count_if(is_self_loop())},
    )
    with _sketch_merge_context(
        reversed_edges, reversed_edges.metrics["players"]
    ) as gather:
        state = gather(
            graph.vertices.select("id"),
            count("*").alias("reach_1"),
            hll_sketch_agg("src", _SKETCH_PRECISION).alias("sketch"),
        )
        for hop in range(2, hops + 1):
            previous_columns = [
                f"reach_{previous_hop}" for previous_hop in range(1, hop)
            ]
            state = gather(
                state,
                *(self_loop_value(column).alias(column) for column in previous_columns),
                hll_union_agg("sketch").alias("sketch"),
            ).withColumn(
                f"reach_{hop}",
                greatest(previous_columns[-1], hll_sketch_estimate("sketch")),
            )
        return materialize(graph.attach(state.drop("sketch"))).frame
