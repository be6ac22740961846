"""The player graph: a vertex for every player, and an edge from the winner to the loser of every match."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from gamerank.functions.ids import player_id
from gamerank.operators.games import matches, loser_value, winner_value, players
from gamerank.plans.scratch import materialize
from gamerank.schema import ALL_GAMES

IdFunction = Callable[[Column], Column]

PUBLISHED_EDGE_COLUMNS = (
    "game_id",
    "src",
    "dst",
    "category",
    "winner",
    "white",
    "black",
)


@dataclass(frozen=True)
class PlayerGraph:
    """A directed multigraph of players and their matches.

    `vertices` have an `id` and a `name`; `edges` have `src` and `dst` ids plus the match columns.
    Parallel edges, self-loops and isolated vertices are all kept.
    """

    vertices: DataFrame
    edges: DataFrame

    @property
    def sparkSession(self) -> SparkSession:
        """The session of both DataFrames, named to match `DataFrame.sparkSession`."""
        return self.vertices.sparkSession

    def reverse(self) -> PlayerGraph:
        """Return the graph with every edge reversed."""
        return replace(
            self, edges=self.edges.withColumns({"src": col("dst"), "dst": col("src")})
        )

    def in_category(self, category: str) -> PlayerGraph:
        """Filter the edges to exactly this category, keeping all vertices."""
        return replace(self, edges=self.edges.where(col("category") == category))

    def arcs(self) -> DataFrame:
        """Return the distinct (`src`, `dst`) pairs, excluding self-loops."""
        return (
            self.edges.select("src", "dst").where(col("src") != col("dst")).distinct()
        )

    def rivalries(self) -> DataFrame:
        """Return how often `src` `won` and `lost` against `dst`, for each adjacent pair in both directions."""
        return sum_by_pair(self.edges, along={"won": lit(1)}, against={"lost": lit(1)})

    def attach(self, values: DataFrame) -> DataFrame:
        """Left join `values` to the vertices on `id`, then drop the join key."""
        return self.vertices.join(values, "id", "left").drop("id")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single scan; `forward` marks the original direction."""
    forward = col("forward")
    src = col("src")
    dst = col("dst")
    return edges.withColumn(
        "forward", explode(array(lit(True), lit(False)))
    ).withColumns(
        {
            "src": when(forward, src).otherwise(dst),
            "dst": when(forward, dst).otherwise(src),
        }
    )


def sum_by_pair(
    edges: DataFrame, along: Mapping[str, Column], against: Mapping[str, Column]
) -> DataFrame:
    """Return each adjacent pair in both directions, summing `along` over src -> dst and `against` over dst -> src.

    Each edge is shuffled once, keyed by its unordered pair, and the reverse row is added afterwards. A self-loop
    therefore produces two rows, whose sums add up to its total.
    """
    is_ascending = col("src") <= col("dst")
    sums, directed_sums = [], []
    for expressions, is_up in ((along, is_ascending), (against, ~is_ascending)):
        for name, value in expressions.items():
            sums.append(F.sum(when(is_up, value).otherwise(0)).alias(f"{name}_up"))
            sums.append(F.sum(when(~is_up, value).otherwise(0)).alias(f"{name}_down"))
            directed_sums.append(
                when(col("forward"), col(f"{name}_up"))
                .otherwise(col(f"{name}_down"))
                .alias(name)
            )
    pairs = edges.groupBy(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).agg(*sums)
    return symmetrize_edges(pairs).select("src", "dst", *directed_sums)


def with_player_id(names: DataFrame, id_fn: IdFunction = player_id) -> DataFrame:
    """Add an `id` column derived from `name`, using the published player id by default."""
    return names.withColumn("id", id_fn(col("name")))


def build_win_edges(
    decisive_games: DataFrame, id_fn: IdFunction = player_id
) -> DataFrame:
    """Turn each match into an edge by adding the winner's id as `src` and the loser's as `dst`."""
    return decisive_games.withColumns(
        {
            "src": id_fn(winner_value("white", "black")),
            "dst": id_fn(loser_value("white", "black")),
        }
    )


def build_published_graph(games: DataFrame, selector: str = ALL_GAMES) -> PlayerGraph:
    """Build the graph with the published player ids, which are stable across runs."""
    return PlayerGraph(
        with_player_id(players(games)), build_win_edges(matches(games, selector))
    )


def seeded_id(seed: int, by: Sequence[str] = ()) -> IdFunction:
    """Return a cheap, seeded hash function that maps a name and its `by` columns to a 64-bit id."""
    return lambda name: xxhash64(lit(seed), *by, name)


def assign_player_ids(
    games: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, IdFunction]:
    """Return the materialized vertices of `games` and a function that maps a name to its id without a join.

    Ids are checked for uniqueness. On a hash collision, the next seed is tried.
    """
    for seed in itertools.count():
        id_fn = seeded_id(seed, by)
        vertices = with_player_id(players(games, by), id_fn)
        with_id_counts = vertices.withColumn(
            "holders", count("*").over(Window.partitionBy("id"))
        )
        materialized = materialize(
            with_id_counts, {"shared": count_if(col("holders") > 1)}
        )
        if not materialized.metrics["shared"]:
            return materialized.frame.drop("holders"), id_fn


def build_player_graph(
    games: DataFrame, selector: str = ALL_GAMES, by: Sequence[str] = ()
) -> PlayerGraph:
    """Build the graph used for computation. `selector` filters edges only: every player in `games` is a vertex.

    With `by`, each group of games forms a disjoint subgraph with its own vertices.
    """
    vertices, id_fn = assign_player_ids(games, by)
    return PlayerGraph(vertices, build_win_edges(matches(games, selector), id_fn))
