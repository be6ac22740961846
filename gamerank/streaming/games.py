"""Streaming jobs that maintain tables based on the latest revision of each live game."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from gamerank.graph.model import PlayerGraph, assign_player_ids
from gamerank.graph.pagerank import DEFAULT_ITERATIONS
from gamerank.operators.games import (
    OUTCOME_POINTS,
    matches,
    loser_value,
    winner_value,
    filter_games_with_result,
    seats,
)
from gamerank.operators.versions import (
    DELIVERY_ORDER,
    GameStore,
    is_later_than,
    get_latest_deliveries,
)
from gamerank.plans.scratch import scratch_scope, materialize
from gamerank.ranking.scores import rank_graph
from gamerank.schema import (
    INNER_SCORE,
    OUTER_SCORE,
    RANKING_COLUMNS,
    build_string_schema,
)
from gamerank.sinks.keyed import DELETED_COLUMN, KeyedTable
from gamerank.sources.tables import TAGS_SCHEMA
from gamerank.streaming.base import UpsertJob

_VERSION_SCHEMA = "site string, delivery_id bigint, revision int"


class CurrentGames(UpsertJob):
    """Keeps one row per game: the highest revision, with ties broken by the latest delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._games = KeyedTable(
            spark, f"{folder}/games", f"{_VERSION_SCHEMA}, {TAGS_SCHEMA}", ["site"]
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return feed.drop("received_at")

    def apply(self, changes: DataFrame, version: int) -> None:
        existing = self._games.read_matching(changes, before=version)
        previous = existing.select("site", struct(*DELIVERY_ORDER).alias("replaced"))
        candidates = get_latest_deliveries(changes).join(previous, "site", "left")
        self._games.upsert(candidates.where(is_later_than(col("replaced"))), version)

    def result(self) -> DataFrame:
        return self._games.read()


class PlayerOutcomeCounts(UpsertJob):
    """Counts each player's games, wins, draws and losses. A correction retracts the revision it replaces."""

    _OUTCOME = ("white", "black", "result")
    _COUNTS = ("games", *OUTCOME_POINTS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        outcome_schema = build_string_schema(self._OUTCOME)
        counts_schema = ", ".join(f"{column} bigint" for column in self._COUNTS)
        self._counted = KeyedTable(
            spark, f"{folder}/counted", f"{_VERSION_SCHEMA}, {outcome_schema}", ["site"]
        )
        self._tallies = KeyedTable(
            spark, f"{folder}/tallies", f"name string, {counts_schema}", ["name"]
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return feed.select("site", *DELIVERY_ORDER, *self._OUTCOME)

    def apply(self, changes: DataFrame, version: int) -> None:
        latest = get_latest_deliveries(changes, self._OUTCOME)
        existing_games = self._counted.read_matching(changes, before=version)
        previous = existing_games.select(
            "site", struct(*DELIVERY_ORDER, *self._OUTCOME).alias("replaced")
        )
        updates = materialize(
            latest.join(previous, "site", "left").where(is_later_than(col("replaced")))
        ).frame

        deltas = self._tally(updates, 1).unionByName(
            self._tally(updates.select("replaced.*"), -1)
        )
        old_counts = self._tallies.read_matching(deltas, before=version)
        new_counts = (
            old_counts.unionByName(deltas)
            .groupBy("name")
            .agg(*(F.sum(c).alias(c) for c in self._COUNTS))
        )
        self._tallies.upsert(
            new_counts.withColumn(DELETED_COLUMN, col("games") == 0), version
        )
        self._counted.upsert(updates, version)

    def result(self) -> DataFrame:
        return self._tallies.read()

    def _tally(self, games: DataFrame, sign: int) -> DataFrame:
        """Return count deltas for each player in each game. A negative `sign` produces retractions."""

        def delta_if(condition: Column) -> Column:
            return when(condition, sign).otherwise(0).cast("long")

        outcome_deltas = (
            delta_if(col("points") == points).alias(name)
            for name, points in OUTCOME_POINTS.items()
        )
        player_games = seats(filter_games_with_result(games.select(*self._OUTCOME)))
        return player_games.select(
            "name", lit(sign).cast("long").alias("games"), *outcome_deltas
        )


class LiveRanking(UpsertJob):
    """Ranks players using the archived games plus the live games and corrections delivered so far.

    Each micro-batch only updates the stored win counts of the affected player pairs. Players are ranked once
    the stream has caught up. Each ranking is written as a new version, so readers always see a complete snapshot.
    """

    _PAIR, _COUNTS = ("name", "beaten"), ("wins", "seats")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        iterations: int = DEFAULT_ITERATIONS,
    ):
        super().__init__(spark, folder)
        self._iterations = iterations
        self._games = GameStore(spark, f"{folder}/games", RANKING_COLUMNS)
        pairs_schema = f"{build_string_schema(self._PAIR)}, wins bigint, seats bigint"
        ranking_schema = f"name string, {INNER_SCORE} double, {OUTER_SCORE} double"
        self._pairs = KeyedTable(spark, f"{folder}/pairs", pairs_schema, self._PAIR)
        self._ranking = KeyedTable(spark, f"{folder}/ranking", ranking_schema, ["name"])
        self._games.load_archive(archive)
        self._pairs.replace(
            self._summed(self._counts(self._games.games(), 1)), version=0
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return feed.select("site", *DELIVERY_ORDER, *RANKING_COLUMNS)

    def apply(self, changes: DataFrame, version: int) -> None:
        # Version 0 is reserved for the archive.
        version += 1
        updates = materialize(self._games.news(changes, before=version)).frame
        deltas = self._counts(updates, 1).unionByName(
            self._counts(updates.select("replaced.*"), -1)
        )
        deltas = materialize(self._summed(deltas)).frame
        old_counts = self._pairs.read_matching(deltas, before=version).join(
            deltas, list(self._PAIR), "left_semi"
        )
        new_counts = self._summed(old_counts.unionByName(deltas))
        self._pairs.upsert(
            new_counts.withColumn(DELETED_COLUMN, greatest(*self._COUNTS) == 0), version
        )
        self._games.write(updates, version)

    def follow(self, feed: DataFrame, every: str | None = None) -> None:
        sleep_ms = self.spark.sql(
            "SELECT unix_millis(timestamp_millis(0) + CAST(? AS INTERVAL))", [every]
        ).first()[0]
        while True:
            super().follow(feed)
            self.publish()
            if every is None:
                return
            time.sleep(sleep_ms / 1000)

    def publish(self) -> None:
        """Recompute the ranking from the stored counts, unless it is already up to date."""
        version = self._pairs.next_version() - 1
        if version < self._ranking.next_version():
            return
        with scratch_scope(self.spark):
            pairs = self._pairs.read().withColumns(
                {"white": col("name"), "black": col("beaten")}
            )
            vertices, to_id = assign_player_ids(pairs.where(col("seats") > 0))
            edges = pairs.select(
                to_id(col("name")).alias("src"),
                to_id(col("beaten")).alias("dst"),
                "wins",
            )
            self._ranking.replace(
                rank_graph(PlayerGraph(vertices, edges), self._iterations, col("wins")),
                version,
            )

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _counts(self, games: DataFrame, sign: int) -> DataFrame:
        """Return signed `wins` deltas keyed by (winner, loser) and `seats` deltas keyed by (player, player)."""
        games = games.select(*RANKING_COLUMNS)
        delta = lit(sign)
        zero = lit(0)
        win_deltas = matches(games).select(
            winner_value("white", "black"), loser_value("white", "black"), delta, zero
        )
        return win_deltas.union(seats(games).select("name", "name", zero, delta)).toDF(
            *self._PAIR, *self._COUNTS
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._PAIR).agg(
            *(F.sum(column).alias(column) for column in self._COUNTS)
        )
