"""Live activity tables, built from the first revision of each game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gamerank.analytics.sessions import (
    SESSION_GAP_SECONDS,
    merge_spans,
    to_spans,
    with_timestamps,
)
from gamerank.operators.games import (
    seats,
    filter_standard_games,
    filter_two_player_games,
)
from gamerank.session import settings
from gamerank.sinks.keyed import DELETED_COLUMN, KeyedTable
from gamerank.streaming.base import AppendJob, UpsertJob, filter_initial_deliveries

_HOUR_SECONDS = 3600
LATE_AFTER_SECONDS = 2 * _HOUR_SECONDS
REMATCH_SECONDS = 900

# RocksDB preallocates megabytes of disk even for an empty state store, and the rematch query uses seven per partition.
_DISABLE_FALLOCATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}


class HourlyActivity(UpsertJob):
    """Counts games per start hour and standard category, and how many of them were first delivered late."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "hour_start timestamp, category string, games bigint, late_games bigint"
        )
        self._hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["hour_start", "category"]
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        hour_start = col("start") - pmod("start", lit(_HOUR_SECONDS))
        is_on_time = col("received_at") <= timestamp_seconds(
            hour_start + LATE_AFTER_SECONDS
        )
        # A game is no longer late if an earlier delivery of it arrives out of order. The total and on-time
        # counts only increase, so computing the late count as their difference avoids retractions.
        labels = when(is_on_time, lit(["seen", "on time"])).otherwise(lit(["seen"]))
        total_count, on_time_count = (
            count_if(col("mark") == label) for label in ("seen", "on time")
        )
        labeled_games = filter_standard_games(filter_initial_deliveries(feed)).select(
            timestamp_seconds(hour_start).alias("hour_start"),
            "category",
            "site",
            explode(labels).alias("mark"),
        )
        by_hour = labeled_games.dropDuplicates().groupBy("hour_start", "category")
        return by_hour.agg(
            total_count.alias("games"),
            (total_count - on_time_count).alias("late_games"),
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        self._hours.upsert(changes, version)

    def result(self) -> DataFrame:
        return self._hours.read()


class LiveSessions(UpsertJob):
    """Sessionizes each player's games. Two sessions are merged when a late-arriving game closes the gap."""

    _KEYS = ["name", "first_start"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "name string, first_start bigint, last_start bigint, games bigint"
        self._sessions = KeyedTable(spark, f"{folder}/sessions", schema, self._KEYS)

    def changes(self, feed: DataFrame) -> DataFrame:
        return (
            seats(filter_initial_deliveries(feed))
            .select("name", "site", "start")
            .dropDuplicates()
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        min_start = changes.agg(F.min("start")).first()[0] or 0
        is_merge_candidate = col("last_start") >= min_start - SESSION_GAP_SECONDS
        existing = self._sessions.read_matching(changes, before=version).where(
            is_merge_candidate
        )
        merged = merge_spans(to_spans(changes).unionByName(existing))
        # Games are never removed, so a session with the same game count is unchanged.
        joined = merged.join(
            existing.select(*self._KEYS, col("games").alias("games_before")),
            self._KEYS,
            "full",
        )
        changed = joined.where(~col("games").eqNullSafe(col("games_before")))
        self._sessions.upsert(
            changed.withColumn(DELETED_COLUMN, col("games").isNull()), version
        )

    def result(self) -> DataFrame:
        return with_timestamps(self._sessions.read())


class Rematches(AppendJob):
    """Pairs games with their rematches: the same players, colours swapped, within fifteen minutes.

    Each pair is appended exactly once, as soon as both of its games have been delivered.
    """

    schema = "site string, rematch_site string, white string, black string, gap_seconds bigint"

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        with settings(self.spark, _DISABLE_FALLOCATE_CONF):
            return super().start(feed, every)

    def additions(self, feed: DataFrame) -> DataFrame:
        games = filter_two_player_games(filter_initial_deliveries(feed)).select(
            "site", "white", "black", "start"
        )
        # White's name sorts first in exactly one game of each pair, so each game enters only one side of the self-join.
        white_sorts_first = col("white") < col("black")
        # Adding a time bucket to the join key avoids skew when two players play each other very often,
        # and restricts each game's join candidates to games that are close in time.
        start = col("start")
        other_start = col("other_start")
        buckets = array(
            _time_bucket(start - REMATCH_SECONDS), _time_bucket(start + REMATCH_SECONDS)
        )
        left_games = (
            games.where(white_sorts_first)
            .dropDuplicates()
            .withColumn("period", explode(buckets))
        )
        swapped_games = games.where(~white_sorts_first).dropDuplicates()
        right_games = swapped_games.select(
            col("site").alias("other_site"),
            col("black").alias("white"),
            col("white").alias("black"),
            start.alias("other_start"),
            _time_bucket(start).alias("period"),
        )
        gap = F.abs(other_start - start)
        is_earlier = start < other_start
        return (
            left_games.join(right_games, ["white", "black", "period"])
            .where((col("site") != col("other_site")) & gap.between(1, REMATCH_SECONDS))
            .select(
                when(is_earlier, col("site"))
                .otherwise(col("other_site"))
                .alias("site"),
                when(is_earlier, col("other_site"))
                .otherwise(col("site"))
                .alias("rematch_site"),
                when(is_earlier, col("white")).otherwise(col("black")).alias("white"),
                when(is_earlier, col("black")).otherwise(col("white")).alias("black"),
                gap.alias("gap_seconds"),
            )
            .dropDuplicates()
        )


def _time_bucket(epoch_seconds: Column) -> Column:
    """Return the time bucket index, sized so the rematch window around a game's start spans exactly two buckets."""
    return floor(epoch_seconds / (2 * REMATCH_SECONDS)).cast("int")
