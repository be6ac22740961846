"""Sessionization: group each player's games into sessions based on the gap between consecutive start times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, timestamp_seconds, when

from gamerank.operators.games import seats, filter_timed_games

SESSION_GAP_SECONDS = 1800

_SPAN_BOUND_COLUMNS = ("first_start", "last_start")


def to_spans(player_games: DataFrame, *extra_counts: Column) -> DataFrame:
    """Pre-aggregate player games into spans with `name`, `first_start`, `last_start`, `games` and `extra_counts`.

    A player's games in the same half-hour bucket always share a session, giving at most 48 spans per player per day.
    """
    time_bucket = floor(col("start") / SESSION_GAP_SECONDS).alias("half_hour")
    spans = player_games.groupBy("name", time_bucket).agg(
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        count("*").alias("games"),
        *extra_counts,
    )
    return spans.drop("half_hour")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each player's overlapping or nearby spans into sessions numbered from 1, summing their count columns."""
    player_window = Window.partitionBy("name").orderBy(*_SPAN_BOUND_COLUMNS)
    previous_end = F.max("last_start").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_start") - previous_end <= SESSION_GAP_SECONDS
    count_columns = [
        column
        for column in spans.columns
        if column not in ("name", *_SPAN_BOUND_COLUMNS)
    ]
    return (
        spans.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(player_window))
        .groupBy("name", "session_no")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            *(F.sum(column).alias(column) for column in count_columns),
        )
    )


def with_timestamps(spans: DataFrame) -> DataFrame:
    """Convert span bounds from epoch seconds to timestamps."""
    return spans.withColumns(
        {bound: timestamp_seconds(bound) for bound in _SPAN_BOUND_COLUMNS}
    )


def player_sessions(games: DataFrame) -> DataFrame:
    """Return each player's sessions with their first and last start times, game count and win count."""
    spans = to_spans(
        seats(filter_timed_games(games)), count_if(col("points") == 1).alias("wins")
    )
    return with_timestamps(merge_spans(spans))
