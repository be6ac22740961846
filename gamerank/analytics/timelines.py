"""Per-player time series: ratings, win streaks and recent form.

To avoid skew, no window partition holds all of a player's seats (player-game rows). Windows run either over daily
aggregates, which are bounded by the date range, or over `OrderedGroups`, which splits very active players across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    when,
)

from gamerank.operators.games import (
    filter_games_with_result,
    seats,
    side_name,
    filter_standard_games,
    filter_timed_games,
)
from gamerank.plans.ordering import MAX_LOOKBACK_ROWS, OrderedGroups
from gamerank.plans.scratch import frees_scratch, materialize

_TIMELINE_SORT_COLUMNS = ("start", "game_id", "is_black")


def rating_history(games: DataFrame) -> DataFrame:
    """Compute each player's first, last, lowest and highest rating per day and category.

    `rating_change` is the change in `last_rating` since the player's previous day with a rating in that category.
    """
    sortable_rating = struct(*_TIMELINE_SORT_COLUMNS, "rating")
    daily_ratings = (
        seats(filter_timed_games(filter_standard_games(games)))
        .where(col("rating").isNotNull())
        .groupBy("name", "category", "play_date")
        .agg(
            count("*").alias("games"),
            F.min(sortable_rating)["rating"].alias("first_rating"),
            F.max(sortable_rating)["rating"].alias("last_rating"),
            F.min("rating").alias("low_rating"),
            F.max("rating").alias("high_rating"),
        )
    )
    previous_rating = lag("last_rating").over(
        Window.partitionBy("name", "category").orderBy("play_date")
    )
    return daily_ratings.withColumn(
        "rating_change", col("last_rating") - previous_rating
    )


@frees_scratch
def backfill_ratings(games: DataFrame) -> DataFrame:
    """For each seat with no valid rating, return the player's latest rating from an earlier game in that category."""
    timed_seats = seats(filter_timed_games(filter_standard_games(games))).select(
        "name",
        "category",
        *_TIMELINE_SORT_COLUMNS,
        "rating",
        col("rating").isNotNull().alias("is_rated"),
    )
    # Unrated seats sort first within a second, so they are filled only from games that started strictly earlier.
    timelines = OrderedGroups(
        materialize(timed_seats),
        ["name", "category"],
        ["start", "is_rated", "game_id", "is_black"],
    )
    forward_filled = timelines.running(
        maxima={
            "known": when(col("is_rated"), struct(*_TIMELINE_SORT_COLUMNS, "rating"))
        }
    )
    return forward_filled.where(~col("is_rated")).select(
        "game_id",
        side_name().alias("side"),
        "name",
        "known.rating",
        col("known.game_id").alias("from_game_id"),
    )


def _result_timelines(games: DataFrame) -> OrderedGroups:
    results = seats(filter_timed_games(filter_games_with_result(games))).select(
        "name", *_TIMELINE_SORT_COLUMNS, "points"
    )
    return OrderedGroups(materialize(results), ["name"], _TIMELINE_SORT_COLUMNS)


@frees_scratch
def streaks(games: DataFrame) -> DataFrame:
    """Compute each player's longest win streak, its start time, and their current win streak."""
    is_win = col("points") == 1
    # Gaps and islands: all wins in a streak share the same running count of draws and losses.
    streak_groups = (
        _result_timelines(games)
        .running(sums={"setbacks": (~is_win).cast("long")})
        .groupBy("name", "setbacks")
        .agg(
            count("*").alias("games"),
            count_if(is_win).alias("wins"),
            F.min(when(is_win, col("start"))).alias("start"),
        )
    )
    first_longest_streak = F.min(struct(-col("wins"), "start"))
    return streak_groups.groupBy("name").agg(
        F.sum("games").alias("games"),
        F.max("wins").alias("longest_streak"),
        timestamp_seconds(first_longest_streak["start"]).alias("streak_start"),
        max_by("wins", "setbacks").alias("current_streak"),
    )


def pregame_form(games: DataFrame, span: int = 20) -> DataFrame:
    """Compute each seat's prior game count, mean points over the previous `span` games, and time since the last game."""
    if not 1 <= span <= MAX_LOOKBACK_ROWS:
        raise ValueError(f"span must be between 1 and {MAX_LOOKBACK_ROWS}")
    timelines = _result_timelines(games)
    pregame_stats = timelines.running(
        sums={"seat_no": lit(1)},
        nearby={
            "form": avg("points").over(timelines.window.rowsBetween(-span, -1)),
            "rest_seconds": col("start") - lag("start").over(timelines.window),
        },
    )
    earlier_games = (col("seat_no") - 1).alias("earlier_games")
    return pregame_stats.select(
        "game_id",
        side_name().alias("side"),
        "name",
        earlier_games,
        "form",
        "rest_seconds",
    )
