"""Game outcome reports: Elo calibration, termination types and upsets."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, translate, when

from gamerank.functions import tags
from gamerank.operators.games import (
    filter_dated_games,
    matches,
    loser_value,
    winner_value,
    filter_rated_games,
    filter_games_with_result,
    filter_standard_games,
)
from gamerank.plans.ordering import top_n_per_group

# Lowercase Termination tag values that are pivoted into their own columns.
_TERMINATION_TYPES = ("normal", "time forfeit", "abandoned", "rules infraction")


def elo_calibration(games: DataFrame, gap_width: int = 50) -> DataFrame:
    """Compare white's actual and expected score per standard category and rating gap bucket."""
    rating_gap = col("white_rating") - col("black_rating")
    return (
        filter_rated_games(filter_standard_games(filter_games_with_result(games)))
        .groupBy("category", tags.round_down(rating_gap, gap_width).alias("gap_from"))
        .agg(
            F.count("*").alias("games"),
            avg(tags.white_points()).alias("actual_score"),
            avg(tags.expected_points(rating_gap)).alias("expected_score"),
        )
    )


def terminations_by_time_control(games: DataFrame) -> DataFrame:
    """Count games by termination type for each time control, and compute the share of time forfeits."""
    counts = (
        games.where(col("time_control").isNotNull())
        .groupBy("time_control", "termination")
        .count()
    )
    termination = translate(
        "termination", string.ascii_uppercase, string.ascii_lowercase
    )
    termination_counts = {
        name.replace(" ", "_"): F.sum(
            when(termination == name, col("count")).otherwise(0)
        )
        for name in _TERMINATION_TYPES
    }
    total_games = F.sum("count")
    return counts.groupBy("time_control").agg(
        total_games.alias("games"),
        *(count.alias(name) for name, count in termination_counts.items()),
        (total_games - sum(termination_counts.values())).alias("other"),
        (termination_counts["time_forfeit"] / total_games).alias("forfeit_share"),
    )


def top_upsets(games: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` wins by the lower-rated player per month and standard category, ranked by rating gap."""
    rating_columns = ("white_rating", "black_rating")
    wins = filter_rated_games(filter_dated_games(matches(games))).select(
        "month_no",
        "category",
        "game_id",
        winner_value("white", "black").alias("winner"),
        loser_value("white", "black").alias("loser"),
        (loser_value(*rating_columns) - winner_value(*rating_columns)).alias("gap"),
    )
    upsets = top_n_per_group(
        wins.where(col("gap") > 0),
        ["month_no", "category"],
        [desc("gap"), "game_id"],
        top_n,
    )
    return upsets.select(
        tags.month_label().alias("month"),
        "category",
        "place",
        "game_id",
        "winner",
        "loser",
        "gap",
    )
