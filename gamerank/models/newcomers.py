"""Estimate the ratings of new players from their results and opponent strength."""

from __future__ import annotations

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, count, lit, log, when

from gamerank.functions import tags
from gamerank.operators.games import filter_dated_games, seats
from gamerank.plans.scratch import materialize
from gamerank.plans.skew import lookup_join

# Fallback estimate when there are no established players to train on.
_DEFAULT_RATING = 1500.0


def _aggregate_rated_players(games: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Aggregate each rated player's results, and the count and sum of their established opponents' ratings."""
    is_before_cutoff = tags.is_before(cutoff)
    player_games = seats(filter_dated_games(games)).withColumn(
        "opponent_rating", when(col("opponent") != col("name"), col("opponent_rating"))
    )
    opponent_aggs = F.sum("opponent_rating").alias("opposition"), count(
        "opponent_rating"
    ).alias("opponents")
    players = materialize(
        player_games.groupBy("name").agg(
            (~bool_or(is_before_cutoff)).alias("is_newcomer"),
            avg("rating").alias("actual_rating"),
            F.sum("points").alias("points"),
            count("points").alias("games"),
            *opponent_aggs,
        )
    )
    # Newcomers never appear before the cutoff, so scan only the later games for ratings to subtract from the totals.
    matchups = materialize(
        player_games.where(~is_before_cutoff)
        .groupBy("name", "opponent")
        .agg(*opponent_aggs)
    )
    newcomers = players.where(col("is_newcomer")).select(col("name").alias("opponent"))
    newcomer_opponent_totals = (
        lookup_join(matchups, newcomers, ["opponent"], "inner")
        .groupBy("name")
        .agg(
            F.sum("opposition").alias("new_opposition"),
            F.sum("opponents").alias("new_opponents"),
        )
    )
    return (
        players.frame.where(col("actual_rating").isNotNull())
        .join(newcomer_opponent_totals, "name", "left")
        .fillna(0)
        .withColumns(
            {
                column: col(column) - col(f"new_{column}")
                for column in ("opposition", "opponents")
            }
        )
    )


def _build_features(mean_rating: float) -> Column:
    """Build features from opponent strength and score log-odds, both shrunk toward neutral for small samples."""
    opponent_strength = (col("opposition") - mean_rating * col("opponents")) / (
        col("opponents") + 0.5
    )
    score_log_odds = log((col("points") + 1) / (col("games") - col("points") + 1))
    experience = col("games") / (col("games") + 3)
    return array_to_vector(
        array(
            opponent_strength, score_log_odds, experience, score_log_odds * experience
        )
    )


def estimate_newcomer_ratings(games: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return the actual and estimated mean rating of each rated player whose first game is on or after the cutoff.

    Estimates come from a linear regression trained on established players. It uses a player's results and the
    ratings of their established opponents, so no newcomer's rating leaks into the estimates.
    """
    is_newcomer = col("is_newcomer")
    players = materialize(
        _aggregate_rated_players(games, cutoff),
        {"typical": avg(when(~is_newcomer, col("actual_rating")))},
    )
    if players.metrics["typical"] is None:
        predictions = players.frame.withColumn("estimated_rating", lit(_DEFAULT_RATING))
    else:
        examples = players.frame.withColumn(
            "features", _build_features(players.metrics["typical"])
        )
        regression = LinearRegression(
            labelCol="actual_rating", predictionCol="estimated_rating", regParam=0.5
        )
        predictions = regression.fit(examples.where(~is_newcomer)).transform(
            examples.where(is_newcomer)
        )
    return predictions.select("name", "actual_rating", "estimated_rating")
