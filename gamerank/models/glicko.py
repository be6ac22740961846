"""Glicko ratings (Glickman, 1999) with calendar months as rating periods."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lead,
    least,
    lit,
    signum,
    sqrt,
    struct,
)

from gamerank.functions import tags
from gamerank.operators.games import (
    filter_dated_games,
    players,
    filter_games_with_result,
    filter_two_player_games,
)
from gamerank.plans.scratch import (
    MaterializedFrame,
    frees_scratch,
    new_scratch_path,
    materialize_partitioned,
)
from gamerank.plans.skew import RoleLookup

INITIAL_RATING = 1500.0
INITIAL_VARIANCE = 350.0**2
VARIANCE_PER_MONTH = 2500.0
MAX_MONTHLY_CHANGE = 400.0

_Q = math.log(10) / 400
_STANDINGS_SCHEMA = "name string, month_no int, next_month int, games bigint, rating double, variance double"


def _prior_rating_and_variance(prefix: str) -> tuple[Column, Column]:
    """Return a player's rating and variance at the start of a month. New players get the initial values."""
    rating = col(f"{prefix}rating")
    variance = col(f"{prefix}variance")
    return coalesce(rating, lit(INITIAL_RATING)), least(variance, lit(INITIAL_VARIANCE))


def _evidence(side: str, opponent_side: str, points: Column) -> Column:
    """Build the rating update inputs for the player on `side` from a month's games against one opponent."""
    (rating, variance), (opponent_rating, opponent_variance) = (
        _prior_rating_and_variance(f"{side}_"),
        _prior_rating_and_variance(f"{opponent_side}_"),
    )
    g_factor = 1 / sqrt(1 + 3 * (_Q / math.pi) ** 2 * opponent_variance)
    expected = tags.expected_points(g_factor * (rating - opponent_rating))
    player_columns = (
        col(side).alias("name"),
        rating.alias("rating"),
        variance.alias("variance"),
    )
    return struct(
        *player_columns,
        points.alias("points"),
        g_factor.alias("trust"),
        expected.alias("expected"),
    )


class _MonthlyUpdate:
    """Computes end-of-month ratings from the prior ratings and that month's pairings."""

    def __init__(self) -> None:
        games, points, g_factor, expected = map(
            col, ("games", "points", "trust", "expected")
        )
        self._evidence = inline(
            array(
                _evidence("white", "black", points),
                _evidence("black", "white", games - points),
            )
        )
        self._totals = [
            *(
                F.max(column).alias(column)
                for column in ("month_no", "next_month", "rating", "variance")
            ),
            F.sum(games).alias("games"),
            F.sum(games * g_factor * g_factor * expected * (1 - expected)).alias(
                "information"
            ),
            F.sum(g_factor * (points - games * expected)).alias("surprise"),
        ]
        rating = col("rating")
        variance = col("variance")
        new_variance = 1 / (1 / variance + _Q**2 * col("information"))
        change = _Q * new_variance * col("surprise")
        new_rating = rating + signum(change) * least(
            F.abs(change), lit(MAX_MONTHLY_CHANGE)
        )
        self._standing = [new_rating.alias("rating"), new_variance.alias("variance")]

    def __call__(
        self,
        prior_ratings: MaterializedFrame,
        pairings: MaterializedFrame,
        active_players: MaterializedFrame,
    ) -> DataFrame:
        rated_pairings = RoleLookup(pairings, ["white", "black"]).attach(
            prior_ratings, "name"
        )
        update_inputs = rated_pairings.select("games", self._evidence)
        totals = (
            update_inputs.unionByName(active_players.frame, allowMissingColumns=True)
            .groupBy("name")
            .agg(*self._totals)
        )
        return totals.select("name", "month_no", "next_month", "games", *self._standing)


@frees_scratch
def monthly_ratings(games: DataFrame) -> DataFrame:
    """Compute each player's `rating` and `deviation` after every month in which they played.

    Months are processed sequentially, and all players within a month are updated in parallel. Each rating row records
    its player's `next_month`, so a month reads only its own games and the prior ratings of its active players.
    """
    spark = games.sparkSession
    pairings, pairings_by_month = materialize_partitioned(
        filter_dated_games(filter_games_with_result(filter_two_player_games(games)))
        .groupBy("white", "black", "month_no")
        .agg(count("*").alias("games"), F.sum(tags.white_points()).alias("points")),
        "month_no",
    )
    next_month = lead("month_no").over(Window.partitionBy("name").orderBy("month_no"))
    _, players_by_month = materialize_partitioned(
        players(pairings, ["month_no"]).withColumn("next_month", next_month), "month_no"
    )

    update = _MonthlyUpdate()
    standings_path = new_scratch_path(spark, "standings")
    inflated_variance = col("variance") + VARIANCE_PER_MONTH * (
        col("next_month") - col("month_no")
    )
    history = MaterializedFrame.empty(spark, _STANDINGS_SCHEMA).frame
    for month_no, active_players in sorted(players_by_month.items()):
        prior_ratings = history.where(col("next_month") == month_no).select(
            "name", "rating", inflated_variance.alias("variance")
        )
        # Returning players are a subset of `active_players`, so reuse its measured size as an upper bound.
        standings = update(
            replace(active_players, frame=prior_ratings),
            pairings_by_month[month_no],
            active_players,
        )
        standings.sortWithinPartitions("next_month").write.parquet(
            standings_path, "append"
        )
        history = spark.read.schema(_STANDINGS_SCHEMA).parquet(standings_path)
    ratings = history.withColumn("deviation", sqrt("variance"))
    return ratings.select(
        "name", tags.month_label().alias("month"), "games", "rating", "deviation"
    )
