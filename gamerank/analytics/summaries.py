"""Reports built from compact, mergeable summaries: sketches, histograms and a stratified sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    when,
    xxhash64,
)

from gamerank.analytics.activity import TOTAL_LABEL
from gamerank.functions import tags
from gamerank.operators.games import (
    filter_dated_games,
    filter_rated_games,
    rating_band,
    seats,
    explode_sides,
    filter_standard_games,
)
from gamerank.plans.ordering import top_n_per_group

# 2^14 registers per HyperLogLog sketch give a standard error of under 1%.
_SKETCH_PRECISION = 14


def activity_sketches(games: DataFrame) -> DataFrame:
    """Compute the game count and HyperLogLog sketches of players and pairings per month and standard category."""

    def build_sketch(*columns):
        # Hash the values first: sketches ignore the empty string, which is a valid player name.
        return hll_sketch_agg(xxhash64(*columns), _SKETCH_PRECISION)

    summaries = (
        filter_dated_games(
            filter_standard_games(games.dropna(subset=["white", "black"]))
        )
        .groupBy("month_no", "category")
        .agg(
            count("*").alias("games"),
            hll_union(build_sketch("white"), build_sketch("black")).alias("players"),
            build_sketch(least("white", "black"), greatest("white", "black")).alias(
                "pairings"
            ),
        )
    )
    return summaries.select(
        tags.month_label().alias("month"), "category", "games", "players", "pairings"
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Merge `activity_sketches` into game counts and player and pairing estimates by month and category, with totals."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(column)).alias(column)
        for column in ("players", "pairings")
    )
    return (
        sketches.cube("month", "category")
        .agg(F.sum("games").alias("games"), *estimates)
        .fillna(TOTAL_LABEL)
    )


def rating_quantiles(
    games: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute rating percentiles per month and standard category.

    Ratings have at most four digits, so a full histogram is as compact as a sketch and gives exact results.
    """
    histogram = (
        explode_sides(filter_dated_games(filter_standard_games(games)))
        .groupBy("month_no", "category", "rating")
        .agg(count("rating").alias("seen"))
        .where(col("seen") > 0)
    )
    group_window = Window.partitionBy("month_no", "category")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("seen").over(group_window.orderBy("rating")),
            "ratings": F.sum("seen").over(group_window),
        }
    )
    quantiles = {
        f"p{percent}": F.min(
            when(100 * col("up_to") >= percent * col("ratings"), col("rating"))
        )
        for percent in percentiles
    }
    return (
        cumulative.groupBy("month_no", "category", "ratings")
        .agg(*(quantile.alias(name) for name, quantile in quantiles.items()))
        .select(tags.month_label().alias("month"), "category", "ratings", *quantiles)
    )


def heavy_hitter_players(games: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find accounts with at least `min_share` of a month's seats (player-game rows) using a frequent-items sketch.

    The error in each share is at most `min_share / 10`. Every account at or above `min_share` is returned, and
    none below `min_share / 2`. Only one fixed-size sketch per task and month is shuffled.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(30 / min_share)
    monthly_top_k = (
        seats(filter_dated_games(games))
        .groupBy("month_no")
        .agg(
            call_function(
                "approx_top_k", col("name"), lit(top_k), lit(max_items_tracked)
            ).alias("busiest"),
            count("*").alias("month_seats"),
        )
    )
    candidates = monthly_top_k.select(
        tags.month_label().alias("month"),
        inline("busiest").alias("name", "seats"),
        "month_seats",
    )
    return candidates.where(col("seats") >= 0.75 * min_share * col("month_seats"))


def stratified_sample(
    games: DataFrame, per_stratum: int = 50, band_width: int = 400, seed: int = 0
) -> DataFrame:
    """Randomly sample up to `per_stratum` games from each standard category and rating band.

    Games are selected by a hash of their id, so the sample does not depend on row order or partitioning.
    """
    strata = ["category", "band"]
    eligible_games = filter_rated_games(filter_standard_games(games)).select(
        "game_id", "category", rating_band(band_width).alias("band")
    )
    # Safe to broadcast: four categories and ratings below 10,000 bound the number of strata.
    stratum_sizes = broadcast(
        eligible_games.groupBy(*strata).agg(count("*").alias("stratum_games"))
    )
    sampled = top_n_per_group(
        eligible_games, strata, [xxhash64(lit(seed), "game_id"), "game_id"], per_stratum
    )
    return sampled.join(stratum_sizes, strata).select(
        "game_id", *strata, "stratum_games"
    )
