"""Opening popularity, results and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    posexplode,
    substring_index,
    when,
)

from gamerank.functions import pgn, tags
from gamerank.functions.evaluation import evaluate_once
from gamerank.operators.games import (
    filter_dated_games,
    filter_rated_games,
    rating_band,
    filter_games_with_result,
    explode_sides,
    filter_standard_games,
)
from gamerank.plans.ordering import top_n_per_group
from gamerank.plans.scratch import materialize
from gamerank.schema import BLACK, DRAW, WHITE
from gamerank.sources.lines import LineTable

_OUTCOMES = {"white_wins": WHITE, "black_wins": BLACK, "draws": DRAW}


def _outcome_counts(winner: Column) -> list[Column]:
    """Return the `games`, `white_wins`, `black_wins` and `draws` aggregates, ignoring rows where `winner` is null."""
    counts = (count_if(winner == code).alias(name) for name, code in _OUTCOMES.items())
    return [count(winner).alias("games"), *counts]


def results_by_opening(games: DataFrame) -> DataFrame:
    """Compute game and outcome counts, distinct players and white's mean score for each opening."""
    winner_once_per_game = when(~col("is_black"), col("winner"))
    counts = (
        explode_sides(filter_games_with_result(games.dropna(subset=["eco", "opening"])))
        .groupBy("eco", "opening")
        .agg(
            *_outcome_counts(winner_once_per_game),
            count_distinct("name").alias("players"),
        )
    )
    white_score = (col("white_wins") + col("draws") / 2) / col("games")
    return counts.select(
        "eco",
        "opening",
        "games",
        *_OUTCOMES,
        white_score.alias("white_score"),
        "players",
    )


def top_opening_codes(
    games: DataFrame, band_width: int = 200, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` most played ECO codes per standard category and rating band, with their share of games."""
    counts = (
        filter_rated_games(filter_standard_games(games.where(tags.is_opening_code())))
        .groupBy("category", rating_band(band_width).alias("band"), "eco")
        .agg(count("*").alias("games"))
    )
    # There are only 500 ECO codes, so window partitions stay small regardless of the number of games.
    share = col("games") / F.sum("games").over(Window.partitionBy("category", "band"))
    top_codes = top_n_per_group(
        counts.withColumn("share", share),
        ["category", "band"],
        [desc("games"), "eco"],
        top_n,
    )
    return top_codes.select("category", "band", "place", "eco", "games", "share")


def opening_family_trends(games: DataFrame) -> DataFrame:
    """Compute each opening family's share of games per month, along with its share in the previous month."""
    counts = materialize(
        filter_dated_games(games.where(col("opening").isNotNull()))
        .groupBy("month_no", substring_index("opening", ":", 1).alias("family"))
        .agg(count("*").alias("games"))
    ).frame
    # Years have four digits, so there are at most 120,000 months to broadcast.
    monthly_totals = counts.groupBy("month_no").agg(F.sum("games").alias("month_games"))
    previous_totals = monthly_totals.select(
        (col("month_no") + 1).alias("month_no"), col("month_games").alias("before")
    )
    family_window = Window.partitionBy("family").orderBy("month_no")
    has_previous_month = lag("month_no").over(family_window) == col("month_no") - 1
    previous_games = when(
        has_previous_month, lag("games").over(family_window)
    ).otherwise(0)
    return (
        counts.join(broadcast(monthly_totals), "month_no")
        .join(broadcast(previous_totals), "month_no", "left")
        .select(
            tags.month_label().alias("month"),
            "family",
            "games",
            (col("games") / col("month_games")).alias("share"),
            (previous_games / col("before")).alias("previous_share"),
        )
    )


def build_opening_tree(table: LineTable, max_depth: int = 8) -> DataFrame:
    """Build an opening tree with outcome counts for every move prefix of up to `max_depth` plies."""
    games = filter_games_with_result(table.movetexts({"Result": "result"}))
    openings = games.select(
        "winner",
        evaluate_once(opening=F.slice(pgn.extract_moves("movetext"), 1, max_depth)),
    )
    depth = col("index") + 1
    return (
        openings.select("*", posexplode("opening").alias("index", "move"))
        .groupBy(
            array_join(F.slice("opening", 1, depth), " ").alias("moves"),
            depth.alias("depth"),
        )
        .agg(*_outcome_counts(col("winner")))
    )
