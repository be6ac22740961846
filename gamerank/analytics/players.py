"""All-time player statistics, head-to-head records and tournament standings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, least, when

from gamerank.functions import tags
from gamerank.operators.games import (
    filter_games_with_result,
    outcome_aggregates,
    seats,
    filter_standard_games,
    filter_two_player_games,
)
from gamerank.plans.ordering import with_preceding_row_count
from gamerank.plans.scratch import materialize
from gamerank.plans.skew import lookup_join

# Substring of `event` that identifies a tournament game.
_TOURNAMENT_MARKER = " tournament "


def player_stats(games: DataFrame) -> DataFrame:
    """Compute each player's results, peak rating and mean opponent rating per standard category."""
    game_count, *outcome_aggs = outcome_aggregates()
    return (
        seats(filter_standard_games(filter_games_with_result(games)))
        .groupBy("name", "category")
        .agg(
            game_count,
            count_if(~col("is_black")).alias("as_white"),
            *outcome_aggs,
            F.max("rating").alias("peak_rating"),
            avg("opponent_rating").alias("mean_opponent_rating"),
        )
    )


def head_to_head_scores(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the head-to-head record of each pair of opponents, grouped by `by`. `player_a` sorts first by name."""
    a_points = when(col("white") < col("black"), tags.white_points()).otherwise(
        1 - tags.white_points()
    )
    return (
        filter_games_with_result(filter_two_player_games(games))
        .withColumn("a_points", a_points)
        .groupBy(
            *by,
            least("white", "black").alias("player_a"),
            greatest("white", "black").alias("player_b"),
        )
        .agg(
            count("*").alias("games"),
            count_if(col("a_points") == 1).alias("a_wins"),
            count_if(col("a_points") == 0).alias("b_wins"),
            count_if(col("a_points") == 0.5).alias("draws"),
            F.max("game_id").alias("last_game_id"),
        )
    )


def tournament_tables(games: DataFrame) -> DataFrame:
    """Compute each tournament's final standings, ranked by points with ties broken by opponents' total points."""
    tournament_games = filter_games_with_result(
        filter_two_player_games(games.where(col("event").contains(_TOURNAMENT_MARKER)))
    )
    matchups = materialize(
        seats(tournament_games)
        .groupBy("event", "name", "opponent")
        .agg(count("*").alias("games"), F.sum("points").alias("points"))
    )
    opponent_totals = matchups.frame.groupBy(
        "event", col("name").alias("opponent")
    ).agg(F.sum("points").alias("total"))
    standings = (
        lookup_join(matchups, opponent_totals, ["event", "opponent"], "inner")
        .groupBy("event", "name")
        .agg(
            F.sum("games").alias("games"),
            F.sum("points").alias("points"),
            F.sum(col("games") * col("total")).alias("opponent_points"),
        )
    )
    sort_keys = {"by_points": -col("points"), "by_opponents": -col("opponent_points")}
    ranked = with_preceding_row_count(
        materialize(standings.withColumns(sort_keys)), ["event"], list(sort_keys)
    )
    return ranked.select(
        *standings.columns, (col("ahead") + 1).cast("int").alias("place")
    )
