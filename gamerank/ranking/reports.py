"""Leaderboards, ranking reports and ranking quality evaluation."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from gamerank.functions import tags
from gamerank.graph.degrees import loss_shares
from gamerank.graph.model import build_player_graph
from gamerank.graph.pagerank import Walk, pagerank
from gamerank.operators.games import (
    filter_dated_games,
    matches,
    loser_value,
    winner_value,
    seats,
)
from gamerank.plans.ordering import top_n_per_group, with_preceding_row_count
from gamerank.plans.scratch import frees_scratch, materialize
from gamerank.plans.skew import RoleLookup, lookup_join, with_group_aggregates
from gamerank.ranking.scores import rank_players, strength_scores
from gamerank.schema import INNER_SCORE, OUTER_SCORE, STANDARD_CATEGORIES

# Differences below this threshold are treated as floating-point noise.
_SCORE_TOLERANCE = 1e-12


def _round_score(score: Column | str) -> Column:
    """Round a score so that Spark's floating-point summation order cannot break a tie."""
    return F.round(score, 6)


def build_category_leaderboards(games: DataFrame, size: int = 50) -> DataFrame:
    """Return the top `size` players in each standard category, among those with a win in that category."""
    graph = build_player_graph(games)
    walks = {
        name: Walk(reverse=True, weight=col("category") == name)
        for name in STANDARD_CATEGORIES
    }
    scores = pagerank(graph, walks).unpivot(
        ["id", "name"], list(walks), "category", "score"
    )
    wins = graph.edges.groupBy(col("src").alias("id"), "category").agg(
        count("*").alias("wins")
    )
    top_players = top_n_per_group(
        scores.join(wins, ["id", "category"]),
        ["category"],
        [_round_score("score").desc(), "name"],
        size,
    )
    return top_players.select("category", "place", "name", "score", "wins")


def positions(games: DataFrame) -> DataFrame:
    """Return each player's rank and percentile by `dominance` (outer / inner score), which discounts game volume."""
    dominance = col(OUTER_SCORE) / col(INNER_SCORE)
    scores = materialize(
        rank_players(games).select(
            "name",
            dominance.alias("dominance"),
            (-_round_score(dominance)).alias("standing"),
        )
    )
    players_ahead = col("ahead")
    return with_preceding_row_count(scores, [], ["standing"]).select(
        "name",
        "dominance",
        (players_ahead + 1).alias("place"),
        (100 * (scores.rows - players_ahead) / scores.rows).alias("percentile"),
    )


def with_player_scores(games: DataFrame) -> DataFrame:
    """Return every game with both players' strength scores."""
    pairings = games.select("game_id", "white", "black", "result")
    scored = RoleLookup(pairings, ["white", "black"]).attach(
        strength_scores(games), "name"
    )
    return scored.select(*pairings.columns, "white_score", "black_score")


@frees_scratch
def score_sources(games: DataFrame, size: int = 3) -> DataFrame:
    """Return each player's top `size` `beaten` opponents by the `share` of score inflow they contribute."""
    scores = strength_scores(games).withColumnRenamed("name", "loser")
    inflows = materialize(
        lookup_join(materialize(loss_shares(games)), scores, ["loser"], "inner").select(
            col("winner").alias("name"),
            col("loser").alias("beaten"),
            col("games").alias("wins"),
            (col("share") * col("score")).alias("inflow"),
        )
    )
    with_totals = with_group_aggregates(inflows, ["name"], {"total": F.sum("inflow")})
    shares = with_totals.withColumn("share", col("inflow") / col("total"))
    top_sources = top_n_per_group(
        shares, ["name"], [_round_score("share").desc(), "beaten"], size
    )
    return top_sources.select("name", "place", "beaten", "wins", "share")


def compute_rating_correlations(games: DataFrame) -> DataFrame:
    """Return the Pearson correlation of player ratings with the logs of the inner score, outer score and ratio."""
    ratings = seats(games).groupBy("name").agg(avg("rating").alias("rating")).dropna()
    log_inner = log(INNER_SCORE)
    log_outer = log(OUTER_SCORE)

    def summarize(measure: str, value: Column) -> Column:
        rating = col("rating")
        has_variance = (F.max(value) - F.min(value) > _SCORE_TOLERANCE) & (
            F.max(rating) > F.min(rating)
        )
        pearson = try_divide(
            covar_pop(rating, value), stddev_pop(rating) * stddev_pop(value)
        )
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("players"),
            when(has_variance, pearson).alias("correlation"),
        )

    summaries = array(
        summarize("inner", log_inner),
        summarize("outer", log_outer),
        summarize("ratio", log_outer - log_inner),
    )
    return (
        rank_players(games)
        .join(ratings, "name")
        .agg(summaries.alias("rows"))
        .select(inline("rows"))
    )


def backtest(games: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Count, per category, how often strength scores from before `cutoff` predict the winners of later matches."""
    dated_games = filter_dated_games(games)
    is_before_cutoff = tags.is_before(cutoff)
    holdout = (
        matches(dated_games.where(~is_before_cutoff))
        .groupBy(
            "category",
            winner_value("white", "black").alias("victor"),
            loser_value("white", "black").alias("loser"),
        )
        .agg(count("*").alias("games"))
    )
    scored = RoleLookup(materialize(holdout), ["victor", "loser"]).attach(
        strength_scores(dated_games.where(is_before_cutoff)), "name"
    )
    margin = _round_score("victor_score") - _round_score("loser_score")
    outcomes = {
        "unranked": margin.isNull(),
        "correct": margin > 0,
        "wrong": margin < 0,
        "tied": margin == 0,
    }
    return scored.groupBy("category").agg(
        F.sum("games").alias("games"),
        *(
            F.sum(when(condition, col("games")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ),
    )
