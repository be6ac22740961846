"""Queries for computing and evaluating player rankings and their variants."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from gamerank import jobs
from gamerank.queries import HOLDOUT_START
from gamerank.queries.locations import (
    open_archive,
    resolve_output_dataset,
    resolve_output_folder,
)
from gamerank.ranking import convergence, manipulation, reports, requests, scores
from gamerank.sources.lines import LineTable
from gamerank.sources.tables import pgn_lines, ranking_requests, raw_games


def player_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's inner and outer scores from previously parsed games."""
    return scores.rank_players(raw_games(spark, data_dir))


def ranking_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_path: str | None = None,
    iterations: int = 5,
    selector: str = "Blitz",
) -> DataFrame:
    """Overwrite this run's ranking table from the uploads, or the PGN files at `archive_path`, and return it."""
    archive = open_archive(spark, data_dir, archive_path)
    return jobs.load_ranking_table(
        archive, iterations, selector, resolve_output_dataset(spark, output_dir)
    )


def ranking_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the ranking from the monthly archives, export it as CSV and read it back."""
    return jobs.export_ranking_csv(
        LineTable(pgn_lines(spark, data_dir)), resolve_output_folder(spark, output_dir)
    )


def ranking_wide_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the wide ranking table, with both scores overall and for Classical, Bullet and Blitz."""
    return jobs.load_wide_ranking_table(
        raw_games(spark, data_dir), resolve_output_dataset(spark, output_dir)
    )


def ranking_request_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a ranking for each distinct valid request, and record the rejected requests."""
    requests_df = ranking_requests(spark, data_dir)
    return requests.run_requests(
        raw_games(spark, data_dir),
        requests_df,
        resolve_output_dataset(spark, output_dir),
    )


def ranking_converged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iterate both scores until convergence. Reuse the output folder to resume an interrupted run."""
    return convergence.rank_until_settled(
        raw_games(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def ranking_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in strength scores in each of 20 iterations, to help tune the iteration count."""
    return convergence.trace_iterations(raw_games(spark, data_dir))


def monthly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players independently for each month and compare with each player's previous month."""
    return scores.rank_each_month(raw_games(spark, data_dir))


def ranking_recency_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted strength scores, where recent losses transfer more score than older ones."""
    return scores.rank_by_recency(raw_games(spark, data_dir))


def ranking_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strength scores using personalized PageRank seeded with the ten highest-rated players."""
    return scores.rank_from_anchors(raw_games(spark, data_dir))


def category_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 players by strength score in each standard category."""
    return reports.build_category_leaderboards(raw_games(spark, data_dir))


def ranking_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rank and percentile by the ratio of strength score to losing score."""
    return reports.positions(raw_games(spark, data_dir))


def games_with_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each game with both players' strength scores."""
    return reports.with_player_scores(raw_games(spark, data_dir))


def ranking_score_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three defeated opponents who contribute most to each player's strength score."""
    return reports.score_sources(raw_games(spark, data_dir))


def ranking_versus_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the graph scores and the site's ratings."""
    return reports.compute_rating_correlations(raw_games(spark, data_dir))


def ranking_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Evaluate how well a ranking built from games before `cutoff` predicts the winners of later games."""
    return reports.backtest(raw_games(spark, data_dir), cutoff)


def one_sided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which one account repeatedly beat another, which can inflate its rank."""
    return manipulation.one_sided_days(raw_games(spark, data_dir))


def rank_manipulation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's likelihood of rank manipulation via intentional losses, feeder accounts or win trading."""
    return manipulation.manipulation_scores(raw_games(spark, data_dir))
