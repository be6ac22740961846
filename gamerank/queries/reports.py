"""Reports on players, openings, outcomes and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamerank.analytics import (
    activity,
    moves,
    openings,
    outcomes,
    players,
    repertoires,
    sessions,
    summaries,
    timelines,
)
from gamerank.queries.locations import resolve_output_dataset
from gamerank.sources.lines import LineTable
from gamerank.sources.tables import pgn_lines, raw_games


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's wins, draws, losses and opponents by standard category."""
    return players.player_stats(raw_games(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head score for each pair of opponents."""
    return players.head_to_head_scores(raw_games(spark, data_dir))


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tournament's final standings, breaking ties by opponents' points."""
    return players.tournament_tables(raw_games(spark, data_dir))


def opening_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game count, distinct player count and white's score for each opening."""
    return openings.results_by_opening(raw_games(spark, data_dir))


def top_openings_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played opening codes in each category and rating band."""
    return openings.top_opening_codes(raw_games(spark, data_dir))


def opening_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each opening family's share of games by month."""
    return openings.opening_family_trends(raw_games(spark, data_dir))


def opening_move_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an opening tree with results for each move prefix of up to eight half-moves."""
    return openings.build_opening_tree(LineTable(pgn_lines(spark, data_dir)))


def clock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clock usage by time control and move number."""
    return moves.clock_stats_by_move(LineTable(pgn_lines(spark, data_dir)))


def rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual results with those expected from the Elo rating difference."""
    return outcomes.elo_calibration(raw_games(spark, data_dir))


def time_control_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize termination reasons by time control, including how often games are decided on time."""
    return outcomes.terminations_by_time_control(raw_games(spark, data_dir))


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten upsets by rating difference for each month and category."""
    return outcomes.top_upsets(raw_games(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game counts and exact distinct player counts by month, category and winner, with all subtotals."""
    return activity.cube(raw_games(spark, data_dir))


def rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active player counts for each date with games."""
    return activity.active_players(raw_games(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for each monthly cohort of new players."""
    return activity.monthly_retention(raw_games(spark, data_dir))


def player_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's first, last, minimum and maximum rating and rating change by day and category."""
    return timelines.rating_history(raw_games(spark, data_dir))


def rating_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known rating for each game participant whose rating is missing or unparseable."""
    return timelines.backfill_ratings(raw_games(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current win streaks."""
    return timelines.streaks(raw_games(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both players' recent performance and rest time before each game, using only earlier games."""
    return timelines.pregame_form(raw_games(spark, data_dir))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's games and report the duration and results of each session."""
    return sessions.player_sessions(raw_games(spark, data_dir))


def approx_active_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches and use them to estimate distinct players and pairings by month and category, with totals."""
    sketches_df = summaries.activity_sketches(raw_games(spark, data_dir))
    return summaries.estimate_activity(
        resolve_output_dataset(spark, output_dir).overwrite(
            "activitySketches", sketches_df
        )
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rating quantiles by month and category."""
    return summaries.rating_quantiles(raw_games(spark, data_dir))


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most active accounts (heavy hitters) without counting games for every player."""
    return summaries.heavy_hitter_players(raw_games(spark, data_dir))


def approx_similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with similar opening repertoires as white, such as club mates or alternate accounts."""
    return repertoires.similar_repertoires(raw_games(spark, data_dir))


def stratified_game_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of games, stratified by category and rating band."""
    return summaries.stratified_sample(raw_games(spark, data_dir))
