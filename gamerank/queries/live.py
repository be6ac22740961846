"""Streaming queries that process all available input and then stop.

Given the output folder of a previous run, each query resumes from its checkpoint and reads only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamerank.queries.locations import resolve_output_folder
from gamerank.sources.tables import game_feed_stream, pgn_files_stream, raw_games
from gamerank.streaming.activity import HourlyActivity, LiveSessions, Rematches
from gamerank.streaming.games import CurrentGames, LiveRanking, PlayerOutcomeCounts
from gamerank.streaming.uploads import UploadedGames


def stream_games_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert games from the live feed and return the latest version of each."""
    return CurrentGames(spark, resolve_output_folder(spark, output_dir)).catch_up(
        game_feed_stream(spark, data_dir)
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count live games and late arrivals by event-time hour and category."""
    return HourlyActivity(spark, resolve_output_folder(spark, output_dir)).catch_up(
        game_feed_stream(spark, data_dir)
    )


def stream_player_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running win, draw and loss counts per player, with corrections applied."""
    return PlayerOutcomeCounts(
        spark, resolve_output_folder(spark, output_dir)
    ).catch_up(game_feed_stream(spark, data_dir))


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each player's games from the live feed."""
    return LiveSessions(spark, resolve_output_folder(spark, output_dir)).catch_up(
        game_feed_stream(spark, data_dir)
    )


def stream_rematches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair live games with their rematches."""
    return Rematches(spark, resolve_output_folder(spark, output_dir)).catch_up(
        game_feed_stream(spark, data_dir)
    )


def stream_ranking_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ranking using the archived games plus all live games and corrections."""
    job = LiveRanking(
        spark, resolve_output_folder(spark, output_dir), raw_games(spark, data_dir)
    )
    return job.catch_up(game_feed_stream(spark, data_dir))


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest new uploads into the games table and return it."""
    return UploadedGames(spark, resolve_output_folder(spark, output_dir)).catch_up(
        pgn_files_stream(spark, data_dir)
    )
