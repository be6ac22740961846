"""Readers for the Parquet tables in a chess site's data directory, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamerank.schema import TAG_COLUMNS, build_string_schema

TAGS_SCHEMA = build_string_schema(TAG_COLUMNS)

RAW_GAMES_SCHEMA = f"game_id bigint, {TAGS_SCHEMA}, site string"
PGN_LINES_SCHEMA = "line_id bigint, file_name string, line string"
PGN_FILES_SCHEMA = "file_name string, landed_at timestamp, content binary"
GAME_FEED_SCHEMA = f"delivery_id bigint, received_at timestamp, site string, revision int, {TAGS_SCHEMA}"
RANKING_REQUESTS_SCHEMA = "request_id bigint, iterations string, on_event string"

# Maximum micro-batch size when processing a backlog. This bounds the data a single key can send to one task.
_BATCH_BYTES = 1 << 30


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BATCH_BYTES}
    )
    # A streaming source path must be a directory or a glob. Using a glob also supports single-file tables.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived games, one row per game, with tags as unvalidated strings."""
    return spark.read.schema(RAW_GAMES_SCHEMA).parquet(f"{data_dir}/raw_games.parquet")


def pgn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read PGN archives, one row per line. `line_id` gives the line order within a file."""
    return spark.read.schema(PGN_LINES_SCHEMA).parquet(f"{data_dir}/pgn_lines.parquet")


def pgn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded PGN archives, one row per file, with the content as raw bytes."""
    return spark.read.schema(PGN_FILES_SCHEMA).parquet(f"{data_dir}/pgn_files.parquet")


def pgn_files_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read uploaded PGN archives as a stream that processes each new Parquet file once."""
    return _read_stream(spark, data_dir, "pgn_files", PGN_FILES_SCHEMA, files_per_batch)


def game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all live feed deliveries to date: finished games, duplicates and corrections."""
    return spark.read.schema(GAME_FEED_SCHEMA).parquet(f"{data_dir}/game_feed.parquet")


def game_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the live feed as a stream that processes each new Parquet file once."""
    return _read_stream(spark, data_dir, "game_feed", GAME_FEED_SCHEMA, files_per_batch)


def ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated arguments submitted to the ranking job."""
    return spark.read.schema(RANKING_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/ranking_requests.parquet"
    )
