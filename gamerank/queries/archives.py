"""Queries for reading, validating and cataloguing PGN archives.

If `archive_path` is given, PGN files are read from that file, folder or glob instead of the uploads.
A `condition` is a predicate on the `line` column, given as a Column or a SQL string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gamerank import jobs
from gamerank.analytics import moves
from gamerank.operators import archives
from gamerank.queries.locations import (
    open_archive,
    resolve_output_dataset,
    resolve_output_folder,
)
from gamerank.schema import GAME_TAGS, RANKING_TAGS, TAG_COLUMNS
from gamerank.sinks.pgn import repack
from gamerank.sources.lines import LineTable, filter_and_tag_lines
from gamerank.sources.tables import pgn_lines

_IS_RANKING_LINE = " OR ".join(f"startswith(line, '[{tag} ')" for tag in RANKING_TAGS)


def archive_lines(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Return all decompressed archive lines with zero-based line numbers per file."""
    return archives.read_numbered_lines(open_archive(spark, data_dir, archive_path))


def archive_manifest(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Summarize each archive file's size and games, flagging uploads with duplicate content."""
    return archives.build_manifest(open_archive(spark, data_dir, archive_path))


def archive_tag_census(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Profile tag frequency in the archive files, including tags not loaded into any table."""
    return archives.profile_tags(open_archive(spark, data_dir, archive_path))


def game_numbering(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Return the archive's standard games, numbered by their position among all games."""
    return archives.read_numbered_standard_games(
        open_archive(spark, data_dir, archive_path)
    )


def archive_repack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Repack the archive into evenly sized files per month and read the games back."""
    repacked = repack(
        open_archive(spark, data_dir, archive_path),
        resolve_output_folder(spark, output_dir),
    )
    return repacked.games().select(*TAG_COLUMNS)


def tag_line_filter(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] | None = tuple(GAME_TAGS),
    condition: jobs.LineCondition = None,
) -> DataFrame:
    """Filter the monthly archives to lines with the given tags, by default those required by the jobs.

    With neither tags nor a condition, only empty lines are dropped.
    """
    return filter_and_tag_lines(pgn_lines(spark, data_dir), tags, condition)


def line_filtered_games(
    spark: SparkSession,
    data_dir: str,
    archive_path: str | None = None,
    condition: Column | str = _IS_RANKING_LINE,
) -> DataFrame:
    """Parse lines matching `condition` into numbered games with their ranking tags and header line counts."""
    games_df = open_archive(spark, data_dir, archive_path).numbered_games_of_lines(
        condition, RANKING_TAGS
    )
    return games_df.withColumnRenamed("header_lines", "kept_lines")


def parsed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monthly archives into one row per game, without filtering out any, even if incomplete."""
    return LineTable(pgn_lines(spark, data_dir)).games()


def archive_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines of invalid games in the monthly archives and return those games with their errors."""
    return archives.quarantine_invalid_games(
        LineTable(pgn_lines(spark, data_dir)), resolve_output_folder(spark, output_dir)
    )


def movetext_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games in the monthly archives whose movetext result does not match their Result tag."""
    return moves.find_result_mismatches(LineTable(pgn_lines(spark, data_dir)))


def moves_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the moves table from the monthly archives and return each half-move with its annotation and clock."""
    return jobs.load_moves_table(
        LineTable(pgn_lines(spark, data_dir)), resolve_output_dataset(spark, output_dir)
    )


def opening_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing or invalid opening codes from the games with the longest matching move prefix."""
    return moves.classify_openings(
        LineTable(pgn_lines(spark, data_dir)).movetexts({"ECO": "eco"})
    )
