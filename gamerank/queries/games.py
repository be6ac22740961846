"""Queries for publishing, cleaning and profiling games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamerank import jobs
from gamerank.operators import games, quality, versions
from gamerank.queries.locations import (
    open_archive,
    resolve_output_dataset,
    resolve_output_folder,
)
from gamerank.sinks.monthly import reload_month, write_by_month
from gamerank.sources.lines import LineTable
from gamerank.sources.tables import game_feed, pgn_lines, raw_games

UNDATED = "undated"


def games_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve-column games table from previously parsed games."""
    return games.to_published_games(raw_games(spark, data_dir))


def games_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Overwrite the games table from the uploads, or the PGN files at `archive_path`, and return it."""
    return jobs.load_games_table(
        open_archive(spark, data_dir, archive_path),
        resolve_output_dataset(spark, output_dir),
    )


def games_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the games table from the monthly archives, export it as CSV and read it back."""
    return jobs.export_games_csv(
        LineTable(pgn_lines(spark, data_dir)), resolve_output_folder(spark, output_dir)
    )


def games_typed_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write and return games with parsed timestamps, numbers and categories, partitioned by month.

    If `month` is given, only that partition is reloaded. Use yyyy-MM, or `UNDATED` for games without a valid date.
    """
    raw_df = raw_games(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    if month is None:
        return write_by_month(games.to_typed_games(raw_df), folder)
    if month == UNDATED:
        return reload_month(games.to_typed_games(raw_df), folder, None)
    # Filter on the raw date, since a predicate on the parsed month cannot be pushed down to the scan.
    month_df = raw_df.where(raw_df["utc_date"].startswith(month.replace("-", ".")))
    return reload_month(games.to_typed_games(month_df), folder, month)


def selected_matches(
    spark: SparkSession, data_dir: str, selector: str = "B"
) -> DataFrame:
    """Return the decisive games used as ranking input for the category prefix `selector`."""
    matches_df = games.matches(raw_games(spark, data_dir), selector)
    return matches_df.select("game_id", "category", "winner", "white", "black")


def games_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record for each duplicated game, flagging games whose duplicates conflict."""
    return versions.deduplicate(raw_games(spark, data_dir))


def games_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected games from the feed into the game store and return its contents."""
    store = versions.GameStore(spark, resolve_output_folder(spark, output_dir))
    store.load_archive(raw_games(spark, data_dir))
    store.merge(game_feed(spark, data_dir))
    return store.games()


def games_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tag column for missing values, placeholders and most frequent values."""
    return quality.profile_columns(raw_games(spark, data_dir))


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per category that are in the games table, in the graph, or misclassified as draws."""
    return quality.audit_categories(raw_games(spark, data_dir))


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case, padding or Unicode normalization and so are ranked as separate players."""
    return quality.find_name_variants(raw_games(spark, data_dir))
