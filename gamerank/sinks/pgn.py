"""Parallel writer for PGN archives, partitioned by month."""

from __future__ import annotations

from pyspark.sql.functions import col, concat, lit, replace, rtrim

from gamerank.functions import pgn, tags
from gamerank.sources.archive import Archive
from gamerank.sources.files import FileArchive


def repack(archive: Archive, folder: str, compression: str = "gzip") -> FileArchive:
    """Overwrite `folder` with an archive's games in evenly sized files, partitioned by month.

    This compacts small files and splits gzip files too large for one task. Moves and malformed content are
    preserved, but game order is not. Text before a file's first game is dropped.
    """
    text = col("text")
    games = (
        archive.game_texts()
        .select(
            text, pgn.tag_columns(pgn.extract_header(text), {"UTCDate": "utc_date"})
        )
        .withColumn("month_no", tags.month_number(tags.parse_date()))
    )
    # The writer appends a newline, so every game ends with one empty line. A line whose content ends in CR
    # is terminated with CRLF, as the reader would otherwise strip that CR.
    terminated_text = replace(
        concat(rtrim(text, lit("\n")), lit("\n")), lit("\r\n"), lit("\r\r\n")
    )
    # Rebalancing coalesces small months into one task and splits skewed months across several.
    by_month = games.select(
        terminated_text.alias("text"), tags.month_label().alias("month")
    ).hint("rebalance", "month")
    by_month.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("month").text(folder, compression)
    return FileArchive(games.sparkSession, folder)
