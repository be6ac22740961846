"""Validation, profiling and manifests for PGN archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_xor,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    length,
    lit,
    posexplode,
    when,
    xxhash64,
)

from gamerank.functions import pgn
from gamerank.operators.games import filter_standard_games
from gamerank.plans.scratch import materialize
from gamerank.plans.skew import with_group_aggregates
from gamerank.schema import GAME_TAGS
from gamerank.sources.archive import ORIGIN, Archive
from gamerank.sources.lines import GAME_KEYS, HEADER, LineTable


def read_numbered_lines(archive: Archive) -> DataFrame:
    """Read every line with its file name and zero-based `line_no` within that file."""
    return archive.numbered_in_file(archive.lines(), "line_no").select(
        "file_name", "line_no", "line"
    )


def build_manifest(archive: Archive) -> DataFrame:
    """Return each file's line and game counts, and `first_copy`: the first file name with identical lines.

    Files are compared by a 128-bit fingerprint of their numbered lines. It supports partial aggregation,
    so no single task has to process a whole file, and it is independent of codec and line endings.
    """
    line = col("line")
    line_hashes = archive.lines().select(
        *ORIGIN,
        length(line).cast("long").alias("length"),
        line.startswith(pgn.GAME_START).alias("starts_game"),
        xxhash64(line).alias("digest"),
    )
    metrics = {
        "line_count": F.count("*"),
        "filled_lines": count_if(col("length") > 0),
        "games": count_if("starts_game"),
        "longest_line": F.max("length"),
    }
    fingerprint = {
        "high_print": bit_xor(xxhash64("line_no", "digest")),
        "low_print": bit_xor(xxhash64("digest", "length", "line_no")),
    }
    content_aggs = {**metrics, **fingerprint}
    non_empty_files = (
        archive.numbered_in_file(line_hashes, "line_no")
        .groupBy("file_id")
        .agg(*(aggregate.alias(name) for name, aggregate in content_aggs.items()))
    )
    all_files = materialize(
        archive.files().join(non_empty_files, "file_id", "left").fillna(0)
    )
    manifest = with_group_aggregates(
        all_files, list(content_aggs), {"first_copy": F.min("file_name")}
    )
    return manifest.select("file_name", *metrics, "first_copy")


def read_numbered_standard_games(archive: Archive) -> DataFrame:
    """Read standard games, numbered by position in the whole archive. Excluded games leave gaps in `game_id`."""
    games = archive.numbered_games({"Event": "event", "Site": "site"})
    return filter_standard_games(games).select(
        "game_id", "file_name", "category", "site"
    )


def profile_tags(archive: Archive) -> DataFrame:
    """Count games, files and distinct values for every tag in the archive, including unknown tags."""
    headers = archive.headers().withColumns(
        {
            "tags": pgn.extract_header_tags("header"),
            "values": pgn.extract_header_values("header"),
        }
    )
    # Append an empty sentinel tag to every game to get the total game count in the same pass.
    first_values = (
        headers.select("*", posexplode(array_append("tags", "")).alias("place", "tag"))
        .where((col("tag") == "") | (array_position("tags", col("tag")) > col("place")))
        .select("tag", "file_id", get("values", col("place")).alias("value"))
    )
    by_file_or_value = first_values.groupingSets(
        [["tag", "file_id"], ["tag", "value"]], "tag", "file_id", "value"
    )
    tag_stats = materialize(
        by_file_or_value.count()
        .groupBy("tag")
        .agg(
            F.sum(when(col("file_id").isNotNull(), col("count"))).alias("games"),
            F.count("file_id").alias("files"),
            F.count("value").alias("distinct_values"),
            F.max(length("value")).cast("long").alias("longest_value"),
        ),
        {"games": F.max("games")},
    )
    share = col("games") / lit(archive.count_games(tag_stats.metrics["games"])).cast(
        "double"
    )
    return tag_stats.frame.where(col("tag") != "").select(
        "tag",
        "games",
        "files",
        share.alias("share"),
        "distinct_values",
        "longest_value",
    )


def find_invalid_game_lines(table: LineTable) -> DataFrame:
    """Return all lines of games whose header has a missing or duplicate required tag, or a malformed line.

    Each row includes its game's `first_line` and validation errors.
    """
    line = col("line")
    game_window = Window.partitionBy(*GAME_KEYS)
    # Malformed header lines are counted under an empty sentinel tag.
    tag = when(
        col("section") == HEADER,
        when(pgn.is_well_formed(line), pgn.extract_leading_tag(line)).otherwise(""),
    )
    tag_by_column = {
        **{f"{name}_lines": name for name in GAME_TAGS},
        "malformed_lines": "",
    }
    tag_counts = {name: col(f"{name}_lines") for name in GAME_TAGS}

    def concat_invalid_tags(conditions: dict[str, Column]) -> Column:
        return concat_ws(
            ",", *(when(is_invalid, name) for name, is_invalid in conditions.items())
        )

    return (
        table.placed_lines()
        .withColumn("tag", tag)
        .withColumns(
            {
                column: count_if(col("tag") == name).over(game_window)
                for column, name in tag_by_column.items()
            }
        )
        .where(
            greatest(
                col("malformed_lines") > 0,
                *(count != 1 for count in tag_counts.values()),
            )
        )
        .select(
            "first_line",
            "line_id",
            "file_name",
            "line",
            concat_invalid_tags(
                {name: count == 0 for name, count in tag_counts.items()}
            ).alias("missing_tags"),
            concat_invalid_tags(
                {name: count > 1 for name, count in tag_counts.items()}
            ).alias("repeated_tags"),
            "malformed_lines",
        )
    )


def quarantine_invalid_games(table: LineTable, folder: str) -> DataFrame:
    """Overwrite `folder` with the lines of invalid games and return one row of validation errors per game."""
    quarantined_lines = materialize(find_invalid_game_lines(table), path=folder).frame
    return quarantined_lines.where(col("line_id") == col("first_line")).drop(
        "first_line", "line"
    )
