"""Parse games from an unordered table of PGN lines with columns `line_id`, `file_name` and `line`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    last,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from gamerank.functions import pgn
from gamerank.plans.ordering import SLICE_COLUMN, slice_hot_groups
from gamerank.schema import GAME_TAGS, RANKING_TAGS

_FIRST_TAG = "Event"
_SLICE_KEYS = ("file_name", SLICE_COLUMN)
# The columns of `LineTable.placed_lines` that identify a game. Grouping by them needs no further shuffle.
GAME_KEYS = (*_SLICE_KEYS, "first_line")
# Values of the `section` column, which increments at each empty line within a game.
HEADER, MOVETEXT = 0, 1


def filter_lines(
    lines: DataFrame,
    tags: Iterable[str] | None = None,
    condition: Column | str | None = None,
) -> DataFrame:
    """Keep lines that begin with one of `tags` and meet `condition`. If neither is given, drop only empty lines."""
    if tags is None and condition is None:
        return lines.where(col("line") != "")
    if tags is not None:
        lines = lines.where(pgn.extract_leading_tag(col("line")).isin(list(tags)))
    return lines if condition is None else lines.where(condition)


def filter_and_tag_lines(
    lines: DataFrame,
    tags: Iterable[str] | None = GAME_TAGS,
    condition: Column | str | None = None,
) -> DataFrame:
    """Apply `filter_lines`, then add each line's leading `tag` and a `for_ranking` flag for tags that rankings need."""
    tag = pgn.extract_leading_tag(col("line"))
    tagged = filter_lines(lines, tags, condition).select(
        "line_id", "file_name", tag.alias("tag"), "line"
    )
    return tagged.withColumn(
        "for_ranking", col("tag").isin(*RANKING_TAGS).eqNullSafe(True)
    )


def _is_game_start() -> Column:
    return col("line").startswith(pgn.GAME_START)


class LineTable:
    """Reads games from a table of lines. Each game is identified by the `line_id` and `file_name` of its first line.

    IDs may have gaps and files may interleave. Large files are split at sampled game boundaries, so they are
    processed in parallel, no game spans partitions, and the lines are shuffled only once.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def keep_lines(self, condition: Column | str) -> LineTable:
        """Return a new table filtered by a condition on `line`."""
        return LineTable(self._lines.where(condition))

    def games(self, tags: Mapping[str, str] = GAME_TAGS) -> DataFrame:
        """Return one row per game, including incomplete games, with a column per tag (null if not in the header).

        Moves and unused tags are filtered out at the scan. For each tag, a window in descending line order finds
        the nearest following line that has the tag or ends the header, which avoids collecting a game's lines.
        """
        line = col("line")
        line_id_desc = desc("line_id")
        filtered_lines = self._sliced().where(
            (line == "") | pgn.extract_leading_tag(line).isin(_FIRST_TAG, *tags)
        )
        reversed_lines = filtered_lines.repartition(*_SLICE_KEYS).sortWithinPartitions(
            *_SLICE_KEYS, line_id_desc
        )
        lookahead_window = (
            Window.partitionBy(*_SLICE_KEYS)
            .orderBy(line_id_desc)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def find_tag_line(tag: str) -> Column:
            matching_line = when(pgn.has_tag(line, tag), line)
            if tag == _FIRST_TAG:
                return matching_line
            return last(
                matching_line.when(col("ends_header"), ""), ignorenulls=True
            ).over(lookahead_window)

        tag_values = (
            pgn.extract_tag_value(col(column), tag).alias(column)
            for tag, column in tags.items()
        )
        return (
            reversed_lines.withColumn("ends_header", _is_game_start() | (line == ""))
            .withColumns({column: find_tag_line(tag) for tag, column in tags.items()})
            .where(_is_game_start())
            .select("line_id", "file_name", *tag_values)
        )

    def placed_lines(self) -> DataFrame:
        """Return each line with its `GAME_KEYS` and `section`, dropping lines before a file's first game."""
        running_window = (
            Window.partitionBy(*_SLICE_KEYS)
            .orderBy("line_id")
            .rowsBetween(Window.unboundedPreceding, 0)
        )

        def get_game_start_value(column: str) -> Column:
            return F.max(when(_is_game_start(), col(column))).over(running_window)

        return (
            self._sliced()
            .withColumn("gaps", count_if(col("line") == "").over(running_window))
            .withColumns(
                {
                    "first_line": get_game_start_value("line_id"),
                    "section": col("gaps") - get_game_start_value("gaps"),
                }
            )
            .where(col("first_line").isNotNull())
            .drop("gaps")
        )

    def headers(self, tags: Mapping[str, str]) -> DataFrame:
        """Return the same rows as `games`, plus a `header_lines` count that includes malformed lines."""
        line = col("line")

        def get_first_tag_value(tag: str) -> Column:
            return pgn.extract_tag_value(
                min_by(line, when(pgn.has_tag(line, tag), col("line_id"))), tag
            )

        by_game = (
            self.placed_lines().where(col("section") == HEADER).groupBy(*GAME_KEYS)
        )
        games = by_game.agg(
            *(get_first_tag_value(tag).alias(name) for tag, name in tags.items()),
            count("*").alias("header_lines"),
        )
        return games.withColumnRenamed("first_line", "line_id").drop(SLICE_COLUMN)

    def movetexts(self, tags: Mapping[str, str]) -> DataFrame:
        """Return one row per game, with a column per tag and its `movetext` as a single line (empty if missing)."""
        line, section = col("line"), col("section")
        predicates = {
            column: (section == HEADER) & pgn.has_tag(line, tag)
            for tag, column in tags.items()
        }
        predicates["movetext"] = (section == MOVETEXT) & (line != "")
        sorted_line_arrays = (
            sort_array(collect_list(when(predicate, struct("line_id", "line"))))[
                "line"
            ].alias(column)
            for column, predicate in predicates.items()
        )
        filtered_lines = self.placed_lines().where(
            reduce(or_, predicates.values(), _is_game_start())
        )
        return (
            filtered_lines.groupBy(*GAME_KEYS)
            .agg(*sorted_line_arrays)
            .select(
                col("first_line").alias("line_id"),
                "file_name",
                *(
                    pgn.extract_tag_value(get(column, 0), tag).alias(column)
                    for tag, column in tags.items()
                ),
                array_join("movetext", " ").alias("movetext"),
            )
        )

    def _sliced(self) -> DataFrame:
        sliced = slice_hot_groups(
            self._lines,
            ["file_name"],
            ["line_id"],
            self._lines.count(),
            _is_game_start(),
        )
        unsliced = self._lines.withColumn(SLICE_COLUMN, lit(0))
        return (unsliced if sliced is None else sliced).select(
            "line_id", "file_name", "line", SLICE_COLUMN
        )
