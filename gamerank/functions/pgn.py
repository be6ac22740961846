"""Column expressions for parsing the header, tag lines and moves of a PGN game.

A game starts at a line beginning with `[Event `. Its header ends at the first empty line, and its movetext
runs from there to the next empty line. Only header lines that exactly match `[Tag "value"]` yield a value.
Values are returned verbatim, without trimming or unescaping.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    flatten,
    get,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from gamerank.functions.evaluation import evaluate_once
from gamerank.schema import BLACK_WON, DRAWN, UNFINISHED, WHITE_WON

GAME_START = "[Event "

_ANY_TAG_PATTERN = r"\w+"
_COMMENT_PATTERN = r"\{[^}]*\}?"
# A move is a token that starts with a letter, excluding trailing annotation symbols (! and ?).
_MOVE_PATTERN = r"(?<![^ ])([A-Za-z](?:[^ ]*[^ !?])?)"
# A comment may include the remaining clock time, e.g. { [%clk 0:02:41] }
_COMMENT_WITH_CLOCK_PATTERN = r"\{(?:[^}]*?\[%clk (\d{1,3}:\d\d:\d\d)\])?[^}]*\}?"
_REDUCED_CLOCK_PATTERN = r"\{([\d:]+)"


def _header_line_pattern(tag_pattern: str) -> Column:
    """Build the regex for a well-formed line in `extract_header` output. The last group captures the value."""
    return lit(rf'\n\[{tag_pattern} "([^\n]*)"\](?![^\n])')


def extract_header(game: Column) -> Column:
    """Extract the header from a game's text, with each line prefixed by a newline."""
    return concat(lit("\n"), substring_index(game, "\n\n", 1))


def extract_header_tags(header_text: Column | str) -> Column:
    """Extract the tag names of well-formed lines in `extract_header` output, preserving order and duplicates."""
    return regexp_extract_all(
        header_text, _header_line_pattern(f"({_ANY_TAG_PATTERN})"), 1
    )


def extract_header_values(header_text: Column | str, tag: str | None = None) -> Column:
    """Extract the values of well-formed lines in `extract_header` output, optionally for a single tag."""
    return regexp_extract_all(
        header_text,
        _header_line_pattern(_ANY_TAG_PATTERN if tag is None else re.escape(tag)),
        1,
    )


def tag_columns(header_text: Column | str, tags: Mapping[str, str]) -> Column:
    """Expand to one column per tag, holding its first value or null. `tags` maps tag names to column names."""
    return evaluate_once(
        **{
            column: get(extract_header_values(header_text, tag), 0)
            for tag, column in tags.items()
        }
    )


def extract_leading_tag(line: Column) -> Column:
    """Extract the text between a line's opening bracket and first space, or null if either is missing."""
    return when(
        line.startswith("[") & line.contains(" "),
        substr(substring_index(line, " ", 1), lit(2)),
    )


def is_well_formed(line: Column) -> Column:
    """Check whether a line exactly matches the form `[Tag "value"]`."""
    return line.rlike(rf'(?s)\A\[{_ANY_TAG_PATTERN} "..') & line.endswith('"]')


def has_tag(line: Column, tag: str) -> Column:
    """Check whether a line is well-formed and has the given tag."""
    return line.startswith(f'[{tag} "') & line.endswith('"]') & (line != f'[{tag} "]')


def extract_tag_value(line: Column, tag: str) -> Column:
    """Extract the value from a well-formed line, or null if the line has a different tag."""
    prefix, suffix = f'[{tag} "', '"]'
    value = substring(line, len(prefix) + 1, length(line) - len(prefix + suffix))
    return when(line.startswith(prefix), value)


def extract_moves(movetext: Column | str) -> Column:
    """Extract the plies (half-moves), dropping move numbers, comments, annotation symbols and the result."""
    return regexp_extract_all(
        regexp_replace(movetext, _COMMENT_PATTERN, " "), lit(_MOVE_PATTERN)
    )


def extract_movetext_result(movetext: Column | str) -> Column:
    """Extract the result at the end of the movetext, ignoring comments. Null if the last token is not a result."""
    last_token = substring_index(
        rtrim(regexp_replace(movetext, _COMMENT_PATTERN, " ")), " ", -1
    )
    return when(last_token.isin(WHITE_WON, BLACK_WON, DRAWN, UNFINISHED), last_token)


def _split_before(token_pattern: str, movetext: Column | str) -> Column:
    """Split movetext before each matching token, reducing each comment to `{` plus its first clock time, if any."""
    reduced = regexp_replace(movetext, _COMMENT_WITH_CLOCK_PATTERN, " {$1 ")
    segments = split(concat(lit(" "), reduced), f" (?={token_pattern})")
    return F.filter(segments, lambda _, index: index > 0)


def _clock_to_seconds(clock: Column) -> Column:
    hours = substring_index(clock, ":", 1)
    minutes = substring(clock, -5, 2)
    seconds = substring(clock, -2, 2)
    return (
        hours.try_cast("int") * 3600
        + minutes.try_cast("int") * 60
        + seconds.try_cast("int")
    )


def split_plies(movetext: Column | str) -> Column:
    """Split movetext into one segment per ply: the move token and everything up to the next move."""
    return _split_before("[0-9.]*+[A-Za-z]", movetext)


def _extract_annotated_move(piece: Column) -> Column:
    return ltrim(substring_index(piece, " ", 1), lit("0123456789."))


def bare_move(piece: Column) -> Column:
    """Extract the move from a `split_plies` segment, stripping any move number prefix and annotation symbols."""
    return rtrim(_extract_annotated_move(piece), lit("!?"))


def move_columns(piece: Column) -> list[Column]:
    """Parse a `split_plies` segment into `move`, `annotation` (! and ?) and `clock_seconds` (first clock time)."""
    token = _extract_annotated_move(piece)
    move = bare_move(piece)
    clock_seconds = when(
        piece.contains("{"),
        _clock_to_seconds(regexp_extract(piece, _REDUCED_CLOCK_PATTERN, 1)),
    )
    annotation = substr(token, length(move) + 1)
    return [
        move.alias("move"),
        annotation.alias("annotation"),
        clock_seconds.alias("clock_seconds"),
    ]


def extract_clock_readings(movetext: Column | str) -> Column:
    """Return an array with one struct per clock comment: the preceding `move_no` and the `seconds_left`."""

    def parse_readings(piece: Column) -> Column:
        move_no = substring_index(piece, ".", 1).cast("int").alias("move_no")
        clocks = regexp_extract_all(piece, lit(_REDUCED_CLOCK_PATTERN))
        return transform(
            clocks,
            lambda clock: struct(
                move_no, _clock_to_seconds(clock).alias("seconds_left")
            ),
        )

    return flatten(transform(_split_before(r"\d{1,4}\.", movetext), parse_readings))
