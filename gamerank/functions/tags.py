"""Column expressions that parse a game's tags into typed values.

Tags are unvalidated strings. Every expression here returns null for a malformed value. None of them trims
or repairs its input or raises an error, regardless of the session's ANSI mode or time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    lpad,
    regexp_extract,
    replace,
    substr,
    substring,
    substring_index,
    unix_date,
    when,
)

from gamerank.schema import (
    ALL_GAMES,
    BLACK,
    BLACK_WON,
    DRAW,
    STANDARD_CATEGORIES,
    WHITE,
    WHITE_WON,
)

# Event values look like "Rated Blitz game". The category follows this prefix, which is skipped without validation.
_EVENT_PREFIX = "Rated "

# Validation patterns for tag values.
_DATE_PATTERN = r"\A(?!0000)\d{4}\.\d\d\.\d\d\z"
_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_RATING_PATTERN = r"\A\d{1,4}\z"
_OPENING_CODE_PATTERN = r"\A[A-E]\d\d\z"
_TIME_CONTROL_PATTERN = r"\A(\d{1,6})\+(\d{1,6})\z"

_SECONDS_PER_DAY = 86_400


def category(event: str = "event") -> Column:
    """Extract the speed category from an Event value, or an empty string if the value is too short."""
    return substring_index(substr(event, lit(len(_EVENT_PREFIX) + 1)), " ", 1)


def is_standard(category: str = "category") -> Column:
    """Check whether a category exactly matches one of the four standard speeds."""
    return col(category).isin(*STANDARD_CATEGORIES)


def matches_selector(selector: str, category: str = "category") -> Column:
    """Check whether a category starts with the selector (case-sensitive). `ALL_GAMES` also matches standard speeds."""
    matches_prefix = col(category).startswith(selector)
    return (
        matches_prefix | is_standard(category)
        if selector == ALL_GAMES
        else matches_prefix
    )


def parse_winner(result: str = "result") -> Column:
    """Map a result to W, B or D. Unfinished games and unknown results count as draws; null stays null."""
    result_col = col(result)
    return (
        when(result_col == WHITE_WON, WHITE)
        .when(result_col == BLACK_WON, BLACK)
        .when(result_col.isNotNull(), DRAW)
    )


def white_points(result: str = "result") -> Column:
    """Return white's score (1, 0.5 or 0), using the same rules as `parse_winner`."""
    result_col = col(result)
    return (
        when(result_col == WHITE_WON, 1.0)
        .when(result_col == BLACK_WON, 0.0)
        .when(result_col.isNotNull(), 0.5)
    )


def parse_rating(elo: str) -> Column:
    """Parse a rating of one to four digits as an integer."""
    return when(col(elo).rlike(_RATING_PATTERN), col(elo).try_cast("int"))


def parse_date(utc_date: str = "utc_date") -> Column:
    """Parse a date in yyyy.MM.dd format."""
    iso_date = replace(utc_date, lit("."), lit("-"))
    return when(col(utc_date).rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def is_before(day: datetime.date, utc_date: str = "utc_date") -> Column:
    """Check whether a valid date is before `day`. Compares strings so predicate pushdown can skip row groups."""
    return col(utc_date) < day.isoformat().replace("-", ".")


def to_epoch_seconds(date: Column, utc_time: str = "utc_time") -> Column:
    """Convert a UTC date and an HH:mm:ss time to seconds since the epoch."""
    hours, minutes, seconds = (
        substring(utc_time, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    midnight = unix_date(date).cast("long") * _SECONDS_PER_DAY
    return when(
        col(utc_time).rlike(_TIME_PATTERN),
        midnight + hours * 3600 + minutes * 60 + seconds,
    )


def month_number(date: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_no: str = "month_no") -> Column:
    """Format a `month_number` as yyyy-MM."""
    year = floor(col(month_no) / 12)
    month = col(month_no) % 12 + 1
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )


def is_opening_code(eco: str = "eco") -> Column:
    """Check whether a value is one of the 500 ECO opening codes, A00 to E99."""
    return col(eco).rlike(_OPENING_CODE_PATTERN)


def base_seconds(time_control: str = "time_control") -> Column:
    """Extract the base time from a time control such as 180+2."""
    return regexp_extract(time_control, _TIME_CONTROL_PATTERN, 1).try_cast("int")


def increment_seconds(time_control: str = "time_control") -> Column:
    """Extract the per-move increment from a time control such as 180+2."""
    return regexp_extract(time_control, _TIME_CONTROL_PATTERN, 2).try_cast("int")


def round_down(value: Column, step: int) -> Column:
    """Round a value down to the nearest multiple of `step`."""
    return (floor(value / step) * step).cast("int")


def expected_points(rating_gap: Column) -> Column:
    """Return a player's expected Elo score against an opponent rated `rating_gap` lower."""
    return 1 / (1 + F.pow(lit(10.0), -rating_gap / 400))
