"""Test data builders and assertion helpers."""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gamerank.schema import GAME_TAGS, TAG_COLUMNS

_TAG_FIELDS = [(column, pa.string()) for column in TAG_COLUMNS]
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")

TABLE_SCHEMAS = {
    "raw_games": pa.schema(
        [("game_id", pa.int64()), *_TAG_FIELDS, ("site", pa.string())]
    ),
    "pgn_lines": pa.schema(
        [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
    ),
    "pgn_files": pa.schema(
        [
            ("file_name", pa.string()),
            ("landed_at", _UTC_TIMESTAMP),
            ("content", pa.binary()),
        ]
    ),
    "game_feed": pa.schema(
        [
            ("delivery_id", pa.int64()),
            ("received_at", _UTC_TIMESTAMP),
            ("site", pa.string()),
            ("revision", pa.int32()),
        ]
        + _TAG_FIELDS
    ),
    "ranking_requests": pa.schema(
        [
            ("request_id", pa.int64()),
            ("iterations", pa.string()),
            ("on_event", pa.string()),
        ]
    ),
}

_DEFAULT_TAGS = {
    "event": "Rated Blitz game",
    "utc_date": "2024.01.01",
    "utc_time": "00:00:00",
    "white_elo": "1500",
    "black_elo": "1500",
    "eco": "C00",
    "opening": "French Defense: Normal Variation",
    "time_control": "300+0",
    "termination": "Normal",
}


def make_game(
    white: str | None, black: str | None, result: str | None = "1-0", **overrides
) -> dict:
    """Build a game record, using defaults for unspecified tags."""
    return {
        **_DEFAULT_TAGS,
        "white": white,
        "black": black,
        "result": result,
        **overrides,
    }


# Covers parallel edges, a cycle, a player without wins, isolated players, draws and unranked categories.
TEN_GAMES = [
    make_game("ann", "bob", "1-0"),
    make_game(
        "bob", "ann", "0-1", event="Rated Blitz tournament https://example.org/t/1"
    ),
    make_game("ann", "cat", "1-0", event="Rated Bullet game"),
    make_game("eve", "ann", "1-0", event="Rated UltraBullet game"),
    make_game("bob", "cat", "1-0", event="Rated Classical game"),
    make_game("ann", "cat", "0-1", event="Rated Rapid game"),
    make_game("fay", "bob", "1/2-1/2"),
    make_game("cat", "dan", "1-0", event="Rated Bullet game"),
    make_game("dan", "ann", "*", event="Rated Classical game"),
    make_game("dan", "bob", "1-0", event="Casual Blitz game"),
]


def pgn_text(games: Iterable[Mapping]) -> str:
    """Serialize games as PGN text, omitting tags whose value is None."""

    def format_game(row: Mapping) -> str:
        header = "".join(
            f'[{tag} "{row[column]}"]\n'
            for tag, column in GAME_TAGS.items()
            if row[column] is not None
        )
        return (
            header
            + '[WhiteRatingDiff "+8"]\n\n1. e4 { [%clk 0:05:00] } e6 2. d4 1-0\n\n'
        )

    return "".join(map(format_game, games))


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table]))


def make_games_df(spark: SparkSession, games: Iterable[Mapping]) -> DataFrame:
    """Build a raw_games DataFrame, defaulting to sequential game IDs and unique sites."""
    rows = (
        {"game_id": game_id, "site": f"site-{game_id}", **row}
        for game_id, row in enumerate(games)
    )
    return frame(spark, "raw_games", rows)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table]), path)


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to a data directory and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_rows(result: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC regardless of the system time zone."""

    def normalize_timestamp(value):
        if isinstance(value, datetime.datetime):
            return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value

    return [
        tuple(map(normalize_timestamp, row.values()))
        for row in result.toArrow().to_pylist()
    ]


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats within the given tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=min(tolerance, 1e-9)
            )
        return left == right

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the `with` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the shuffle bytes a job writes. Files are scanned before each write because Spark deletes unused ones."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes = {}
    original_init = DataFrameWriter.__init__

    def scan_shuffle_files() -> None:
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size

    def scan_before_write(writer: DataFrameWriter, df: DataFrame) -> None:
        scan_shuffle_files()
        original_init(writer, df)

    scan_shuffle_files()
    baseline_bytes = sum(file_sizes.values())
    with mock.patch.object(DataFrameWriter, "__init__", scan_before_write):
        job()
    scan_shuffle_files()
    return sum(file_sizes.values()) - baseline_bytes
