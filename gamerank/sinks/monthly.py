"""Writers for the typed games table, partitioned by month."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The partition folder name that Spark uses for null values.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _read_table(games: DataFrame, path: str) -> DataFrame:
    return (
        games.sparkSession.read.schema(games.schema)
        .parquet(path)
        .select(*games.columns)
    )


def write_by_month(games: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table with `games`, including those with a null month, and return its rows.

    Archives are roughly ordered by time, so each task writes to few partitions and no shuffle is needed.
    """
    games.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy="month"
    )
    return _read_table(games, path)


def reload_month(games: DataFrame, path: str, month: str | None) -> DataFrame:
    """Overwrite one month's partition (yyyy-MM, or None for undated games) from `games` and return the table.

    Games from other months, such as late-arriving records, are ignored and cannot overwrite their partitions.
    """
    if month is not None and not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written as yyyy-MM, not as {month!r}")
    month_games = games.where(col("month").eqNullSafe(month)).drop("month")
    month_games.write.parquet(
        f"{path}/month={month or _NULL_MONTH_PARTITION}", "overwrite"
    )
    return _read_table(games, path)
