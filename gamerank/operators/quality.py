"""Data-quality reports on raw games."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    pandas_udf,
    struct,
    when,
)

from gamerank.functions import tags
from gamerank.operators.games import seats
from gamerank.plans.scratch import materialize
from gamerank.plans.skew import with_group_aggregates
from gamerank.schema import BLACK_WON, DRAWN, TAG_COLUMNS, WHITE_WON


def profile_columns(
    games: DataFrame, columns: Sequence[str] = (*TAG_COLUMNS, "site")
) -> DataFrame:
    """Profile string columns in one scan: null, empty, placeholder and distinct counts, and the most frequent value."""
    unpivoted = games.unpivot([], list(columns), "column_name", "value").withColumn(
        "rows", lit(1)
    )
    # Add a zero-count row per column so every column appears in the report, even for an empty table.
    default_rows = games.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("rows")
    )
    value_counts = (
        unpivoted.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    value, row_count = col("value"), col("rows")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return value_counts.groupBy("column_name").agg(
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(value == "").alias("empty_rows"),
        count_rows_where(value.contains("?")).alias("placeholder_rows"),
        count(value).alias("distinct_values"),
        F.max(length(value)).cast("long").alias("longest_value"),
        F.min(when(value.isNotNull(), struct(-row_count, value)))["value"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), row_count).otherwise(0)).alias("top_rows"),
    )


def audit_categories(games: DataFrame) -> DataFrame:
    """Count incomplete games, published games, graph edges and invalid results treated as draws, per category."""
    is_incomplete = greatest(*(col(column).isNull() for column in TAG_COLUMNS))
    is_edge = (
        col("white").isNotNull()
        & col("black").isNotNull()
        & col("result").isin(WHITE_WON, BLACK_WON)
    )
    return (
        games.withColumn("category", coalesce(tags.category(), lit("")))
        .groupBy("category")
        .agg(
            count("*").alias("games"),
            count_if(is_incomplete).alias("incomplete"),
            count_if(~col("result").isin(WHITE_WON, BLACK_WON, DRAWN)).alias(
                "false_draws"
            ),
            count_if(tags.is_standard() & ~is_incomplete).alias("published"),
            count_if(tags.is_standard() & is_edge).alias("edges"),
        )
    )


def _normalize_name(column: str) -> Column:
    """Trim spaces, normalize to Unicode NFC and lowercase. Uses a UDF because Spark has no built-in NFC function."""

    def normalize(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.normalize("NFC").str.lower()

    return pandas_udf(normalize, "string")(column)


def find_name_variants(games: DataFrame) -> DataFrame:
    """Find names that differ only in case, padding or Unicode form, and map each to the most frequent spelling."""
    name_counts = seats(games).groupBy("name").agg(count("*").alias("seats"))
    normalized_names = materialize(
        name_counts.withColumn("folded", _normalize_name("name"))
    )
    grouped = with_group_aggregates(
        normalized_names,
        ["folded"],
        {"main": F.min(struct(-col("seats"), "name")), "spellings": count("*")},
    )
    variants = grouped.where(col("spellings") > 1)
    return variants.select(
        "name", col("main.name").alias("main_name"), "seats", "spellings"
    )
