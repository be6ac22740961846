"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, lit, pmod, struct, xxhash64

from gamerank.plans.scratch import MaterializedFrame, row_bytes, materialize


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so that other input columns cannot collide with intermediate columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def nest_as_document(documents: DataFrame) -> DataFrame:
    """Nest all columns in a `document` struct, preserving them without colliding with intermediate columns."""
    return documents.select(struct("*").alias("document"))


def text_hash(text: Column | str) -> Column:
    """Hash the text to distinguish rows that share an id but differ in content."""
    return xxhash64(text)


def row_key(doc_id: Column, content_hash: Column) -> Column:
    """Build a non-null join `key` that is equal for rows with the same id and `text_hash`."""
    return concat_ws(" ", doc_id.cast("long"), content_hash).alias("key")


def split_for_broadcast(
    table: MaterializedFrame, max_bytes: int
) -> Iterator[DataFrame]:
    """Split a table into disjoint blocks small enough to broadcast. None exceeds `max_bytes` by more than one row."""
    if table.size_bytes <= max_bytes:
        yield table.frame
        return
    columns = table.frame.columns
    # Hash into buckets of roughly the target size, then split oversized buckets using a running sum of row sizes.
    bucket_id = pmod(
        xxhash64(*columns), lit(math.ceil(1.25 * table.size_bytes / max_bytes))
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    split_id = ceil(
        F.sum(row_bytes(table.frame.schema)).over(running_window) / max_bytes
    )
    bucketed_df = materialize(
        table.frame.withColumn("_part", bucket_id).withColumn("_cut", split_id)
    ).frame
    for block in bucketed_df.select("_part", "_cut").distinct().collect():
        yield bucketed_df.where(
            (col("_part") == block["_part"]) & (col("_cut") == block["_cut"])
        ).select(*columns)
