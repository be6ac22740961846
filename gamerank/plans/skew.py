"""Skew-aware joins using hot key detection and salting.

A key is hot if its rows alone would fill half a shuffle partition. This limits hot keys to about twice the
partition count regardless of data size, so they are always safe to send to every task. They are detected
by sampling; sampling error can affect load balance but never the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gamerank.plans.scratch import MaterializedFrame, ensure_materialized

# Groups below this row count are never split, since a single task can process them quickly.
MIN_HOT_ROWS_SETTING = "spark.gamerank.hotKey.minRows"
_DEFAULT_MIN_HOT_ROWS = 100_000

KEY_HASH_COLUMN = "_key_hash"
_SALT_COLUMN = "_salt"

# Each split of a hot key is about an eighth of a partition, so hash partitioning distributes the splits evenly.
SAMPLES_PER_SPLIT = 32
_SPLITS_PER_PARTITION = 8

_MAX_PARTITION_BYTES = 512 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scan_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, according to Spark's plan statistics."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


def choose_partition_count(table: MaterializedFrame) -> int:
    """Return the shuffle partition count, reduced for small tables or increased to limit partition size."""
    spark = table.frame.sparkSession
    max_useful_partitions = math.ceil(4 * table.rows / get_min_hot_rows(spark))
    return max(
        min(get_shuffle_partitions(spark), max_useful_partitions),
        math.ceil(table.size_bytes / _MAX_PARTITION_BYTES),
        1,
    )


def estimate_usable_cores(table: MaterializedFrame) -> int:
    """Estimate how many cluster cores can be used to process a table of this size."""
    return min(
        choose_partition_count(table),
        table.frame.sparkSession.sparkContext.defaultParallelism,
    )


def may_be_skewed(spark: SparkSession, rows: int) -> bool:
    """Return whether a table is large enough to justify hot key detection."""
    return rows > 4 * get_min_hot_rows(spark)


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Return a null-safe 64-bit hash of the key columns. Collisions only cause keys to be split the same way."""
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class KeySample:
    """A sample of a few hundred rows per shuffle partition, with `KEY_HASH_COLUMN` added.

    A key is hot if its row count in the sample exceeds `hot_from`.
    """

    frame: DataFrame
    hot_from: float

    @classmethod
    def draw(
        cls, frame: DataFrame, keys: Sequence[Column | str], rows: int
    ) -> KeySample:
        spark = frame.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        fraction = min(
            1.0,
            num_partitions * _SPLITS_PER_PARTITION * SAMPLES_PER_SPLIT / max(rows, 1),
        )
        hot_key_threshold = max(get_min_hot_rows(spark), rows / (2 * num_partitions))
        return cls(
            frame.sample(fraction, seed=0).withColumn(KEY_HASH_COLUMN, key_hash(keys)),
            hot_key_threshold * fraction,
        )


def _compute_hot_key_splits(
    frame: DataFrame, keys: Sequence[str], rows: int
) -> dict[int, int]:
    """Map each hot key's `key_hash` to its number of splits, in descending order of frequency."""
    if not may_be_skewed(frame.sparkSession, rows):
        return {}
    sample = KeySample.draw(frame.select(*keys), keys, rows)
    hot_key_counts = (
        sample.frame.groupBy(KEY_HASH_COLUMN)
        .count()
        .where(col("count") > sample.hot_from)
        .collect()
    )
    return {
        key: math.ceil(count / SAMPLES_PER_SPLIT)
        for key, count in sorted(hot_key_counts, key=lambda row: -row["count"])
    }


def find_hot_key_hashes(frame: DataFrame, keys: Sequence[str], rows: int) -> list[int]:
    """Return the `key_hash` of each hot key. `rows` is an upper bound on the DataFrame's row count."""
    return list(_compute_hot_key_splits(frame, keys, rows))


class Salting:
    """Salts hot keys on the large side of a join and replicates the matching lookup rows."""

    def __init__(self, frame: DataFrame, keys: Sequence[str], rows: int):
        self._pieces: Column | None = None
        self.join_keys = list(keys)
        if hot_key_splits := _compute_hot_key_splits(frame, keys, rows):
            splits_by_hash = map_from_arrays(
                lit(list(hot_key_splits)), lit(list(hot_key_splits.values()))
            )
            hash_col = key_hash(keys)
            self._pieces = when(
                hash_col.isin(*hot_key_splits), splits_by_hash[hash_col]
            ).otherwise(1)
            self.join_keys.append(_SALT_COLUMN)

    def spread(self, frame: DataFrame) -> DataFrame:
        """Salt each row on the large side using a hash of its values, so task retries are deterministic."""
        if self._pieces is None:
            return frame
        return frame.withColumn(
            _SALT_COLUMN, pmod(xxhash64(*frame.columns), self._pieces).cast("int")
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key. Expects one row per key."""
        if self._pieces is None:
            return lookup_df
        return lookup_df.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._pieces - 1))
        )

    def join(
        self,
        salted_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        hint: str = "merge",
    ) -> DataFrame:
        """Join the output of `spread` on `join_keys` to a table with one row per key, retaining the salt column."""
        return salted_df.join(self.copy(lookup_df).hint(hint), self.join_keys, how)


def fits_broadcast(table: MaterializedFrame) -> bool:
    """Return whether a table's measured size is within the session's broadcast threshold."""
    threshold = table.frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return table.size_bytes <= int(amount) * 1024 ** (
        "kmgtp".index(unit) + 1 if unit else 0
    )


def _frame(facts: DataFrame | MaterializedFrame) -> DataFrame:
    return facts.frame if isinstance(facts, MaterializedFrame) else facts


def _count_rows(facts: DataFrame | MaterializedFrame) -> int:
    return facts.rows if isinstance(facts, MaterializedFrame) else facts.count()


def lookup_join(
    facts: DataFrame | MaterializedFrame,
    lookup_table: DataFrame | MaterializedFrame,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed `facts` to a lookup table with one row per join key.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled and the hot
    keys in `facts` are salted. Rows in `facts` should be distinct, since duplicates get the same salt.
    """
    lookup_table = ensure_materialized(lookup_table)
    if fits_broadcast(lookup_table):
        return _frame(facts).join(broadcast(lookup_table.frame), list(on), how)
    salting = Salting(_frame(facts), on, _count_rows(facts))
    return salting.join(salting.spread(_frame(facts)), lookup_table.frame, how).drop(
        _SALT_COLUMN
    )


class RoleLookup:
    """Joins a fact table to a lookup table through several foreign keys (`roles`), such as white and black.

    Hot keys are detected at most once and cached, so iterative jobs can join a new table in each iteration.
    """

    def __init__(self, facts: DataFrame | MaterializedFrame, roles: Sequence[str]):
        self._facts, self._roles = facts, roles

    @cached_property
    def _saltings(self) -> dict[str, Salting]:
        row_count = _count_rows(self._facts)
        return {
            role: Salting(_frame(self._facts), [role], row_count)
            for role in self._roles
        }

    def attach(
        self, lookup_table: DataFrame | MaterializedFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join each role column to the lookup table's `key`, adding its other columns as `<role>_<column>`."""
        lookup_table, joined_df = ensure_materialized(lookup_table), _frame(self._facts)
        for role in self._roles:
            renamed_df = lookup_table.frame.toDF(
                *(
                    role if c == key else f"{role}_{c}"
                    for c in lookup_table.frame.columns
                )
            )
            if fits_broadcast(lookup_table):
                joined_df = joined_df.join(broadcast(renamed_df), role, how)
            else:
                salting = self._saltings[role]
                joined_df = salting.join(
                    salting.spread(joined_df), renamed_df, how
                ).drop(_SALT_COLUMN)
        return joined_df


def with_group_aggregates(
    table: MaterializedFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group `aggregates` to each row. Groups can be any size, but `keys` must be non-null.

    Tables too small for skew to matter use a window. Larger tables are aggregated and joined back.
    """
    if not may_be_skewed(table.frame.sparkSession, table.rows):
        window = Window.partitionBy(*keys)
        return table.frame.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    aggregated_df = table.frame.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(table, aggregated_df, keys, "inner").select(
        *table.frame.columns, *aggregates
    )
