"""Skew-tolerant running totals, ranks and top-N over ordered groups.

A plain window sorts each group in one task. Here, hot groups are range-partitioned into slices at sampled
sort keys. Each slice is windowed independently, then combined with the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from gamerank.plans.scratch import MaterializedFrame, materialize
from gamerank.plans.skew import (
    KEY_HASH_COLUMN,
    SAMPLES_PER_SPLIT,
    KeySample,
    key_hash,
    lookup_join,
    may_be_skewed,
)

# Each slice contains at least its sampled rows, so this many overlap rows are available to the next slice.
MAX_LOOKBACK_ROWS = SAMPLES_PER_SPLIT

SLICE_COLUMN = "_slice"
_HOT_GROUP_COLUMN = "_hot_group"
_IS_OVERLAP_COLUMN = "_borrowed"


def _sort_key(order_by: Sequence[str]) -> Column:
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])


def _group_keys(keys: Sequence[str], order_by: Sequence[str]) -> list[Column]:
    """Return the key columns, or a value shared by all rows if there are none. A literal would prevent a hash join."""
    return [col(key) for key in keys] or [isnull(order_by[0])]


def _find_slice_boundaries(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
    boundary_condition: Column | None,
) -> MaterializedFrame:
    """Find the sort keys at which each hot group's slices start. Their number is bounded by the sample size."""
    sample = KeySample.draw(frame, _group_keys(keys, order_by), row_count)
    is_candidate = lit(True) if boundary_condition is None else boundary_condition
    boundaries = sort_array(collect_list(when(is_candidate, _sort_key(order_by))))
    if boundary_condition is None:
        boundaries = F.filter(
            boundaries, lambda _, index: (index > 0) & (index % SAMPLES_PER_SPLIT == 0)
        )
    groups = sample.frame.groupBy(col(KEY_HASH_COLUMN).alias(_HOT_GROUP_COLUMN)).agg(
        boundaries.alias("_cuts"), count("*").alias("sampled")
    )
    hot_groups = groups.where(col("sampled") > sample.hot_from) if keys else groups
    return materialize(hot_groups.drop("sampled"), {"most": F.max(size("_cuts"))})


def slice_hot_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
    boundary_condition: Column | None = None,
) -> DataFrame | None:
    """Add `SLICE_COLUMN` to split hot groups into contiguous ranges, or return None if no group is hot.

    `row_count` may be exact or an upper bound. If `boundary_condition` is set, boundaries fall only on rows
    that satisfy it. Without keys, the whole DataFrame is one group and is always sliced.
    """
    if keys and not may_be_skewed(frame.sparkSession, row_count):
        return None
    boundaries = _find_slice_boundaries(
        frame, keys, order_by, row_count, boundary_condition
    )
    if keys and not boundaries.rows:
        return None
    sliced = frame.join(
        broadcast(boundaries.frame),
        key_hash(_group_keys(keys, order_by)) == col(_HOT_GROUP_COLUMN),
        "left",
    )
    sliced = sliced.withColumn(SLICE_COLUMN, lit(0))
    # Binary search for the number of boundaries at or below the row's sort key, one slice index bit at a time.
    for bit in reversed(range((boundaries.metrics["most"] or 1).bit_length())):
        candidate_slice = col(SLICE_COLUMN) + (1 << bit)
        reaches_boundary = get("_cuts", candidate_slice - 1) <= _sort_key(order_by)
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            when(reaches_boundary, candidate_slice).otherwise(col(SLICE_COLUMN)),
        )
    return sliced.drop("_cuts")


class OrderedGroups:
    """Window operations on a materialized table, grouped by `keys` and sorted within each group by `order_by`.

    `order_by` is ascending and must be unique within a group. The `keys` and `order_by` columns must be non-null.
    """

    def __init__(
        self, table: MaterializedFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        sliced = slice_hot_groups(table.frame, keys, order_by, table.rows)
        self._frame, self._slice_keys = (
            (table.frame, self._keys)
            if sliced is None
            else (sliced, [*keys, SLICE_COLUMN])
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered per-slice window, for use in the `nearby` expressions passed to `running`."""
        return Window.partitionBy(*self._slice_keys).orderBy(*self._order)

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        nearby: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates and lookback columns within each group.

        `sums` (of non-null values) and `maxima` are cumulative up to and including the current row.
        `nearby` holds expressions over `window` that look back at most `MAX_LOOKBACK_ROWS` rows.
        """
        sums, maxima, nearby = sums or {}, maxima or {}, nearby or {}
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sum_aggs = {name: F.sum(value) for name, value in sums.items()}
        max_aggs = {name: F.max(value) for name, value in maxima.items()}
        if SLICE_COLUMN not in self._slice_keys:
            columns = {
                name: aggregate.over(running_window)
                for name, aggregate in {**sum_aggs, **max_aggs}.items()
            }
            return self._frame.withColumns({**columns, **nearby})

        rows = self._frame.withColumn(_IS_OVERLAP_COLUMN, lit(False))
        if nearby:
            rows = rows.unionByName(self._slice_tails())
        slice_aggs = {
            name: F.sum(when(~col(_IS_OVERLAP_COLUMN), value)).over(running_window)
            for name, value in sums.items()
        }
        slice_aggs |= {
            name: aggregate.over(running_window) for name, aggregate in max_aggs.items()
        }
        prefix_aggs = col("_carry")
        combined_aggs = {
            name: col(name) + coalesce(prefix_aggs[name], lit(0)) for name in sum_aggs
        }
        combined_aggs |= {name: greatest(name, prefix_aggs[name]) for name in max_aggs}
        return (
            rows.withColumns({**slice_aggs, **nearby})
            .where(~col(_IS_OVERLAP_COLUMN))
            .join(broadcast(self._carry(sum_aggs, max_aggs)), self._slice_keys, "left")
            .withColumns(combined_aggs)
            .drop(SLICE_COLUMN, _HOT_GROUP_COLUMN, _IS_OVERLAP_COLUMN, "_carry")
        )

    def _hot_rows(self) -> DataFrame:
        return self._frame.where(col(_HOT_GROUP_COLUMN).isNotNull())

    def _carry(
        self, sum_aggs: Mapping[str, Column], max_aggs: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per slice of a hot group, with the aggregates of all preceding slices."""
        per_slice = (
            self._hot_rows()
            .groupBy(_HOT_GROUP_COLUMN, *self._slice_keys)
            .agg(
                *(
                    aggregate.alias(name)
                    for name, aggregate in {**sum_aggs, **max_aggs}.items()
                )
            )
        )
        preceding_window = (
            Window.partitionBy(_HOT_GROUP_COLUMN, *self._keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            F.sum(name).over(preceding_window).alias(name) for name in sum_aggs
        ]
        prefix_aggs += [
            F.max(name).over(preceding_window).alias(name) for name in max_aggs
        ]
        return per_slice.select(*self._slice_keys, struct(*prefix_aggs).alias("_carry"))

    def _slice_tails(self) -> DataFrame:
        """Return each slice's last rows, assigned to the next slice as overlap for lookback expressions."""
        descending_order = [col(column).desc() for column in self._order]
        tails = top_n_per_group(
            self._hot_rows(),
            self._slice_keys,
            descending_order,
            MAX_LOOKBACK_ROWS,
            "_back",
        )
        return tails.drop("_back").withColumns(
            {SLICE_COLUMN: col(SLICE_COLUMN) + 1, _IS_OVERLAP_COLUMN: lit(True)}
        )


def top_n_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark applies limits of up to 1,000 map-side before the shuffle, so a hot group shuffles at most
    `limit` rows per task.
    """
    ranked = frame.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_column) <= limit)


def with_preceding_row_count(
    table: MaterializedFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `ahead`, the number of rows in the group that sort strictly before each row. Handles any number of ties."""
    if keys and not may_be_skewed(table.frame.sparkSession, table.rows):
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
        return table.frame.withColumn("ahead", rank.cast("long") - 1)
    tie_counts = materialize(
        table.frame.groupBy(*keys, *order_by).agg(count("*").alias("tied"))
    )
    running_counts = OrderedGroups(tie_counts, keys, order_by).running(
        sums={"through": col("tied")}
    )
    preceding_counts = running_counts.select(
        *keys, *order_by, (col("through") - col("tied")).alias("ahead")
    )
    return lookup_join(table, preceding_counts, [*keys, *order_by], "inner")
