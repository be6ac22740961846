"""Materialize intermediate results as Parquet in the cluster's shared checkpoint folder.

Materializing a DataFrame truncates its lineage, and the data survives executor loss. Metrics are collected
during the write, so callers can check convergence or choose a broadcast join without running a second job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gamerank.plans.files import TemporaryFolder, write_parquet
from gamerank.session import bind_to_job_session

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WORD_BYTES = 8
_run_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a folder in the warehouse, which is also shared."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/gamerank-scratch"
    )


def _get_run_folder(spark: SparkSession) -> str:
    parent = _get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, parent)
    if run_key not in _run_folders:
        _run_folders[run_key] = TemporaryFolder(spark, parent).path
    return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the application or enclosing `scratch_scope` ends."""
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside a `with` block when the block exits."""
    folder = TemporaryFolder(spark, _get_run_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame backed by storage, with its row count, variable-length data size and observed metrics."""

    frame: DataFrame
    rows: int
    variable_bytes: int
    metrics: dict[str, Any]

    @classmethod
    def empty(cls, spark: SparkSession, schema: str) -> MaterializedFrame:
        """Create an empty table without writing to storage."""
        return cls(
            spark.createDataFrame([], schema).limit(0),
            rows=0,
            variable_bytes=0,
            metrics={},
        )

    @property
    def size_bytes(self) -> int:
        """Estimated in-memory size: a word per field and per row's null bitmap, plus variable-length data."""
        return (
            self.rows * _WORD_BYTES * (len(self.frame.columns) + 1)
            + self.variable_bytes
        )

    def select(self, *columns: Column | str) -> MaterializedFrame:
        """Project columns, reusing the statistics. The projection must not add variable-length data."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> MaterializedFrame:
        """Filter rows, keeping the original row count and size as upper bounds."""
        return replace(self, frame=self.frame.where(condition))


def _variable_bytes(column: Column, data_type: DataType) -> Column | None:
    """Return an expression estimating a value's variable-length bytes, or None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(column).cast("long"), lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return coalesce(array_size(column).cast("long") * _WORD_BYTES, lit(0))
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return _variable_bytes(column.cast("string"), StringType())
    return None


def _variable_row_bytes(schema: StructType) -> Column:
    field_sizes = (
        _variable_bytes(col(f"`{field.name}`"), field.dataType) for field in schema
    )
    return sum((size for size in field_sizes if size is not None), lit(0))


def row_bytes(schema: StructType) -> Column:
    """Return an expression for a row's contribution to `MaterializedFrame.size_bytes`."""
    return _variable_row_bytes(schema) + _WORD_BYTES * (len(schema) + 1)


def materialize(
    frame: DataFrame, metrics: dict[str, Column] | None = None, path: str | None = None
) -> MaterializedFrame:
    """Write a DataFrame to `path` (scratch space by default), computing the `metrics` aggregates in the same pass."""
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    observation = Observation()
    observed_df = bind_to_job_session(frame).observe(
        observation,
        count("*").alias("_rows"),
        F.sum(_variable_row_bytes(frame.schema)).alias("_bytes"),
        *(metric.alias(name) for name, metric in (metrics or {}).items()),
    )
    write_parquet(observed_df, path)
    metric_values = observation.get
    row_count = metric_values.pop("_rows")
    variable_bytes = metric_values.pop("_bytes") or 0
    return MaterializedFrame(
        spark.read.schema(frame.schema).parquet(path),
        row_count,
        variable_bytes,
        metric_values,
    )


def materialize_partitioned(
    frame: DataFrame, column: str
) -> tuple[DataFrame, dict[Any, MaterializedFrame]]:
    """Materialize a DataFrame partitioned by a low-cardinality, non-null column.

    Return the full DataFrame and a mapping from each column value to its partition.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    write_parquet(frame.hint("rebalance", column), path, column)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    partition_stats = (
        stored_df.groupBy(column)
        .agg(count("*"), F.sum(_variable_row_bytes(frame.schema)))
        .collect()
    )
    return stored_df, {
        value: MaterializedFrame(
            stored_df.where(col(column) == value), row_count, size, {}
        )
        for value, row_count, size in partition_stats
    }


def ensure_materialized(table: DataFrame | MaterializedFrame) -> MaterializedFrame:
    """Materialize a table unless it is already materialized."""
    return table if isinstance(table, MaterializedFrame) else materialize(table)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch data.

    Intended for jobs whose intermediates are much larger than their result.
    The job's first argument must have a `sparkSession` attribute.
    """

    @wraps(job)
    def wrapper(source, *args, **kwargs) -> DataFrame:
        result_path = new_scratch_path(source.sparkSession, "result")
        with scratch_scope(source.sparkSession):
            return materialize(job(source, *args, **kwargs), path=result_path).frame

    return wrapper
