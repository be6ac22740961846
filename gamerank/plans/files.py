"""File system utilities that use the cluster's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARKER = "_SUCCESS"
_BUCKET_FILE = re.compile(r"part-.*_[0-9]+\..*")


class Bucketing(NamedTuple):
    """A table layout partitioned by `folder_column`, with Spark's native hash bucketing on `key`."""

    folder_column: str
    key: str
    buckets: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _extract_paths(spark: SparkSession, entries) -> list[str]:
    """Return all paths in a listing, fetched from the JVM in one call."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
    return (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        if paths
        else []
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, file_system.listStatus(hadoop_path))
    )


def find_hidden_files(
    spark: SparkSession, pattern: str, suffixes: tuple[str, ...]
) -> Iterator[str]:
    """Recursively search a path or glob for files that end in one of `suffixes` and that Spark skips as hidden."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    listings = [file_system.globStatus(hadoop_path)]
    while listings:
        entries = listings.pop()
        for index, path in enumerate(_extract_paths(spark, entries)):
            name = path.rpartition("/")[2]
            if name.startswith(".") or name.startswith("_") and "=" not in name:
                if name.endswith(suffixes):
                    yield path
            elif not name.endswith(suffixes) and entries[index].isDirectory():
                listings.append(file_system.listStatus(entries[index].getPath()))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raise `OSError` if the target exists or the rename fails."""
    (file_system, source_path), (_, target_path) = _resolve_path(
        spark, path
    ), _resolve_path(spark, new_path)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name, as bucketing requires a catalog table. Drop the table on exit, keeping its files."""
    table_name = f"spark_catalog.default.gamerank_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_parquet(
    frame: DataFrame, folder: str, partition_by: str | Bucketing | None = None
) -> None:
    """Overwrite `folder` with `frame`, writing the marker for `is_committed` regardless of cluster defaults."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "static",
    }
    spark = frame.sparkSession
    writer = frame.write.options(**options)
    if isinstance(partition_by, Bucketing):
        writer = writer.partitionBy(partition_by.folder_column).bucketBy(
            partition_by.buckets, partition_by.key
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=_qualify_path(spark, folder)
            )
    else:
        writer.parquet(folder, "overwrite", partition_by)


def read_bucketed(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: str,
    layout: Bucketing,
) -> DataFrame:
    """Read bucketed `folders` under `root` so that joins and aggregations on the bucket key avoid a shuffle."""
    relative_paths = ",".join(folder.removeprefix(f"{root}/") for folder in folders)
    with _temporary_table_name(spark) as table_name:
        bucket_clause = f"CLUSTERED BY (`{layout.key}`) INTO {layout.buckets} BUCKETS"
        pattern = f"{_qualify_path(spark, root)}/{{{relative_paths}}}"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION {{pattern}}",
            pattern=pattern,
        )
        return spark.table(table_name)


def is_bucketed(spark: SparkSession, folder: str) -> bool:
    """Check whether the files in a folder were written with a `Bucketing` layout."""
    return any(map(_BUCKET_FILE.fullmatch, list_names(spark, folder)))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Check whether a `write_parquet` to this folder completed successfully."""
    file_system, marker = _resolve_path(spark, f"{folder}/{_COMMIT_MARKER}")
    return file_system.exists(marker)


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Check whether `path` equals or is under `folder`, comparing fully qualified paths."""

    def normalize_path(raw_path: str) -> str:
        file_system, hadoop_path = _resolve_path(spark, raw_path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return normalize_path(path).startswith(normalize_path(folder))


class RunFolderTracker:
    """Track the folders written by a run, so that it only deletes its own output."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, set()

    def add(self, folder: str) -> None:
        self._folders.add(folder)

    def keep_only(self, retained_folders: set[str]) -> None:
        """Delete all tracked folders except `retained_folders`."""
        for folder in self._folders - retained_folders:
            file_system, hadoop_path = _resolve_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
        self._folders &= retained_folders


class TemporaryFolder:
    """A new, uniquely named folder in `parent` that is removed on request or when the application ends."""

    def __init__(self, spark: SparkSession, parent: str):
        self._file_system, self._location = _resolve_path(
            spark, f"{parent.rstrip('/')}/gamerank-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path: str = self._file_system.makeQualified(self._location).toString()

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
