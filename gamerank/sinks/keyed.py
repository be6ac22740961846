"""A versioned Parquet table that supports upserts, with one current row per key."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from gamerank.plans import files
from gamerank.plans.ordering import top_n_per_group
from gamerank.plans.scratch import MaterializedFrame, materialize
from gamerank.plans.skew import get_shuffle_partitions
from gamerank.session import settings

# Optional boolean tombstone column that marks the keys to delete in an upsert.
DELETED_COLUMN = "deleted"

_VERSION_FOLDER = re.compile(
    r"(?P<kind>snapshot|changes)-(?P<version>[0-9]+)-of-(?P<buckets>[0-9]+)"
)
_PART_FOLDER_PATTERN = re.compile(r"_part=(?P<kind>whole|delta)(?P<bucket>[0-9]+)")

# A task with one bucket writes one file. Allowing a second concurrent writer avoids Spark's sort before the write.
_VERSION_FOLDER_PATTERN = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class _BucketPart(NamedTuple):
    """A folder holding one bucket at one version, as either a full snapshot or a delta."""

    folder: str
    bucket: int
    is_whole: bool


class KeyedTable:
    """A merge-on-read table, bucketed by its first key column and stored as one folder per numbered version.

    An upsert writes only the changed rows and a lookup reads only the matching buckets. A bucket is compacted
    after `snapshot_every` changes, and only by an upsert that touches it. The bucket count is fixed at table
    creation to the session's number of shuffle partitions.

    With `join_in_place`, the bucketing is exposed to Spark, so reads and joins by key use one task per bucket and do
    not shuffle the stored rows. This suits tables with a single key column and evenly sized buckets.

    A version is visible only once committed, so writes are atomic and idempotent.
    Folders written by this instance are deleted once neither of the last two versions needs them. Folders from
    earlier runs are never deleted; `superseded` lists those that their owner may expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        join_in_place: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._stored_schema = f"{schema}, {DELETED_COLUMN} boolean, _version bigint"
        self._buckets = next(
            (int(match["buckets"]) for match in self._versions()),
            get_shuffle_partitions(spark),
        )
        self._written = files.RunFolderTracker(spark)
        # The two layouts hash keys differently, so a non-empty table keeps its existing layout.
        if parts := self._parts():
            join_in_place = files.is_bucketed(spark, parts[0].folder)
        self._bucketing = (
            files.Bucketing("_part", self._keys[0], self._buckets)
            if join_in_place
            else None
        )

    @property
    def buckets(self) -> int:
        """The number of buckets in the table."""
        return self._buckets

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return next((int(match["version"]) + 1 for match in self._versions()), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows. Pass the latest version as `before` to read the previous state."""
        return self._rows(self._parts(before))

    def read_matching(
        self, lookup_keys: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return rows whose first key column matches `lookup_keys`. A small lookup does not shuffle the table."""
        parts, key = self._parts(before), self._keys[0]
        buckets = self._buckets_of(lookup_keys) if parts else ()
        rows = self._rows([part for part in parts if part.bucket in buckets])
        return rows.join(lookup_keys.select(key).distinct(), key, "left_semi")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert, update or delete `rows` (one per key) as `version`. No-op if that version is already committed."""
        if version < self.next_version():
            return
        rows = rows.select(
            *self._columns,
            (
                DELETED_COLUMN
                if DELETED_COLUMN in rows.columns
                else lit(False).alias(DELETED_COLUMN)
            ),
        )
        parts = self._parts()
        part_counts = Counter(part.bucket for part in parts)
        if to_compact := {
            bucket
            for bucket, count in part_counts.items()
            if count >= self._snapshot_every
        }:
            rows = materialize(rows).frame
            to_compact &= self._buckets_of(rows)
            unchanged = self._rows(
                [part for part in parts if part.bucket in to_compact]
            ).join(rows, self._keys, "left_anti")
            rows = rows.unionByName(unchanged.withColumn(DELETED_COLUMN, lit(False)))
        self._write(rows, "changes", version, deltas=part_counts.keys() - to_compact)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with `rows` as `version`. No-op if that version is already committed."""
        if version >= self.next_version():
            self._write(
                rows.select(*self._columns, lit(False).alias(DELETED_COLUMN)),
                "snapshot",
                version,
                deltas=(),
            )

    def superseded(self) -> list[str]:
        """Return the version folders that neither of the last two versions needs."""
        return sorted(
            {f"{self._path}/{match[0]}" for match in self._versions()}
            - self._needed_folders()
        )

    def _bucket(self) -> Column:
        key_hash = F.hash if self._bucketing else xxhash64
        return pmod(key_hash(self._keys[0]), lit(self._buckets))

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }

    def _write(
        self, rows: DataFrame, kind: str, version: int, deltas: Collection[int]
    ) -> None:
        folder = f"{self._path}/{kind}-{version:010d}-of-{self._buckets}"
        bucket = self._bucket()
        part = concat(
            when(bucket.isin(*deltas), "delta").otherwise("whole"),
            bucket.cast("string"),
        )
        metadata_columns = {"_version": lit(version).cast("long"), "_part": part}
        if self._bucketing:
            # Spark skips this shuffle for rows already partitioned by a join with the table.
            partitioned = rows.repartition(self._buckets, self._keys[0]).withColumns(
                metadata_columns
            )
        else:
            partitioned = rows.withColumns(metadata_columns).hint("rebalance", "_part")
        with settings(
            partitioned.sparkSession, _VERSION_FOLDER_PATTERN if self._bucketing else {}
        ):
            files.write_parquet(partitioned, folder, self._bucketing or "_part")
        self._written.add(folder)
        for written_part in self._parts_in(folder):
            self._written.add(written_part.folder)
        self._written.keep_only(self._needed_folders() | {folder})

    def _rows(self, parts: Sequence[_BucketPart]) -> DataFrame:
        rows = self._load([part for part in parts if part.is_whole])
        if deltas := [part for part in parts if not part.is_whole]:
            changes = self._load(deltas)
            latest = top_n_per_group(
                changes, self._keys, [desc("_version")], 1, "_recency"
            ).drop("_recency")
            rows = latest.unionByName(
                rows.join(changes.select(*self._keys), self._keys, "left_anti")
            )
        return rows.where(~col(DELETED_COLUMN)).select(*self._columns)

    def _load(self, parts: Sequence[_BucketPart]) -> DataFrame:
        if not parts:
            return MaterializedFrame.empty(self._spark, self._stored_schema).frame
        folders = [part.folder for part in parts]
        # Skip the bucketed read when shuffle partitions outnumber buckets, as a bucket is then too large for one task.
        if self._bucketing and self._buckets >= get_shuffle_partitions(self._spark):
            return files.read_bucketed(
                self._spark, self._path, folders, self._stored_schema, self._bucketing
            )
        return self._spark.read.schema(self._stored_schema).parquet(*folders)

    def _versions(self, before: int | None = None) -> Iterator[re.Match]:
        """Yield a regex match for each committed version folder name, newest first."""
        matches = filter(
            None,
            map(_VERSION_FOLDER.fullmatch, files.list_names(self._spark, self._path)),
        )
        for match in sorted(matches, key=lambda match: match["version"], reverse=True):
            is_in_range = before is None or int(match["version"]) < before
            if is_in_range and files.is_committed(
                self._spark, f"{self._path}/{match[0]}"
            ):
                yield match

    def _parts_in(self, folder: str) -> list[_BucketPart]:
        matches = filter(
            None,
            map(_PART_FOLDER_PATTERN.fullmatch, files.list_names(self._spark, folder)),
        )
        return [
            _BucketPart(
                f"{folder}/{match[0]}", int(match["bucket"]), match["kind"] == "whole"
            )
            for match in matches
        ]

    def _parts(self, before: int | None = None) -> list[_BucketPart]:
        """Return each bucket's parts, from the newest back to its latest full snapshot."""
        parts, complete_buckets = [], set()
        for match in self._versions(before):
            live_parts = [
                part
                for part in self._parts_in(f"{self._path}/{match[0]}")
                if part.bucket not in complete_buckets
            ]
            parts += live_parts
            complete_buckets |= {part.bucket for part in live_parts if part.is_whole}
            if match["kind"] == "snapshot" or len(complete_buckets) == self._buckets:
                break
        return parts

    def _needed_folders(self) -> set[str]:
        part_folders = {
            part.folder
            for before in (None, self.next_version() - 1)
            for part in self._parts(before)
        }
        # Retain the latest snapshots even if empty, because they supersede earlier versions.
        snapshots = [
            f"{self._path}/{match[0]}"
            for match in self._versions()
            if match["kind"] == "snapshot"
        ]
        return {
            *part_folders,
            *(folder.rpartition("/")[0] for folder in part_folders),
            *snapshots[:2],
        }
