"""Resolve input archives and output locations for queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gamerank.plans.scratch import new_scratch_path
from gamerank.sinks.datasets import Dataset
from gamerank.sources.archive import Archive
from gamerank.sources.files import FileArchive
from gamerank.sources.tables import pgn_files
from gamerank.sources.uploads import UploadedArchive


def open_archive(
    spark: SparkSession, data_dir: str, archive_path: str | None
) -> Archive:
    """Open the PGN files at `archive_path` (a file, folder or glob), defaulting to the uploads in `data_dir`."""
    return (
        FileArchive(spark, archive_path)
        if archive_path
        else UploadedArchive(pgn_files(spark, data_dir))
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def resolve_output_dataset(spark: SparkSession, output_dir: str | None) -> Dataset:
    """Return a dataset of Parquet tables rooted at the resolved output folder."""
    return Dataset(f"{resolve_output_folder(spark, output_dir)}/")
