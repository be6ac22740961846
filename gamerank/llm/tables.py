"""Readers for the Parquet tables of a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id`, and binary (0 or 1) `quality` and `toxic`."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per chat turn: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
