"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "document",
    "version",
    "key",
    "fingerprint",
    "label",
    "bundle",
    "score",
    "places",
    "shard",
    "a.b",
)

_LONG, _TEXT = pa.int64(), pa.string()
TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": _LONG, "text": _TEXT}),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
}


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text with Zipf-like word frequencies: a few words are common and most are rare."""
    rng = random.Random(repr(seed))
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with the given columns, followed by all `CLASHING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), _TEXT))
    return spark.createDataFrame(table).repartition(3)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, doc_id=_LONG, text=_TEXT)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank and very long texts, unusual whitespace, extreme IDs, and duplicate rows and IDs."""
    duplicate_text = generate_text("twice", 70)
    long_text = generate_text("long", 30_000)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f"),
        (None, duplicate_text),
        (None, None),
        (9003, duplicate_text),
        (9003, duplicate_text),
        (9003, generate_text("same id", 70)),
        (9004, "  " + duplicate_text.replace(" ", " \t\n") + "\n"),
        (9005, "ÀÉ no break   a\x1cb\x00c İstanbul \U0001f600 x\x85y"),
        (-(2**63), long_text),
        (2**63 - 1, long_text + " tail"),
    ]


def write_corpus_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables to a data directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
