"""Write web pages as WARC archives, and read archives back with recovery from corruption."""

from __future__ import annotations

import codecs
import datetime
import itertools
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from gamerank.llm import runs
from gamerank.llm.warc_records import (
    GZIP_WBITS,
    ArchiveEntry,
    serialize_record,
    format_sha1_digest,
    recover_entries,
)
from gamerank.llm.words import estimate_text_bytes
from gamerank.plans.files import list_names, rename
from gamerank.plans.skew import lookup_join

# Extension fields that link a record, and the response that it revisits, to rows of the pages table.
PAGE_ID_FIELD = "WARC-Page-ID"
REFERS_TO_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CHUNK_BYTES = 1 << 20
_STREAMED_SUFFIXES = (".gz", ".warc")
# This codec stops Hadoop from splitting a file or decompressing it, which would fail at the first corrupt member.
_RAW_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# Archives are streamed as segments split on this separator, which ends every header line and occurs by chance about
# every 64 KB of gzip data.
_SEPARATOR = b"\r\n"

_ENTRY_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)


def _encode_target_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _make_record_id(page: dict, sha1: str) -> str:
    """Derive a deterministic record id from the page, so that task retries and revisit records agree on it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], sha1)))}>"


def _build_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["sha1"])),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return serialize_record(headers, http_head + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, page["sha1"]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID_FIELD: original["page_id"],
    }
    return serialize_record(headers | revisit_headers, http_head)


def _to_gzip_members(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of concatenated gzip members, each chunk with its trailing zero byte removed."""
    for batch in batches:
        for chunk in runs.batch_slices(
            estimate_text_bytes(batch["payload"]), _CHUNK_BYTES
        ):
            records = (
                _build_page_record(page, date) for page in batch[chunk].to_pylist()
            )
            members = b"".join(
                zlib.compress(record, wbits=GZIP_WBITS) for record in records
            )
            # A member ends with the high byte of its size. If that is nonzero, append an empty member to end in zero.
            padding = zlib.compress(b"", wbits=GZIP_WBITS) if members[-1] else b""
            yield pa.record_batch({"members": [(members + padding)[:-1]]})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime.datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write a record per row of `page_id`, `url` and `html` to `.warc.gz` files in `output_dir`, which must not exist.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: pages with the smallest id are written as
    responses and the rest as revisit records, with null ids ordered last. Null html becomes an empty payload, a null
    url becomes `about:blank`, duplicate rows produce identical records, and other columns are ignored. Each file
    holds at most roughly `archive_bytes` of payload. Spark's own writer commits the files, so a lost executor leaves
    no partial archive behind.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload, F.sha1(payload)
    )
    hashed_pages = hashed_pages.toDF("page_id", "url", "payload", "sha1")
    page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(page_ref).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    date = captured_at.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = lookup_join(hashed_pages, originals.drop("copies"), ["sha1"]).mapInArrow(
        partial(_to_gzip_members, date), "members binary"
    )
    # The text writer passes bytes through unchanged, and its line separator restores each chunk's trailing zero byte.
    writer = chunks.select(col("members").cast("string")).write
    writer.option("maxRecordsPerFile", math.ceil(archive_bytes / _CHUNK_BYTES)).text(
        output_dir, "none", lineSep="\0"
    )
    for name in list_names(pages.sparkSession, output_dir):
        if name.endswith(".txt"):
            rename(
                pages.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _entry_to_row(archive: str, entry: ArchiveEntry) -> dict:
    http_head, payload = entry.head_and_payload()
    return {
        "archive": archive,
        "offset": entry.offset,
        "length": entry.length,
        "record_type": entry.headers.get("warc-type"),
        "headers": entry.headers,
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
        "problem": entry.problem,
    }


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's `path`, `length` and `content`. Streamed files are split on the separator into ordered rows."""

    def read_segments(suffix: str) -> DataFrame:
        # The config key for the codec's suffix differs in shaded Hadoop builds, so read it from the codec class.
        options = {
            "io.compression.codecs": _RAW_CODEC,
            getattr(spark._jvm, _RAW_CODEC).OPT_EXTENSION: suffix,
        }
        segments = spark.read.options(**options).text(
            path, lineSep=_SEPARATOR.decode(), pathGlobFilter=f"*{suffix}"
        )
        return segments.select(
            "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
        )

    whole_files = spark.read.format("binaryFile").load(path)
    for suffix in _STREAMED_SUFFIXES:
        whole_files = whole_files.where(~col("_metadata.file_name").endswith(suffix))
    whole_files = whole_files.select(
        col("_metadata.file_path").alias("path"), "length", "content"
    )
    return reduce(DataFrame.union, map(read_segments, _STREAMED_SUFFIXES), whole_files)


def _iter_file_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield (path, file length, data) per file in each batch, with every segment in data prefixed by the separator."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        for start, stop in zip([0, *run_ends], run_ends):
            segments = batch["content"][start:stop].cast(pa.binary())
            joined, _ = runs.from_binary(
                pc.binary_join_element_wise(b"", segments, _SEPARATOR), np.uint8
            )
            yield batch["path"][start].as_py(), batch["length"][
                start
            ].as_py(), joined.tobytes()


def _reassemble_file_chunks(
    remaining_bytes: int, chunks: Iterator[bytes]
) -> Iterator[bytes]:
    """Yield a file's bytes, dropping the leading separator and restoring a trailing one if its length implies one."""
    for chunk in itertools.chain([next(chunks).removeprefix(_SEPARATOR)], chunks):
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes in (len(_SEPARATOR), len(codecs.BOM_UTF8 + _SEPARATOR)):
        yield _SEPARATOR


def _to_entries(
    max_member_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for (archive, length), segments in itertools.groupby(
        _iter_file_segments(batches), itemgetter(0, 1)
    ):
        for entry in recover_entries(
            _reassemble_file_chunks(length, map(itemgetter(2), segments)),
            max_member_bytes,
        ):
            rows.append(_entry_to_row(archive, entry))
            buffered_bytes += len(entry.block) + entry.length
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 512 << 20
) -> DataFrame:
    """Read plain or gzip WARC files into one row per valid record or gap (a byte range that failed validation).

    Every row has `archive`, `offset` and `length`. Records add `record_type`, `headers` keyed by lowercase name,
    `http_head` and `payload`. Gaps have a `problem`, and their quarantined bytes as `payload`. Validation covers gzip
    checksums, header syntax, required fields, lengths, and block and payload digests. A member that decompresses to
    more than `max_member_bytes` is also quarantined, as a plain record of that size may be. Empty files have no rows.

    Files ending in `.gz` or `.warc` are streamed and can be any size: a task holds one Arrow batch and one record at
    a time. Spark skips a leading byte-order mark in them, so offsets exclude it. Other files are read whole.
    """
    return _pieces(spark, path).mapInArrow(
        partial(_to_entries, max_member_bytes), from_arrow_schema(_ENTRY_SCHEMA)
    )


def filter_valid_records(entries: DataFrame) -> DataFrame:
    """Return the valid records from the output of `read_archives`."""
    return entries.where(col("problem").isNull()).drop("problem")


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the location, `problem` and raw `bytes` of each gap in the output of `read_archives`."""
    gaps = entries.where(col("problem").isNotNull())
    return gaps.select(
        "archive", "offset", "length", "problem", col("payload").alias("bytes")
    )
