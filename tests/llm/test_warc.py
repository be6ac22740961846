"""Tests for WARC round trips and recovery of intact records from corrupt archives."""

from __future__ import annotations

import datetime
import gzip
import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gamerank.llm.warc import (
    get_quarantined_gaps,
    read_archives,
    filter_valid_records,
    write_archives,
)
from gamerank.llm.warc_records import MAX_GAP_BYTES, serialize_record, recover_entries
from gamerank.session import settings as session_settings
from tests.llm.support import generate_text, make_df
from tests.support import assert_rows_equal

_NOON_UTC = datetime.datetime(2024, 5, 1, 12, tzinfo=datetime.timezone.utc)
_SIZE_LIMIT = 1 << 20


def _pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


# These records and the corruption applied to them below are synthetic test data.
def _warc_record(record_id: int, block: bytes | None = None) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-05-01T12:00:00Z",
    }
    return serialize_record(
        headers, generate_text(record_id, 30).encode() if block is None else block
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    nested_record = _warc_record(0).decode()
    pages = [
        (5, "http://example.org/a", "<p>same</p>"),
        (3, "http://example.org/b c\r\nWARC-Type: x", "<p>same</p>"),
        (None, "http://example.org/c", "<p>same</p>"),
        (7, None, None),
        (8, "http://example.org/é", ""),
        (9, "http://example.org/d", nested_record),
        (9, "http://example.org/d", nested_record),
        (10, "http://example.org/long", "é" * (9 << 20)),
    ]
    output_dir = str(tmp_path / "archives")
    write_archives(_pages_df(spark, pages), output_dir, _NOON_UTC)
    entries = read_archives(spark, output_dir).collect()
    actual = [
        (
            e.headers.get("warc-page-id"),
            e.record_type,
            e.headers.get("warc-refers-to-page-id"),
            e.payload.decode(),
        )
        for e in entries
    ]
    responses = [
        (str(page_id), "response", None, html or "")
        for page_id, _, html in (pages[1], pages[3], *pages[5:])
    ]
    assert_rows_equal(
        actual,
        [
            *responses,
            ("5", "revisit", "3", ""),
            (None, "revisit", "3", ""),
            ("8", "revisit", "7", ""),
        ],
    )
    page_id_by_record_id = {
        e.headers["warc-record-id"]: e.headers.get("warc-page-id") for e in entries
    }
    for headers in (e.headers for e in entries if e.record_type == "revisit"):
        assert (
            page_id_by_record_id[headers["warc-refers-to"]]
            == headers["warc-refers-to-page-id"]
        )
    assert {"about:blank", "http://example.org/b%20c%0D%0AWARC-Type:%20x"} < {
        e.headers["warc-target-uri"] for e in entries
    }


def test_writes_size_limited_gzip_files_without_deduplicating_small_payloads(
    spark, tmp_path
):
    pages = [
        (n, f"http://example.org/{n}", f"{n % 11}" * (1 if n % 11 else 600_000 + n))
        for n in range(100)
    ]
    write_archives(
        _pages_df(spark, pages).coalesce(1),
        str(tmp_path / "out"),
        _NOON_UTC,
        3,
        archive_bytes=2 << 20,
    )
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert len(contents) > 2 and max(map(len, contents)) < 2.1 * 2**20
    assert sum(content.count(b"WARC-Type: response\r\n") for content in contents) == 100
    with pytest.raises(AnalysisException):
        write_archives(_pages_df(spark, pages[1:3]), str(tmp_path / "out"), _NOON_UTC)


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(_pages_df(spark, []), str(tmp_path / "out"), _NOON_UTC)
    assert read_archives(spark, str(tmp_path / "out")).isEmpty()


def test_quarantined_gaps_report_location_and_bytes(spark, tmp_path):
    members = [gzip.compress(_warc_record(n)) for n in range(3)]
    (tmp_path / "cut.warc.gz").write_bytes(members[0] + members[1][:40] + members[2])
    (tmp_path / "junk.warc").write_bytes(b"junk" + _warc_record(3))
    (tmp_path / "empty.warc").write_bytes(b"")
    entries_df = read_archives(spark, str(tmp_path))
    assert {
        row.payload.decode() for row in filter_valid_records(entries_df).collect()
    } == {generate_text(n, 30) for n in (0, 2, 3)}
    gaps = get_quarantined_gaps(entries_df).collect()
    assert sorted(
        (gap.archive.rpartition("/")[2], gap.offset, gap.length, gap.bytes)
        for gap in gaps
    ) == [
        ("cut.warc.gz", len(members[0]), 40, members[1][:40]),
        ("junk.warc", 0, 4, b"junk"),
    ]


def test_read_preserves_bytes_across_splits_and_batches(spark, tmp_path):
    rng = random.Random(0)
    records = [
        _warc_record(n, bytes(rng.choices(b"\r\n\xff\0a", k=rng.randrange(20_000))))
        for n in range(30)
    ]
    uncompressed = b"".join(records)
    compressed = b"".join(map(gzip.compress, records))
    files = {
        "sound.warc": uncompressed,
        "sound.warc.gz": compressed,
        "holed.warc": b"\r\n" + uncompressed[:90_000] + uncompressed[95_000:-1],
        "holed.warc.gz": compressed[:30_000] + compressed[31_000:] + b"\r\n",
        "unfinished.warc.gz.open": compressed[:-9],
        "blank.warc": b"\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, small_split_conf):
        rows = read_archives(spark, str(tmp_path)).collect()
    assert sorted(
        (r.archive.rpartition("/")[2], r.offset, r.length, r.payload, r.problem)
        for r in rows
    ) == [
        (name, e.offset, e.length, e.block, e.problem)
        for name in sorted(files)
        for e in recover_entries([files[name]], _SIZE_LIMIT)
    ]


def test_reads_single_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "marked.warc").write_bytes("\ufeff".encode() + _warc_record(0, b"abc"))
    entries = read_archives(spark, str(tmp_path / "marked.warc")).collect()
    assert [(entry.offset, entry.payload, entry.problem) for entry in entries] == [
        (0, b"abc", None)
    ]


def test_recover_entries_yields_records_and_gaps_lazily():
    chunks = itertools.chain(
        [gzip.compress(_warc_record(0))] * 2, itertools.repeat(bytes(_SIZE_LIMIT))
    )
    entries = list(itertools.islice(recover_entries(chunks, _SIZE_LIMIT), 4))
    assert [entry.problem for entry in entries] == [
        None,
        None,
        *["no record starts here"] * 2,
    ]
    assert entries[2].length == entries[3].offset - entries[2].offset == MAX_GAP_BYTES


@settings(deadline=None, max_examples=200)
@given(
    st.booleans(),
    st.dictionaries(st.integers(0, 7), st.sampled_from(["flip", "cut", "behead"])),
    st.integers(),
)
def test_recovers_intact_records_and_accounts_for_all_bytes(
    compressed, corruptions, seed
):
    rng = random.Random(seed)
    records = [
        gzip.compress(_warc_record(n), mtime=0) if compressed else _warc_record(n)
        for n in range(8)
    ]
    for index, kind in corruptions.items():
        record = records[index]
        offset = rng.randrange(len(record) - 60, len(record) - 10)
        flipped = (
            record[:offset] + bytes([record[offset] ^ 0xFF]) + record[offset + 1 :]
        )
        records[index] = {
            "flip": flipped,
            "cut": record[: rng.randrange(11, offset)],
            "behead": record[2:],
        }[kind]
    data = b"".join(records)
    entries = list(recover_entries([data], _SIZE_LIMIT))
    chunk_size = rng.choice([1, 2, 7, 50, 300])
    assert (
        list(
            recover_entries(
                (
                    data[offset : offset + chunk_size]
                    for offset in range(0, len(data), chunk_size)
                ),
                _SIZE_LIMIT,
            )
        )
        == entries
    )
    assert [e.block.decode() for e in entries if not e.problem] == [
        generate_text(n, 30) for n in range(8) if n not in corruptions
    ]
    assert b"".join(data[e.offset : e.offset + e.length] for e in entries) == data


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (
            _warc_record(1).replace(b"Content-Length: ", b"Content-Length: 9"),
            "block does not end at its content-length",
        ),
        (
            _warc_record(1).replace(b"Content-Length: ", b"Content-Length: -"),
            "malformed content-length",
        ),
        (_warc_record(1).replace(b"WARC-Date", b"WARC-Data"), "no warc-date"),
        (_warc_record(1, b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (
            _warc_record(1, b"abc")
            .replace(b"-Block-", b"-Payload-")
            .replace(b"abc", b"abd"),
            "wrong payload digest",
        ),
        (
            gzip.compress(_warc_record(1), mtime=0)[:-8] + bytes(8),
            "corrupt gzip member",
        ),
        (gzip.compress(b"not a record", mtime=0), "no record starts here"),
        (
            gzip.compress(_warc_record(1, bytes(2 * _SIZE_LIMIT)), mtime=0),
            "oversized gzip member",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_quarantines_only_the_corrupt_record(damaged, problem):
    entries = recover_entries(
        [_warc_record(0) + damaged + gzip.compress(_warc_record(2))], _SIZE_LIMIT
    )
    assert [entry.problem for entry in entries] == [None, problem, None]
