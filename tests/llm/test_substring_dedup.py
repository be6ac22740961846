"""Tests that check substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gamerank.llm.substring_dedup import (
    CountMinLayout,
    _assign_buckets,
    remove_repeated_passages,
)
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, words_of
from tests.support import assert_rows_equal, get_executed_plan


def _brute_force_dedup(documents, window_size):
    def get_windows(doc_id, words):
        return (
            []
            if doc_id is None
            else [
                tuple(words[start : start + window_size])
                for start in range(len(words) - window_size + 1)
            ]
        )

    tokenized = [(doc_id, words_of(text)) for doc_id, text in documents]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for passage in get_windows(doc_id, words):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, words in tokenized:
        starts = [
            start
            for start, passage in enumerate(get_windows(doc_id, words))
            if min_doc_ids[passage] < doc_id
        ]
        removed_indices = {
            i for start in starts for i in range(start, start + window_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    "window, sizing",
    [
        (50, {}),
        (50, {"bundle_bytes": 9000}),
        (3, {"bundle_bytes": 20_000, "cells_per_byte": 1e-4, "sketch_depth": 3}),
    ],
)
def test_matches_brute_force_for_any_bundle_and_sketch_size(spark, window, sizing):
    overlapping = [
        (
            n,
            f"{generate_text(n, n % 70)} {generate_text('quoted', 45 + n % 12)}\n{generate_text(-n, n % 7)}",
        )
        for n in range(120)
    ]
    repetitive = [
        (200, "la " * 400),
        (201, "la " * 50),
        (202, "la " * 49),
        (203, f"{generate_text('own', 60)} " * 3),
    ]
    documents = overlapping + repetitive + make_edge_case_rows()
    rows = remove_repeated_passages(
        make_corpus(spark, documents), window, **sizing
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in rows
    ]
    assert_rows_equal(actual, _brute_force_dedup(documents, window))


def test_preserves_whitespace_and_reports_removed_spans(spark):
    documents = [(1, "a b c"), (2, "x\n\ny  a b\tc z\na b c"), (3, None), (4, " b  c ")]
    rows = sorted(
        remove_repeated_passages(make_corpus(spark, documents), window=3).collect()
    )
    assert [row.text for row in rows] == ["a b c", "x\n\ny  z\n", None, " b  c "]
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [],
        [(2, 5), (6, 9)],
        [],
        [],
    ]


def test_splits_heavily_duplicated_rows_into_small_batches_without_data_loss(spark):
    passage = generate_text("passage", 60)
    documents = [
        (1, passage),
        *[(2, f"own {passage}")] * 700,
        *[(None, None)] * 2000,
        (3, f"own {passage} end"),
    ]
    bucketed_df, _ = _assign_buckets(make_corpus(spark, documents), bundle_bytes=20_000)
    assert (
        max(row.copies for row in bucketed_df.collect())
        < 50
        < bucketed_df.count()
        < 250
    )
    rows = remove_repeated_passages(
        make_corpus(spark, documents), bundle_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in rows
    ]
    assert_rows_equal(actual, _brute_force_dedup(documents, 50))


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_all_three_passes_reuse_one_text_shuffle(spark, small_dir):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    assert get_executed_plan(result_df).count("ReusedExchange") == 2


def test_merged_sketches_flag_all_duplicates_with_few_false_positives():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    left = np.append(hashes[:10_000], hashes[:100])
    right = hashes[9_500:]
    sketch = CountMinLayout(depth=2, width=200_000, stripes=1)
    merged = sketch.merge(
        pa.chunked_array([sketch.count(partition)[1] for partition in (left, right)])
    )
    candidates = set(left[sketch.may_repeat(left, np.zeros(1, np.int64), merged[:1])])
    assert {*hashes[:100], *hashes[9_500:10_000]} <= candidates
    assert len(candidates) < 600 + 200
