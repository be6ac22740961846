"""Tests for per-source targets, the shard splitting tree, and the resulting data mix."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gamerank.llm.mixing import (
    capped_targets,
    plan_mix,
    shard_draw_ranges,
    source_sizes,
)
from tests.llm.support import make_df


def _make_sized_docs(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), source=pa.string(), size=pa.int64())


def _sample_mix(documents_df, *args, **options):
    return plan_mix(
        documents_df.select("doc_id", "source", "size"), *args, **options
    ).draw(documents_df)


def _random_documents():
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "b", "c", None, "unwanted"]
    return [(n, rng.choice(sources), rng.randint(1, 60)) for n in range(900)]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, None: 1000, "empty": 0}
    weights = {"a": 3, "b": 1, None: 2, "empty": 3}
    assert capped_targets(sizes, weights, 900, 2) == {
        "a": 20,
        "b": 200,
        None: 680,
        "empty": 0,
    }
    assert capped_targets(sizes, weights, 50, 2) == {
        "a": 20,
        "b": 10,
        None: 20,
        "empty": 0,
    }
    assert capped_targets(sizes, {"a": 1}, 9000, 1.5) == {
        "a": 15,
        "b": 0,
        None: 0,
        "empty": 0,
    }


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_draw_ranges_partition_quotas_into_balanced_shards(shards):
    quotas = np.array([1000, 0, 3, 250])
    offsets, counts = map(
        np.array,
        zip(
            *(
                shard_draw_ranges(quotas, shards, shard, seed=1)
                for shard in range(shards)
            )
        ),
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_follow_hypergeometric_distribution():
    counts = np.array(
        [
            shard_draw_ranges(np.array([300, 700]), 10, 6, seed)[1][0]
            for seed in range(1500)
        ]
    )
    assert counts.mean() == pytest.approx(30, abs=0.4)
    assert counts.var() == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.12)


def test_sources_meet_targets_and_are_interleaved_within_shards(spark, either_size):
    documents_df = _make_sized_docs(spark, _random_documents())
    sizes = source_sizes(documents_df)
    epochs = {"hot": 0.37, "b": 2.0, "c": 1.5, None: 3.25}
    targets = {source: n_epochs * sizes[source] for source, n_epochs in epochs.items()}
    mixed_rows = _sample_mix(
        documents_df, targets, block_words=300, shard_blocks=16
    ).collect()

    sample_counts = Counter(row.document.doc_id for row in mixed_rows)
    for source, n_epochs in {**epochs, "unwanted": 0}.items():
        counts_and_sizes = [
            (sample_counts[doc_id], size)
            for doc_id, doc_source, size in _random_documents()
            if doc_source == source
        ]
        assert (
            abs(
                sum(count * size for count, size in counts_and_sizes)
                - n_epochs * sizes[source]
            )
            <= 30.5
        )
        assert {count for count, _ in counts_and_sizes} == {
            np.floor(n_epochs),
            np.ceil(n_epochs),
        }
    assert len({(row.document.doc_id, row.epoch) for row in mixed_rows}) == len(
        mixed_rows
    )

    shards = defaultdict(list)
    for row in mixed_rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards))) and len(shards) > 4
    for rows in shards.values():
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        assert (
            sum(a.document.source != b.document.source for a, b in zip(rows, rows[1:]))
            > len(rows) / 4
        )


def test_mix_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def collect_mix(rows, n_partitions, seed):
        mixed_df = _sample_mix(
            _make_sized_docs(spark, rows).repartition(n_partitions),
            {"hot": 5000, "b": 5000},
            seed,
            300,
            8,
        )
        return sorted(mixed_df.select("shard", "position", "document.doc_id").collect())

    assert (
        collect_mix(_random_documents(), 1, 0)
        == collect_mix(_random_documents()[::-1], 7, 0)
        != collect_mix(_random_documents(), 1, 1)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", 0),
        (4, "b", 0),
        (5, "c", 10**7),
    ]
    mixed_rows = _sample_mix(
        _make_sized_docs(spark, rows), {"a": 45, "b": 9, "c": 6e6, "absent": 9}
    ).collect()
    assert Counter(row.document.doc_id for row in mixed_rows) == {1: 4, None: 1, 5: 1}
    assert mixed_rows[0].document.shard == "shard"
    assert _sample_mix(_make_sized_docs(spark, []), {"a": 5}).isEmpty()
