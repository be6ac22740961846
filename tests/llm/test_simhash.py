"""Tests that check SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gamerank.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from gamerank.llm.vantage_points import ShardRouter, find_close_pairs, build_subspaces
from gamerank.plans.scratch import materialize
from tests.llm.support import (
    ascii_lower,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal


def _reference_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _brute_force_pairs(fingerprints, max_distance):
    left_idx, right_idx = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return {
        (a, b)
        for a, b in zip(
            fingerprints[left_idx].tolist(), fingerprints[right_idx].tolist()
        )
        if a < b
    }


def _connected_components(pairs):
    components = {}
    for src, dst in pairs:
        if dst not in components.get(src, ()):
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components |= dict.fromkeys(merged, merged)
    return components


def _clustered_fingerprints():
    """Generate random walks (1-6 bit flips per step) and a dense cluster that collides in one tree's subspace."""
    rng = np.random.default_rng(0)
    fingerprints = set()
    for fingerprint in rng.integers(2**64, size=500, dtype=np.uint64).tolist():
        for _ in range(5):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.choice(64, rng.integers(1, 7), replace=False).tolist()
            )
            fingerprints.add(fingerprint)
    fingerprints |= {
        sum(1 << 3 * bit for bit in rng.choice(21, 5, replace=False).tolist())
        for _ in range(700)
    }
    return np.array(list(fingerprints), np.uint64)


@pytest.mark.parametrize(
    "max_distance, trees", [(4, 3), (4, 1), (4, 5), (3, 2), (7, 2)]
)
def test_sharded_pair_search_matches_brute_force(max_distance, trees):
    fingerprints = _clustered_fingerprints()
    actual_pairs = set()
    for subspace in build_subspaces(max_distance, trees):
        shards = [
            shard
            for _, shard in ShardRouter.fit(
                fingerprints[::20], 32, subspace, max_distance
            ).route(fingerprints)
        ]
        assert len(shards) > 3 and sum(len(shard.members) for shard in shards) == len(
            fingerprints
        )
        for endpoints in (
            endpoints
            for shard in shards
            for endpoints in find_close_pairs(shard, subspace, max_distance)
        ):
            actual_pairs |= set(
                zip(np.minimum(*endpoints).tolist(), np.maximum(*endpoints).tolist())
            )
    assert actual_pairs == _brute_force_pairs(fingerprints, max_distance)


def test_triangle_inequality_pruning_limits_replication_across_shards():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    shards = dict(
        ShardRouter.fit(fingerprints[:5000], 32, build_subspaces(4, 3)[0], 4).route(
            fingerprints
        )
    )
    assert len(shards) > 150
    assert sum(len(shard.visitors) for shard in shards.values()) < 5 * len(fingerprints)


def test_connected_components_across_shards_match_brute_force(spark):
    fingerprints = _clustered_fingerprints()
    distinct_fingerprints = materialize(
        spark.createDataFrame(
            pa.table({"fingerprint": fingerprints.view(np.int64)})
        ).repartition(3)
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in link_fingerprints(
            distinct_fingerprints, shard_size=200
        ).collect()
    ]
    assert _connected_components(edges) == _connected_components(
        _brute_force_pairs(fingerprints, 4)
    )


def _corpus_with_duplicates():
    words = generate_text("drifting", 600).split()
    sliding_windows = [
        (100 - n, " ".join(words[2 * n : 500 + 2 * n])) for n in range(40)
    ]
    duplicates = [
        (
            200 + n,
            (
                generate_text("copied", 30).upper()
                if n % 2
                else generate_text("copied", 30)
            ),
        )
        for n in range(40)
    ]
    return (
        sliding_windows
        + duplicates
        + [(300 + n, generate_text(n, n)) for n in range(30)]
        + [(None, "only one")]
        + make_edge_case_rows()
    )


def _expected_groups(documents):
    fingerprints = [_reference_simhash(text) for _, text in documents]
    components = _connected_components(
        _brute_force_pairs(np.array(fingerprints, np.uint64), 4)
    )
    groups = [components.get(fingerprint, fingerprint) for fingerprint in fingerprints]
    for (doc_id, _), fingerprint, group in zip(documents, fingerprints, groups):
        member_ids = [
            other_id
            for (other_id, _), other_group in zip(documents, groups)
            if other_group == group and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None), group


def test_assigns_fingerprint_and_min_doc_id_of_connected_component(spark, as_if_large):
    documents = _corpus_with_duplicates()
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in near_duplicate_groups(
            make_corpus(spark, documents)
        ).collect()
    ]
    assert_rows_equal(actual, [row[:3] for row in _expected_groups(documents)])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    documents = _corpus_with_duplicates()
    deduplicated_df = drop_near_duplicates(make_corpus(spark, documents))
    assert deduplicated_df.columns == make_corpus(spark, []).columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {row[3]: (row[2],) for row in _expected_groups(documents)}.values(),
    )


def test_empty_table_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).isEmpty()
