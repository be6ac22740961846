"""Tests that compare top-k search with brute-force BM25 scoring."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gamerank.llm import runs
from gamerank.llm.block_max import BlockMaxIndex, Bm25, Cursors, Postings
from gamerank.llm.search import build_index, search
from gamerank.llm.words import TokenizedTexts, lookup_vocab_indices
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, terms_of
from tests.support import assert_rows_equal


def _brute_force_search(documents, queries, k):
    doc_terms = [
        (doc_id, Counter(terms_of(text)))
        for doc_id, text in documents
        if doc_id is not None
    ]
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    mean_length = sum(term_freq.total() for _, term_freq in doc_terms) / len(doc_terms)

    def bm25_score(query_terms, term_freq):
        length_norm = 1.2 * (0.25 + 0.75 * term_freq.total() / mean_length)
        idf = {
            term: math.log((len(doc_terms) + 1) / (doc_freq[term] + 0.5))
            for term in query_terms & term_freq.keys()
        }
        return math.fsum(
            weight * term_freq[term] * 2.2 / (term_freq[term] + length_norm)
            for term, weight in idf.items()
        )

    for query_id, text in queries:
        query_terms = set(terms_of(text)) if query_id is not None else set()
        ranked = sorted(
            (-bm25_score(query_terms, term_freq), doc_id)
            for doc_id, term_freq in doc_terms
            if query_terms & term_freq.keys()
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        )


def _queries_df(spark, rows):
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    "k, shard_bytes, waves, block_bytes",
    [(5, 1 << 24, 1, 1 << 24), (3, 1500, 2, 50_000)],
)
def test_ranking_matches_brute_force_regardless_of_sharding(
    spark, k, shard_bytes, waves, block_bytes
):
    tied_documents = [(500 + n, generate_text("copied", 40)) for n in range(100)]
    documents = (
        [(n, generate_text(n, 5 + n % 90)) for n in range(200)]
        + tied_documents
        + make_edge_case_rows()
    )
    queries = (
        documents[::25] + make_edge_case_rows() + [(1, "unknown words"), (2, "W1!")]
    )
    n_partitions = (waves - 1) * spark.sparkContext.defaultParallelism + 2
    index = build_index(
        make_corpus(spark, documents).repartition(n_partitions), shard_bytes
    )
    hits_df = search(index, _queries_df(spark, queries), k, block_bytes=block_bytes)
    assert_rows_equal(
        sorted(hits_df.collect()),
        sorted(_brute_force_search(documents, queries, k)),
        1e-7,
    )


def test_empty_corpus_or_query_set_returns_no_hits(spark):
    rows = [(1, "a word")]
    assert search(
        build_index(make_corpus(spark, [])), _queries_df(spark, rows)
    ).isEmpty()
    assert search(
        build_index(make_corpus(spark, [(1, None), (2, "")])), _queries_df(spark, rows)
    ).isEmpty()
    assert search(
        build_index(make_corpus(spark, rows)), _queries_df(spark, [])
    ).isEmpty()


@pytest.mark.parametrize("k, threshold", [(10, 0.0), (None, 14.0)])
def test_pruning_skips_most_postings_without_missing_hits(k, threshold):
    postings = Postings.invert(
        TokenizedTexts.terms(pa.array([generate_text(n, 60) for n in range(6000)]))
    )
    impacts = Bm25().impacts(postings, postings.sizes, 6000, 60)
    query_terms = TokenizedTexts.terms(
        pa.array([generate_text(n, 25) for n in range(40)])
    )
    cursors = Cursors.open(
        runs.run_indices(query_terms.sizes),
        lookup_vocab_indices(query_terms.values, postings.terms),
    )
    expected_scores = np.zeros((40, 6000))
    offsets = runs.run_offsets(postings.sizes)
    for query, term in zip(*cursors):
        expected_scores[
            query, postings.rows[offsets[term] : offsets[term + 1]]
        ] += impacts[offsets[term] : offsets[term + 1]]

    index = BlockMaxIndex(postings, impacts)
    queries, rows, actual_scores = map(
        np.concatenate, zip(*index.search(cursors, np.full(40, threshold), k))
    )
    expected_hits = set(
        zip(
            *np.nonzero(
                expected_scores
                >= (np.sort(expected_scores)[:, [-k]] if k else threshold)
            )
        )
    )
    assert len(expected_hits) >= 40 and expected_hits <= set(zip(queries, rows))
    assert actual_scores == pytest.approx(expected_scores[queries, rows])
    assert index.postings_read < 0.4 * postings.sizes[cursors.lists].sum()
