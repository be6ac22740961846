"""Tests for the quality classifier's components and edge-case handling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from gamerank.llm.network import fit_temperature, fit_network, sigmoid
from gamerank.llm.quality import fit_quality_classifier
from gamerank.llm.random_indexing import RandomIndexing, pool_features
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, make_df

_INDEXING = RandomIndexing(buckets=4096, dimensions=32)


def _labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), given=pa.int32()).withColumn(
        "label", col("given")
    )


def _scores(spark, documents, labels, **options):
    documents_df = make_corpus(spark, documents)
    classifier = fit_quality_classifier(
        documents_df, _labels_df(spark, labels), indexing=_INDEXING, **options
    )
    return documents_df.select(
        "doc_id", "text", classifier.score(col("text")).alias("score")
    ).collect()


def _corrupted_text(seed) -> str:
    """Generate synthetic low-quality text with either symbol noise or a single repeated word."""
    return (
        generate_text(seed, 40).replace(" ", "### ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * 60
    )


def test_words_in_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] * 20 + ["a tax rises"] * 20
    documents_df = make_corpus(spark, enumerate(texts))
    context_vectors = _INDEXING.contexts(documents_df)
    cat, dog, tax = (
        context_vectors[xxhash.xxh3_64_intdigest(word) % _INDEXING.buckets]
        for word in ("cat", "dog", "tax")
    )
    assert cat.any() and (cat == dog).all() and abs(cat @ tax) < 0.5 * cat @ cat
    assert (context_vectors == _INDEXING.contexts(documents_df.coalesce(1))).all()


def test_pooling_does_not_truncate_long_text():
    vectors = np.random.default_rng(0).normal(size=(4096, 8)).astype(np.float32)
    long_features, short_features, null_features = pool_features(
        vectors, pa.array(["a " * 20_000 + "b " * 20_000, "a b", None])
    )
    assert long_features[:8] == pytest.approx(short_features[:8], rel=2e-3)
    assert not null_features.any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_network_learns_noisy_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 6))
    true_probabilities = sigmoid(4 * features[:, 0] * features[:, 1])
    noiseless_labels = true_probabilities > 0.5
    labels = (rng.random(8000) < true_probabilities).astype(float)
    probabilities = fit_network(features[:2000], labels[:2000]).probabilities(
        features[2000:]
    )
    assert np.mean((probabilities > 0.5) == noiseless_labels[2000:]) > 0.9
    confidence = np.maximum(probabilities, 1 - probabilities)
    is_correct = (probabilities > 0.5) == labels[2000:]
    assert confidence.mean() == pytest.approx(is_correct.mean(), abs=0.05)


def test_rejects_unlabeled_low_quality_text_despite_edge_case_rows_and_labels(spark):
    documents = [
        (n, generate_text(n, 20 + n % 80) if n % 3 else _corrupted_text(n))
        for n in range(600)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(400)]
    labels += [(1, 1), (2, None), (None, 0), (77_777, 0), (9003, 0), (9003, 1)]
    rows = _scores(
        spark, documents + make_edge_case_rows(), labels, max_training_rows=300
    )
    assert len(rows) == len(documents + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 3 > 0)
        for row in rows
        if row.doc_id in range(400, 600)
    )
    for equivalent_texts in ({None, ""}, {generate_text("twice", 70)}):
        assert (
            np.ptp([row.score for row in rows if row.text in equivalent_texts]) < 1e-9
        )


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    documents = [(1, "one text"), (2, "another"), (3, None)]
    assert [row.score for row in _scores(spark, documents, [])] == pytest.approx(
        [0.5] * 3
    )
    assert [
        row.score for row in _scores(spark, documents, [(1, 1), (2, 1)])
    ] == pytest.approx([0.75] * 3)
    assert _scores(spark, [], [(1, 1)]) == []
