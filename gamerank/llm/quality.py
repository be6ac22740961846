"""Document quality classifier: a small calibrated MLP over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from gamerank.llm.frames import select_id_and_text
from gamerank.llm.network import MlpClassifier, fit_network
from gamerank.llm.random_indexing import RandomIndexing, pool_features, pooled_width
from gamerank.llm.words import map_texts
from gamerank.plans.scratch import materialize


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size broadcast table of word `vectors`, and the `network` that scores their pooled features."""

    vectors: Broadcast
    network: MlpClassifier

    def score(self, text: Column) -> Column:
        """Return the probability that the full text has label 1. Null is scored as an empty string."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(pool_features(self.vectors.value, texts))
            )

        return map_texts(text, lambda: predict_batch, pa.float64())


def _sample_training_rows(
    texts_df: DataFrame, labels: DataFrame, vectors: Broadcast, max_rows: int
) -> pa.Table:
    """Collect the `features` and mean `label` of up to `max_rows` labeled documents, sampled and sorted by ID hash."""

    def encode_features(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in pool_features(vectors.value, batch).astype(np.float32)
            ],
            pa.binary(),
        )

    mean_labels_df = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels_df = mean_labels_df.join(
        texts_df.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels_df = materialize(
        matched_labels_df.orderBy(xxhash64("doc_id")).limit(max_rows)
    ).frame
    features = map_texts(col("text"), lambda: encode_features, pa.binary()).alias(
        "features"
    )
    training_df = texts_df.join(broadcast(sampled_labels_df), "doc_id").select(
        xxhash64("doc_id").alias("order"), "label", features
    )
    return (
        training_df.groupBy("order", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("order")
    )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    indexing: RandomIndexing = RandomIndexing(),
) -> QualityClassifier:
    """Fit word vectors on every `text`, then train the network on at most `max_training_rows` labeled documents.

    `labels` has `doc_id` and a `label` of 0 or 1. Labels that are null, have a null ID or match no document are
    ignored, and multiple labels for one ID are averaged. Documents with duplicate IDs contribute one training row.
    With single-class or empty labels, every text scores the smoothed class prior, which is 0.5 when there are no
    labels. A score depends only on the text.
    """
    texts_df = select_id_and_text(documents)
    vectors = documents.sparkSession.sparkContext.broadcast(
        indexing.word_vectors(texts_df)
    )
    training_table = _sample_training_rows(texts_df, labels, vectors, max_training_rows)
    features = np.frombuffer(
        b"".join(training_table["features"].to_pylist()), np.float32
    ).astype(np.float64)
    network = fit_network(
        features.reshape(-1, pooled_width(vectors.value)),
        training_table["label"].to_numpy(),
        indexing.seed,
    )
    return QualityClassifier(vectors, network)
