"""Production settings and helpers shared by the corpus reports and the corpus pipeline."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from gamerank.llm.mixing import Source, capped_targets, source_order
from gamerank.llm.quality import QualityClassifier, fit_quality_classifier

MIN_QUALITY = 0.7

# Source weights (assigned round-robin), mix size relative to the corpus, and the maximum epochs per source.
_SOURCE_WEIGHTS = (3, 1, 2)
_MIX_SIZE_RATIO = 1.5
_MAX_EPOCHS = 2


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train a classifier on the `quality` labels, excluding the holdout set."""
    train_labels = labels.where(~is_held_out(col("doc_id"))).select(
        "doc_id", col("quality").alias("label")
    )
    return fit_quality_classifier(documents, train_labels)


def mix_targets(source_sizes: Mapping[Source, int]) -> dict[Source, float]:
    """Return the target word count for each source."""
    weights = dict(
        zip(sorted(source_sizes, key=source_order), itertools.cycle(_SOURCE_WEIGHTS))
    )
    return capped_targets(
        source_sizes, weights, _MIX_SIZE_RATIO * sum(source_sizes.values()), _MAX_EPOCHS
    )
