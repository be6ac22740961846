"""Word embeddings by random indexing (Kanerva et al., 2000), and pooled document features.

Each word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours' index vectors
over the whole corpus. Sums need no iteration and merge in any order, so training takes one pass at any scale. Words
are hashed into a fixed number of buckets, which bounds the embedding table regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gamerank.llm import runs
from gamerank.llm.words import TokenizedTexts, iter_text_chunks

# The non-zero entries of an index vector.
_SIGNS = (1, 1, -1, -1)
_TOKENS_PER_BATCH = 1 << 13
_LAGS = (1, 2, 3)
_SHRINKAGE_PRIOR_COUNT = 12


def _hash_tokens(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-sensitive hash bucket of each word or punctuation sequence, and the token count per text."""
    tokenized = TokenizedTexts.split(
        pc.replace_substring_regex(texts, "[[:punct:]]+", r" \0 ")
    )
    return (tokenized.hashes() % np.uint64(num_buckets)).view(np.int64), tokenized.sizes


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class RandomIndexing:
    """Random indexing model, configured by the embedding table shape and the index vector seed."""

    buckets: int = 1 << 15
    dimensions: int = 64
    seed: int = 0

    def _index_places(self) -> np.ndarray:
        """Return the dimension of each non-zero index vector entry, with one row per sign and one column per bucket."""
        return np.random.default_rng(self.seed).integers(
            self.dimensions, size=(len(_SIGNS), self.buckets)
        )

    def _sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((self.buckets, self.dimensions), np.int64)
        # Rotate the index vectors of left neighbours to distinguish left context from right context.
        right_dims = self._index_places()
        left_dims = (right_dims + 1) % self.dimensions
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            tokens, sizes = _hash_tokens(texts, self.buckets)
            bigram_starts = runs.concat_ranges(
                runs.run_offsets(sizes)[:-1], np.maximum(sizes - 1, 0)
            )
            left = tokens[bigram_starts]
            right = tokens[bigram_starts + 1]
            for targets, neighbours, index_dims in (
                (left, right, right_dims),
                (right, left, left_dims),
            ):
                row_offsets = targets * self.dimensions
                for sign, dims in zip(_SIGNS, index_dims):
                    np.add.at(sums.reshape(-1), row_offsets + dims[neighbours], sign)
        seen = np.flatnonzero(sums.any(axis=1))
        contexts = pa.ListArray.from_arrays(
            np.arange(len(seen) + 1) * self.dimensions, sums[seen].reshape(-1)
        )
        yield pa.record_batch({"bucket": seen, "context": contexts})

    def contexts(self, documents: DataFrame) -> np.ndarray:
        """Compute each bucket's context vector from the untruncated `text` of all documents."""
        texts = documents.select(col("text").cast("string").alias("text"))
        partial_sums = texts.mapInArrow(
            lambda batches: self._sum_contexts(batches),
            "bucket long, context array<long>",
        )
        sum_exprs = (
            F.sum(col("context")[dimension]) for dimension in range(self.dimensions)
        )
        buckets, *columns = (
            column.to_numpy()
            for column in partial_sums.groupBy("bucket").agg(*sum_exprs).toArrow()
        )
        contexts = np.zeros((self.buckets, self.dimensions))
        contexts[buckets] = np.column_stack(columns)
        return contexts

    def word_vectors(self, documents: DataFrame) -> np.ndarray:
        """Return a unit vector per bucket that combines its mean-centred context vector with its index vector."""
        contexts = _l2_normalize(self.contexts(documents))
        seen = contexts.any(axis=1)
        contexts[seen] -= contexts.sum(axis=0) / max(seen.sum(), 1)
        index_vectors = np.zeros_like(contexts)
        for sign, dims in zip(_SIGNS, self._index_places()):
            index_vectors[np.arange(self.buckets), dims] += sign
        return _l2_normalize(contexts + _l2_normalize(index_vectors)).astype(np.float32)


def pooled_width(vectors: np.ndarray) -> int:
    """Return the number of features that `pool_features` produces."""
    return vectors.shape[1] + len(_LAGS) + 3


def pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, without truncation. Null or blank texts get all zeros.

    The features are the mean word vector, the mean token similarity at each lag in `_LAGS`, the norm of the mean
    vector, the log token count, and the log ratio of tokens to distinct vectors. A mean over few distinct vectors
    is mostly noise, so it is shrunk towards zero.
    """
    tokens, sizes = _hash_tokens(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    similarities = np.zeros((len(texts), len(_LAGS)))
    offsets = runs.run_offsets(sizes).tolist()
    for row, (text_start, text_end) in enumerate(zip(offsets, offsets[1:])):
        for start in range(text_start, text_end, _TOKENS_PER_BATCH):
            embeddings = vectors.take(
                tokens[start : min(start + _TOKENS_PER_BATCH + max(_LAGS), text_end)],
                axis=0,
            )
            sums[row] += np.einsum("ij->j", embeddings[:_TOKENS_PER_BATCH])
            for column, lag in enumerate(_LAGS):
                shifted = embeddings[lag : lag + _TOKENS_PER_BATCH]
                similarities[row, column] += np.einsum(
                    "ij,ij->", embeddings[: len(shifted)], shifted
                )
    pair_keys, _ = runs.run_length_encode(
        np.sort(runs.run_indices(sizes) * len(vectors) + tokens)
    )
    n_distinct = np.bincount(pair_keys // len(vectors), minlength=len(texts))
    counts = np.maximum(sizes, 1)[:, None]
    means = sums / counts
    shrinkage_factor = n_distinct / (n_distinct + _SHRINKAGE_PRIOR_COUNT)
    summary_stats = (
        np.linalg.norm(means, axis=1),
        np.log1p(sizes),
        np.log1p(sizes) - np.log1p(n_distinct),
    )
    return np.column_stack(
        (means * shrinkage_factor[:, None], similarities / counts, *summary_stats)
    )
