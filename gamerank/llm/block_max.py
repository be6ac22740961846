"""BM25 search over one shard's inverted index, with block-max WAND pruning (Ding and Suel, 2011).

As in WAND, a query's longest posting lists form a tail whose combined upper bound is below the threshold. Tail
lists are never fully scanned: only the other lists are, and the documents they contain are the pivots. A pivot is
pruned unless its partial score plus the tail's block maxima reaches the threshold. The remaining pivots are looked
up directly in the tail lists, rarest term first, and the bound is rechecked after each step.

Cursors advance to all pivots of a query batch at once rather than one at a time, so the work is vectorized in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gamerank.llm import runs
from gamerank.llm.words import TokenizedTexts

# Documents per block, chosen so that a posting list's membership in a block fits in one 64-bit mask.
BLOCK_SIZE = 64

# Impacts are quantized to multiples of this step, so their sums are exact and independent of summation order.
_IMPACT_QUANTIZATION_STEP = 2.0**-30
# Cap on the tail's upper bound, as a fraction of the threshold. Raising it skips more postings but leaves more pivots.
_TAIL_SHARE = 0.75
_SCORES_PER_BATCH = 1 << 18
_POSTINGS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Postings:
    """Concatenated posting lists: for each of the `terms`, its ascending `rows` and their term frequency `counts`."""

    terms: pa.Array
    sizes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def invert(cls, tokens: TokenizedTexts) -> Postings:
        """Build posting lists from tokenized texts, ordered longest first."""
        vocabulary, codes = tokens.encode()
        n_texts = max(len(tokens.sizes), 1)
        pairs, counts = runs.run_length_encode(
            np.sort(codes * n_texts + runs.run_indices(tokens.sizes))
        )
        sizes = np.bincount(pairs // n_texts)
        term_order = np.argsort(-sizes, kind="stable")
        posting_order = runs.concat_ranges(
            runs.run_offsets(sizes)[term_order], sizes[term_order]
        )
        return cls(
            vocabulary.take(term_order),
            sizes[term_order],
            pairs[posting_order] % n_texts,
            counts[posting_order],
            tokens.sizes,
        )


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer. A document's score is the sum of its impacts over the distinct query terms."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, postings: Postings, doc_freqs: np.ndarray, n_docs: int, mean_length: float
    ) -> np.ndarray:
        """Compute each posting's impact from the collection-wide document frequencies and document count."""
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = self.k1 * (1 - self.b + self.b * postings.lengths / mean_length)
        saturation = postings.counts / (postings.counts + length_norm[postings.rows])
        return np.repeat(idf * (self.k1 + 1), postings.sizes) * saturation


class Hits(NamedTuple):
    """Scored (query, index row) pairs."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    def take(self, selector: np.ndarray) -> Hits:
        return Hits(*(column[selector] for column in self))


class Cursors(NamedTuple):
    """Distinct (query, posting list) pairs, sorted by query and then by descending list length."""

    queries: np.ndarray
    lists: np.ndarray

    @classmethod
    def open(cls, queries: np.ndarray, list_ids: np.ndarray) -> Cursors:
        """Sort and deduplicate the pairs, dropping those with list id -1 (a term missing from the index)."""
        pairs, _ = runs.run_length_encode(
            np.sort((queries << 32 | list_ids)[list_ids >= 0])
        )
        return cls(pairs >> 32, pairs & 0xFFFFFFFF)

    def take(self, selector: np.ndarray | slice) -> Cursors:
        return Cursors(self.queries[selector], self.lists[selector])


class BlockMaxIndex:
    """Impact-scored inverted index. Lists averaging at least one posting per block also get per-block skip entries.

    `postings_read` is the cumulative number of postings accessed across all searches.
    """

    def __init__(self, postings: Postings, impacts: np.ndarray):
        self._sizes = postings.sizes
        self._rows = postings.rows
        self._starts = runs.run_offsets(postings.sizes)
        self._impacts = (
            np.ceil(impacts / _IMPACT_QUANTIZATION_STEP) * _IMPACT_QUANTIZATION_STEP
        )
        self._blocks = max(-(-len(postings.lengths) // BLOCK_SIZE), 1)
        self._long_lists = int(np.count_nonzero(postings.sizes >= self._blocks))
        self.postings_read = 0

        long_rows = self._rows[: self._starts[self._long_lists]]
        entry_ids = (
            runs.run_indices(self._sizes[: self._long_lists]) * self._blocks
            + long_rows // BLOCK_SIZE
        )
        n_entries = self._long_lists * self._blocks
        self._block_start = np.searchsorted(entry_ids, np.arange(n_entries))
        self._block_members = np.zeros(n_entries, np.uint64)
        self._block_max = np.zeros(n_entries)
        np.add.at(self._block_members, entry_ids, _row_bitmask(long_rows))
        np.maximum.at(self._block_max, entry_ids, self._impacts[: len(long_rows)])
        self._list_max = np.maximum.reduceat(self._impacts, self._starts[:-1])

    def search(
        self, cursors: Cursors, thresholds: np.ndarray, k: int | None = None
    ) -> Iterator[Hits]:
        """Yield all rows that share a term with a query and meet its threshold, in batches of complete queries.

        If `k` is given, a threshold of 0 is raised during the search to a lower bound on the k-th best score. Rows
        outside the top k may then be omitted, but ties with the k-th row are always kept.
        """
        costs = np.bincount(
            cursors.queries, self._sizes[cursors.lists], len(thresholds)
        ).astype(np.int64)
        min_cost = (
            self._blocks * BLOCK_SIZE * (_POSTINGS_PER_BATCH // _SCORES_PER_BATCH)
        )
        for batch in runs.batch_slices(
            np.maximum(costs, min_cost), _POSTINGS_PER_BATCH
        ):
            batch_cursors = cursors.take(
                slice(*np.searchsorted(cursors.queries, (batch.start, batch.stop)))
            )
            hits = self._search_batch(
                Cursors(batch_cursors.queries - batch.start, batch_cursors.lists),
                thresholds[batch],
                k,
            )
            yield hits._replace(queries=hits.queries + batch.start)

    def _search_batch(
        self, cursors: Cursors, thresholds: np.ndarray, k: int | None
    ) -> Hits:
        scores = np.zeros((len(thresholds), self._blocks * BLOCK_SIZE))
        is_long = cursors.lists < self._long_lists
        self._read_through(cursors.take(~is_long), scores)
        long_cursors = cursors.take(is_long)
        use_dynamic_threshold = (
            k is not None and k <= scores.shape[1] and not thresholds.all()
        )
        if use_dynamic_threshold:
            thresholds = np.maximum(
                thresholds, self._kth_of_most_promising(long_cursors, scores, k)
            )

        cumulative_bounds = runs.segmented_cumsum(
            self._list_max[long_cursors.lists], np.bincount(long_cursors.queries)
        )
        is_tail = cumulative_bounds < _TAIL_SHARE * thresholds[long_cursors.queries]
        self._read_through(long_cursors.take(~is_tail), scores)
        tail = long_cursors.take(is_tail)
        if use_dynamic_threshold:
            thresholds = np.maximum(
                thresholds, self._kth_of_most_promising(tail, scores, k)
            )

        tail_mask = np.zeros((len(thresholds), tail.lists.max(initial=-1) + 1))
        tail_mask[tail] = 1
        tail_bounds = (
            tail_mask @ self._block_max.reshape(-1, self._blocks)[: tail_mask.shape[1]]
        )
        min_scores = np.maximum(
            thresholds[:, None] - tail_bounds, _IMPACT_QUANTIZATION_STEP
        )
        queries, rows = np.divmod(
            np.flatnonzero(scores.reshape(-1, BLOCK_SIZE) >= min_scores.reshape(-1, 1)),
            scores.shape[1],
        )
        pivots = Hits(
            queries,
            rows,
            scores[queries, rows] + tail_bounds[queries, rows // BLOCK_SIZE],
        )
        return self._advance_tail(tail, pivots, thresholds)

    def _read_through(self, cursors: Cursors, scores: np.ndarray) -> None:
        sizes = self._sizes[cursors.lists]
        posting_indices = runs.concat_ranges(self._starts[cursors.lists], sizes)
        score_indices = (
            np.repeat(cursors.queries * scores.shape[1], sizes)
            + self._rows[posting_indices]
        )
        np.add.at(scores.reshape(-1), score_indices, self._impacts[posting_indices])
        self.postings_read += len(posting_indices)

    def _skip_to(
        self, list_ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the impact (0 if the row is absent) and the block maximum for each (long list, row) pair."""
        entry_ids = list_ids * self._blocks + rows // BLOCK_SIZE
        row_bits = _row_bitmask(rows)
        bitmaps = self._block_members[entry_ids]
        posting_indices = self._block_start[entry_ids] + np.bitwise_count(
            bitmaps & (row_bits - np.uint64(1))
        )
        self.postings_read += len(posting_indices)
        return (
            self._impacts.take(posting_indices, mode="clip")
            * (bitmaps & row_bits != 0),
            self._block_max[entry_ids],
        )

    def _kth_of_most_promising(
        self, unread: Cursors, scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum full score of its current top k rows."""
        top_rows = np.argpartition(scores, -k, axis=1)[:, -k:]
        full_scores = np.take_along_axis(scores, top_rows, axis=1)
        impacts, _ = self._skip_to(
            np.repeat(unread.lists, k), top_rows[unread.queries].reshape(-1)
        )
        np.add.at(
            full_scores.reshape(-1),
            (unread.queries[:, None] * k + np.arange(k)).reshape(-1),
            impacts,
        )
        return full_scores.min(axis=1)

    def _advance_tail(
        self, tail: Cursors, pivots: Hits, thresholds: np.ndarray
    ) -> Hits:
        """Replace block maxima in the pivot scores with exact impacts, pruning pivots that fall below the threshold."""
        remaining = np.bincount(tail.queries, minlength=len(thresholds))
        offsets = runs.run_offsets(remaining)[:-1]
        step = 2
        while remaining[pivots.queries].any():
            lists_per_query = np.minimum(remaining, step)
            remaining = remaining - lists_per_query
            step = 2 * step
            lists_per_pivot = lists_per_query[pivots.queries]
            pivot_ids = runs.run_indices(lists_per_pivot)
            list_ids = tail.lists[
                runs.concat_ranges(
                    (offsets + remaining)[pivots.queries], lists_per_pivot
                )
            ]
            impacts, block_maxima = self._skip_to(list_ids, pivots.rows[pivot_ids])
            np.add.at(pivots.scores, pivot_ids, impacts - block_maxima)
            pivots = pivots.take(pivots.scores >= thresholds[pivots.queries])
        return pivots


def _row_bitmask(rows: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (rows & (BLOCK_SIZE - 1)).astype(np.uint64)
