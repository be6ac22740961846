"""Detect benchmark items in training documents by BM25 retrieval, then verify question and answer n-gram overlap.

The items are the indexed collection, and every passage of every document is a query. Passages overlap by at least
the item length, so each copy of an item is fully contained in one passage. Documents are searched map-side.

Retrieval has no false negatives: each item's threshold is a lower bound on the score of any match that passes
verification. To keep retrieval selective, a passage's query includes only the words that verification could count,
namely those in an n-gram shared with some item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    size,
)

from gamerank.llm import runs
from gamerank.llm.block_max import BlockMaxIndex, Bm25, Cursors, Postings
from gamerank.llm.frames import (
    split_for_broadcast,
    nest_as_document,
    row_key,
    text_hash,
)
from gamerank.llm.words import TokenizedTexts, map_texts, lookup_vocab_indices
from gamerank.plans.scratch import MaterializedFrame, materialize

_LEAKS_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("passage_start", pa.int64()),
            ("score", pa.float64()),
            ("question_overlap", pa.float64()),
            ("answer_overlap", pa.float64()),
        ]
    )
)
# Maximum item length, in words, for the first index. The limit grows fourfold with each subsequent index.
_MIN_STRIDE = 64
_STRIDE_GROWTH = 4
# Tolerance so that rounding error does not drop a match that scores exactly the minimum.
_SCORE_MARGIN = 1e-6


@dataclass(frozen=True)
class LeakRule:
    """Criteria for flagging a passage as a leak of an item.

    The overlap of a part (question or answer) is the fraction of its words covered by n-grams of length `run_words`
    that also occur in the passage. The parts that reach `min_overlap` must together match at least `min_words` words,
    or every word if the item is shorter than that.
    """

    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8

    def matched_words(self, part: np.ndarray, passage: np.ndarray) -> int:
        n = min(self.run_words, len(part))
        if not 0 < n <= len(passage):
            return 0
        passage_ngrams = set(_word_ngrams(passage, n))
        n_matched = 0
        covered_end = 0
        for start, ngram in enumerate(_word_ngrams(part, n)):
            if ngram in passage_ngrams:
                n_matched = n_matched + start + n - max(start, covered_end)
                covered_end = start + n
        return n_matched

    def overlaps(
        self, question: np.ndarray, answer: np.ndarray, passage: np.ndarray
    ) -> tuple[float, ...] | None:
        """Return the question and answer overlap ratios if the passage is a leak, otherwise None."""
        match_counts = [
            self.matched_words(part, passage) for part in (question, answer)
        ]
        ratios = tuple(
            count / max(len(part), 1)
            for count, part in zip(match_counts, (question, answer))
        )
        n_qualifying = sum(
            count
            for count, ratio in zip(match_counts, ratios)
            if ratio >= self.min_overlap
        )
        return (
            ratios
            if n_qualifying >= min(self.min_words, len(question) + len(answer))
            else None
        )

    def least_score(
        self, question_weights: np.ndarray, answer_weights: np.ndarray
    ) -> float:
        """Return a lower bound on the score of any leak's matched words, given the per-word weights of both parts."""
        required_words = max(
            min(self.min_words, len(question_weights) + len(answer_weights)), 1
        )
        single_part_bounds, combined_bound = [], 0.0
        for weights in filter(len, (question_weights, answer_weights)):
            min_scores = np.cumsum(np.sort(weights))
            word_counts = np.arange(1, len(weights) + 1)
            meets_overlap = word_counts / len(weights) >= self.min_overlap
            single_part_bounds.append(
                min_scores[meets_overlap & (word_counts >= required_words)].min(
                    initial=np.inf
                )
            )
            combined_bound += min_scores[meets_overlap].min(initial=np.inf)
        return min(*single_part_bounds, combined_bound)


def _word_ngrams(words: np.ndarray, n: int) -> Iterator[tuple[int, ...]]:
    codes = words.tolist()
    return zip(*(codes[shift:] for shift in range(n)))


class _NgramHashSet:
    """Hashes of the word n-grams in a set of questions and answers, built from their concatenated token codes."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, run_words: int):
        self._by_length = {}
        ngram_lengths = np.minimum(sizes, run_words)
        offsets = runs.run_offsets(sizes)[:-1]
        for n in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            starts = runs.concat_ranges(
                offsets[ngram_lengths == n], sizes[ngram_lengths == n] - n + 1
            )
            self._by_length[n] = np.unique(
                runs.span_hashes(codes.view(np.uint64), starts, starts + n)
            )

    def cover(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by a known n-gram. Hash collisions can only cause false positives."""
        covered = np.zeros(len(codes), bool)
        oov_cumsum = runs.run_offsets(codes < 0)
        for n, known_hashes in self._by_length.items():
            starts = np.flatnonzero(oov_cumsum[n:] == oov_cumsum[:-n])
            hashes = runs.span_hashes(codes.view(np.uint64), starts, starts + n)
            starts = starts[
                known_hashes.take(np.searchsorted(known_hashes, hashes), mode="clip")
                == hashes
            ]
            covered[starts[:, None] + np.arange(n)] = True
        return covered


def _tokenize_items(items: pa.Table) -> TokenizedTexts:
    full_text = pc.binary_join_element_wise(
        items["question"], items["answer"], " ", null_handling="replace"
    )
    return TokenizedTexts.terms(full_text.combine_chunks())


@dataclass(frozen=True)
class _Bm25Statistics:
    """BM25 statistics over all items, with document frequencies (`holders`) for only the `terms` in one block."""

    terms: pa.Array
    holders: np.ndarray
    items: int
    mean_length: float

    def impacts(self, postings: Postings) -> np.ndarray:
        doc_freqs = self.holders[lookup_vocab_indices(postings.terms, self.terms)]
        return Bm25().impacts(postings, doc_freqs, self.items, self.mean_length)


class _ItemIndex:
    """Search index over items of at most `stride` words."""

    def __init__(
        self, items: pa.Table, statistics: _Bm25Statistics, stride: int, rule: LeakRule
    ):
        tokens = _tokenize_items(items)
        postings = Postings.invert(tokens)
        impacts = statistics.impacts(postings)
        self._terms = postings.terms
        self._stride = stride
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._codes = lookup_vocab_indices(tokens.values, postings.terms)
        self._edges = runs.run_offsets(tokens.sizes)
        raw_answer_sizes = TokenizedTexts.terms(items["answer"].combine_chunks()).sizes
        answer_sizes = np.where(
            raw_answer_sizes > 0, raw_answer_sizes, tokens.sizes // 3
        )
        self._answer_starts = self._edges[1:] - answer_sizes
        part_sizes = np.column_stack(
            (tokens.sizes - answer_sizes, answer_sizes)
        ).reshape(-1)
        self._runs = _NgramHashSet(self._codes, part_sizes, rule.run_words)

        # Split each term's impact evenly across its occurrences in an item. Sorting by term aligns them with postings.
        self._worth = np.empty(len(self._codes))
        self._worth[np.argsort(self._codes, kind="stable")] = np.repeat(
            impacts / postings.counts, postings.counts
        )
        min_scores = np.array(
            [
                rule.least_score(*self._parts(self._worth, item_idx))
                for item_idx in range(len(items))
            ]
        )
        # Normalize impacts by each item's minimum score so that all items share a threshold of 1.
        self._index = BlockMaxIndex(
            postings, np.minimum(impacts / min_scores[postings.rows], 1)
        )

    def _parts(
        self, word_values: np.ndarray, item_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the question and answer slices of a per-word array for one item."""
        answer_start = self._answer_starts[item_idx]
        return (
            word_values[self._edges[item_idx] : answer_start],
            word_values[answer_start : self._edges[item_idx + 1]],
        )

    def _score(self, item_idx: int, passage: np.ndarray) -> float:
        """Return the passage's BM25 score as a fraction of the item's score against its own text."""
        span = slice(self._edges[item_idx], self._edges[item_idx + 1])
        return (
            self._worth[span][np.isin(self._codes[span], passage)].sum()
            / self._worth[span].sum()
        )

    def leaks(
        self, vocabulary: pa.Array, codes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, leak) for each passage and item that match in a batch of encoded texts."""
        term_ids = lookup_vocab_indices(vocabulary, self._terms)[codes]
        n_passages = np.maximum(-(-sizes // self._stride) - 1, sizes > 0)
        text_indices = runs.run_indices(n_passages)
        offsets = (
            runs.concat_ranges(np.zeros_like(n_passages), n_passages) * self._stride
        )
        starts = runs.run_offsets(sizes)[text_indices] + offsets
        lengths = np.minimum(2 * self._stride, sizes[text_indices] - offsets)
        query_terms = np.where(self._runs.cover(term_ids), term_ids, -1)
        cursors = Cursors.open(
            runs.run_indices(lengths), query_terms[runs.concat_ranges(starts, lengths)]
        )
        for hits in self._index.search(
            cursors, np.full(len(starts), 1 - _SCORE_MARGIN)
        ):
            for passage_idx, item_idx in zip(hits.queries.tolist(), hits.rows.tolist()):
                passage = term_ids[
                    starts[passage_idx] : starts[passage_idx] + lengths[passage_idx]
                ]
                if overlaps := self._rule.overlaps(
                    *self._parts(self._codes, item_idx), passage
                ):
                    yield text_indices[passage_idx], (
                        self._ids[item_idx],
                        offsets[passage_idx],
                        self._score(item_idx, passage),
                        *overlaps,
                    )


class _LeakFinder:
    """Finds leaks using one index per item-length bucket, so a few long items do not force long passages for all."""

    def __init__(self, items: pa.Table, statistics: _Bm25Statistics, rule: LeakRule):
        sizes = _tokenize_items(items).sizes
        self._indexes = []
        min_size = rule.run_words
        stride = _MIN_STRIDE
        while np.any(sizes >= min_size):
            if len(bucket := items.filter((sizes >= min_size) & (sizes <= stride))):
                self._indexes.append(_ItemIndex(bucket, statistics, stride, rule))
            min_size = max(min_size, stride + 1)
            stride = stride * _STRIDE_GROWTH

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.terms(texts)
        vocabulary, codes = tokens.encode()
        hits = [
            hit
            for index in self._indexes
            for hit in index.leaks(vocabulary, codes, tokens.sizes)
        ]
        best_leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, leak in sorted(hits, key=lambda hit: -sum(hit[1][-2:])):
            best_leaks[text_idx].setdefault(leak[0], leak)
        return pa.array([list(leaks.values()) for leaks in best_leaks], _LEAKS_TYPE)


def _item_terms(items_df: DataFrame) -> DataFrame:
    """Tokenize each item into a `terms` array, keeping duplicates."""

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.terms(texts)
        return pa.ListArray.from_arrays(runs.run_offsets(tokens.sizes), tokens.values)

    full_text = concat_ws(" ", "question", "answer")
    return items_df.select(
        map_texts(full_text, lambda: tokenize, pa.list_(pa.string())).alias("terms")
    )


def _find_block_leaks(
    block_df: DataFrame, statistics: _Bm25Statistics, rule: LeakRule
) -> Column:
    block_broadcast = block_df.sparkSession.sparkContext.broadcast(
        (block_df.toArrow(), statistics)
    )
    return map_texts(
        col("document.text"),
        lambda: _LeakFinder(*block_broadcast.value, rule),
        _LEAKS_TYPE,
    )


def _leaks_by_block(
    items: MaterializedFrame, rule: LeakRule, block_bytes: int
) -> Iterator[Column]:
    """Yield one leaks column per broadcast block of items, scored with BM25 statistics computed over all items."""
    tokenized = materialize(
        _item_terms(items.frame), {"mean_length": avg(size("terms"))}
    )
    doc_freqs = materialize(
        tokenized.frame.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    for block_df in split_for_broadcast(items, block_bytes):
        block_terms_df = (
            _item_terms(block_df).select(explode("terms").alias("term")).distinct()
        )
        terms, counts = doc_freqs.frame.join(block_terms_df, "term").toArrow().columns
        statistics = _Bm25Statistics(
            terms.combine_chunks(),
            counts.to_numpy(),
            tokenized.rows,
            tokenized.metrics["mean_length"],
        )
        yield _find_block_leaks(block_df, statistics, rule)


def find_leaks(
    documents: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row as a `document` struct, with the benchmark `leaks` found in its full `text`, sorted by item.

    Each leak has the `item_id` and, for the passage with the highest overlap, its word offset `passage_start`,
    `score`, `question_overlap` and `answer_overlap`. Matching ignores ASCII case, ASCII punctuation and whitespace.
    Each row is evaluated on its text alone, regardless of its id, and null or empty text has no leaks.

    `items_df` has `item_id` and either `question` and `answer`, or just `text`. If an item has no answer, the last
    third of its words is used instead. Items shorter than `rule.run_words` words, including null ones, are
    indistinguishable from ordinary text and never match. Items are deduplicated, then broadcast in blocks whose
    measured size is limited by `block_bytes`. Each block after the first requires an extra pass over the documents,
    whose results are joined back. Scores use statistics over all items, so they do not depend on the block split.
    """
    if not {"question", "answer"} <= {*items_df.columns}:
        items_df = items_df.withColumns({"question": col("text"), "answer": lit("")})
    part_cols = (
        col(name).cast("string").alias(name) for name in ("question", "answer")
    )
    distinct_items = materialize(
        items_df.select(
            col("item_id").cast("long").alias("item_id"), *part_cols
        ).distinct()
    )
    nested_df, (first_leak_col, *extra_leak_cols) = nest_as_document(
        documents
    ), _leaks_by_block(distinct_items, rule, block_bytes)
    leaks_df = nested_df.withColumn("leaks", first_leak_col)
    if extra_leak_cols:
        join_key = row_key(col("document.doc_id"), text_hash("document.text"))
        block_results = (
            materialize(nested_df.select(join_key, explode(leak_col).alias("leak")))
            for leak_col in extra_leak_cols
        )
        extra_leaks_df = reduce(
            DataFrame.union, (result.frame for result in block_results)
        )
        leaks_by_key_df = extra_leaks_df.groupBy("key").agg(
            collect_set("leak").alias("more")
        )
        joined_df = leaks_df.select("*", join_key).join(
            leaks_by_key_df.hint("merge"), "key", "left"
        )
        leaks_df = joined_df.withColumn(
            "leaks", coalesce(concat("leaks", "more"), "leaks")
        )
    return leaks_df.select("document", array_sort("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows in which `find_leaks` detects no leaks, preserving all columns."""
    return (
        find_leaks(documents, items_df, rule)
        .where(size("leaks") == 0)
        .select("document.*")
    )
