"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Most word windows occur only once, and grouping them all exactly would shuffle several times the corpus size. Instead:

1. Documents are hash-partitioned into bundles of a few MB. Each bundle counts its windows in a sparse count-min sketch.
2. The sketches are summed, one stripe (range of cells) per group, and each bundle receives those of its cells that
   reached two. The merged sketch grows with the corpus, so it stays distributed.
3. A count-min sketch never underestimates, so a window with any cell below two is unique. Only the remaining
   candidates are grouped exactly, by a 128-bit digest of their words, to find the first document containing each.

Text is shuffled once. Each bundle emits a window only once, which limits skew from very frequent passages.
If the duplicates of one row would overflow a bundle, identical rows are first counted and then salted across bundles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from gamerank.llm import runs
from gamerank.llm.frames import select_id_and_text
from gamerank.llm.words import TokenizedTexts
from gamerank.plans.skew import get_shuffle_partitions

_CELLS_SCHEMA = "bundle long, stripe long, cells binary"
_CANDIDATES_SCHEMA = (
    "bundle long, stripe long, positions binary, digests binary, doc_ids binary"
)
_DUPLICATES_SCHEMA = "bundle long, positions binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long, end:long>>"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])

_DIGEST_DTYPE = np.dtype([("low", np.uint64), ("high", np.uint64)])
_STRIPE_CELLS = 1 << 24
_MIN_BUNDLE_BYTES = 1 << 18
_BUCKETS_PER_BUNDLE = 8
_ROW_BYTES = 64
# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class CountMinLayout:
    """Layout of a count-min sketch: `depth` rows of `width` counters, flattened and partitioned into `stripes`.

    Counters saturate at two. A sparse sketch encodes each counter as `2 * cell`, plus one if it is saturated.
    """

    depth: int
    width: int
    stripes: int

    @property
    def stripe_cells(self) -> int:
        return -(-self.depth * self.width // self.stripes)

    def cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        """Return the flat cell index of each hash in the given sketch row."""
        mixed = hashes + np.uint64(_GOLDEN * (row + 1) % 2**64)
        mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_A)
        mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_B)
        return ((mixed ^ (mixed >> 31)) % np.uint64(self.width)).view(
            np.int64
        ) + row * self.width

    def count(self, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Build a sparse sketch of the hashes. Returns the non-empty stripes and the encoded counters of each."""
        cells, counts = runs.run_length_encode(
            np.sort(
                np.concatenate([self.cells(hashes, row) for row in range(self.depth)])
            )
        )
        stripe_ids = cells // self.stripe_cells
        stripes, sizes = runs.run_length_encode(stripe_ids)
        return stripes, runs.encode_delta_varint(
            (cells - stripe_ids * self.stripe_cells) * 2 + (counts > 1), sizes
        )

    def merge(self, counters: pa.ChunkedArray) -> pa.Array:
        """Sum one stripe across sketches. Returns each sketch's encoded cells whose total is at least two."""
        entries, sizes = runs.decode_delta_varint(counters)
        cells = entries >> 1
        totals = np.zeros(self.stripe_cells, np.int32)
        np.add.at(totals, cells, (entries & 1).astype(np.int32) + 1)
        is_saturated = totals[cells] > 1
        return runs.encode_delta_varint(
            cells[is_saturated],
            np.diff(runs.run_offsets(is_saturated)[runs.run_offsets(sizes)]),
        )

    def may_repeat(
        self, hashes: np.ndarray, stripes: np.ndarray, merged_cells: pa.ChunkedArray
    ) -> np.ndarray:
        """Return the indices of the hashes whose count-min estimate is at least two."""
        cells, sizes = runs.decode_delta_varint(merged_cells)
        saturated = cells + np.repeat(stripes * self.stripe_cells, sizes)
        indices = np.arange(len(hashes))
        for row in range(self.depth):
            indices = indices[
                _is_in(
                    self.cells(hashes[indices], row),
                    saturated[saturated // self.width == row],
                )
            ]
        return indices


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _min_doc_id_by_digest(
    digests: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal digests. Returns the group id of each digest and the minimum document id of each group."""
    column = pa.Array.from_buffers(
        pa.binary(_DIGEST_DTYPE.itemsize),
        len(digests),
        [None, pa.py_buffer(digests.tobytes())],
    )
    encoded = column.dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return group_ids, min_doc_ids


class _DocumentBundle:
    """A group of documents, sorted deterministically so that word positions are stable across stages."""

    def __init__(self, documents: pa.Table, window: int):
        self.documents = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.window = window
        self.words = TokenizedTexts.split(self.documents["text"].combine_chunks())
        has_id = self.documents["doc_id"].is_valid().to_numpy()
        self.positions = runs.concat_ranges(
            self.words.starts, np.maximum(self.words.sizes - window + 1, 0) * has_id
        )
        self.hashes = runs.span_hashes(
            self.words.hashes(), self.positions, self.positions + window
        )

    def identify(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the digest and document id of the window at each position."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.words.phrases(positions, self.window))
        )
        rows = np.searchsorted(self.words.starts, positions, "right") - 1
        return (
            np.frombuffer(digests, _DIGEST_DTYPE),
            self.documents["doc_id"].fill_null(0).to_numpy()[rows],
        )

    def without(self, positions: np.ndarray) -> pa.Table:
        """Return the documents with the windows at `positions` removed. The positions must be ascending."""
        doc_starts = self.words.starts
        rows = np.searchsorted(doc_starts, positions, "right") - 1
        is_span_start = (np.diff(rows, prepend=-1) > 0) | (
            np.diff(positions, prepend=0) > self.window
        )
        span_rows = rows[is_span_start]
        span_starts = positions[is_span_start] - doc_starts[span_rows]
        span_ends = (
            positions[np.roll(is_span_start, -1)] + self.window - doc_starts[span_rows]
        )
        offsets = runs.run_offsets(np.bincount(span_rows, minlength=len(doc_starts)))
        texts = self.documents["text"].cast(pa.binary()).to_pylist()
        for row in runs.run_length_encode(span_rows)[0]:
            spans = slice(offsets[row], offsets[row + 1])
            texts[row] = _remove_spans(texts[row], span_starts[spans], span_ends[spans])
        return pa.table(
            {
                "doc_id": self.documents["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": self.words.sizes,
                "n_removed": np.diff(
                    runs.run_offsets(span_ends - span_starts)[offsets]
                ),
                "removed": pa.ListArray.from_arrays(
                    offsets,
                    pa.StructArray.from_arrays(
                        [span_starts, span_ends], fields=_SPAN_TYPE
                    ),
                ),
            }
        )


def _remove_spans(text: bytes, span_starts: np.ndarray, span_ends: np.ndarray) -> bytes:
    """Remove the given word spans from a text, along with their trailing whitespace."""
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    retained_ranges = zip(
        [0, *word_starts[span_ends]], [*word_starts[span_starts], len(text)]
    )
    return b"".join(text[start:stop] for start, stop in retained_ranges)


@dataclass(frozen=True)
class _DedupStages:
    """The job's per-group functions, in execution order. Stages alternate between grouping by bundle and by stripe."""

    window: int
    sketch: CountMinLayout

    def count(self, documents: pa.Table) -> pa.Table:
        stripes, counters = self.sketch.count(
            _DocumentBundle(documents, self.window).hashes
        )
        bundle_ids = pa.repeat(documents["bundle"][0], len(stripes))
        return pa.table({"bundle": bundle_ids, "stripe": stripes, "cells": counters})

    def merge(self, stripe: pa.Table) -> pa.Table:
        return stripe.drop_columns("cells").append_column(
            "cells", self.sketch.merge(stripe["cells"])
        )

    def claim(self, documents: pa.Table, merged_cells: pa.Table) -> pa.Table:
        """Emit each distinct candidate window with one of its positions and its minimum document id in the bundle."""
        bundle = _DocumentBundle(documents, self.window)
        candidate_idx = self.sketch.may_repeat(
            bundle.hashes, merged_cells["stripe"].to_numpy(), merged_cells["cells"]
        )
        digests, doc_ids = bundle.identify(bundle.positions[candidate_idx])
        group_ids, min_doc_ids = _min_doc_id_by_digest(digests, doc_ids)
        distinct_idx = np.flatnonzero(
            np.diff(np.maximum.accumulate(group_ids), prepend=-1)
        )
        stripe_ids = (
            digests["low"][distinct_idx] % np.uint64(self.sketch.stripes)
        ).view(np.int64)
        order = np.argsort(stripe_ids, kind="stable")
        distinct_idx, (stripes, sizes) = distinct_idx[order], runs.run_length_encode(
            stripe_ids[order]
        )
        return pa.table(
            {
                "bundle": pa.repeat(documents["bundle"][0], len(stripes)),
                "stripe": stripes,
                "positions": runs.encode_delta_varint(
                    bundle.positions[candidate_idx[distinct_idx]], sizes
                ),
                "digests": runs.to_binary(digests[distinct_idx], sizes),
                "doc_ids": runs.to_binary(min_doc_ids[group_ids[distinct_idx]], sizes),
            }
        )

    def judge(self, candidates: pa.Table) -> pa.Table:
        """Encode each candidate as `2 * position`, plus one if another bundle has it under a smaller document id."""
        positions, sizes = runs.decode_delta_varint(candidates["positions"])
        doc_ids, _ = runs.from_binary(candidates["doc_ids"], np.int64)
        group_ids, min_doc_ids = _min_doc_id_by_digest(
            runs.from_binary(candidates["digests"], _DIGEST_DTYPE)[0], doc_ids
        )
        flagged_positions = runs.encode_delta_varint(
            positions * 2 + (min_doc_ids[group_ids] < doc_ids), sizes
        )
        return pa.table(
            {"bundle": candidates["bundle"], "positions": flagged_positions}
        )

    def remove(self, documents: pa.Table, duplicate_flags: pa.Table) -> pa.Table:
        bundle = _DocumentBundle(documents, self.window)
        flagged_positions = np.sort(
            runs.decode_delta_varint(duplicate_flags["positions"])[0]
        )
        candidate_hashes = bundle.hashes[
            np.searchsorted(bundle.positions, flagged_positions >> 1)
        ]
        candidate_positions = bundle.positions[_is_in(bundle.hashes, candidate_hashes)]
        digests, doc_ids = bundle.identify(candidate_positions)
        group_ids, min_doc_ids = _min_doc_id_by_digest(digests, doc_ids)
        is_cross_bundle_dup = np.zeros(len(min_doc_ids), bool)
        is_cross_bundle_dup[
            group_ids[np.searchsorted(candidate_positions, flagged_positions >> 1)]
        ] = (flagged_positions & 1)
        deduplicated = bundle.without(
            candidate_positions[
                is_cross_bundle_dup[group_ids] | (min_doc_ids[group_ids] < doc_ids)
            ]
        )
        return deduplicated.take(
            runs.run_indices(bundle.documents["copies"].to_numpy())
        )


def _assign_buckets(texts: DataFrame, bundle_bytes: int) -> tuple[DataFrame, int]:
    """Return rows with a salt (`lot`) and a count of the identical rows each represents (`copies`), and total bytes."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    grouped_by_hash = texts.groupBy(xxhash64("doc_id", "text"))
    group_bytes = grouped_by_hash.agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    corpus_bytes, max_duplicate_bytes = group_bytes.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    if (max_duplicate_bytes or 0) <= bundle_bytes:
        return texts.withColumns({"lot": lit(0), "copies": lit(1)}), corpus_bytes or 1
    bucket_size = ceil(bundle_bytes / _BUCKETS_PER_BUNDLE / row_bytes)
    row_counts = texts.groupBy("doc_id", "text").count()
    salted = row_counts.withColumn(
        "lot", explode(sequence(lit(0), col("count") - 1, bucket_size))
    )
    return (
        salted.withColumn("copies", least(bucket_size, col("count") - col("lot"))),
        corpus_bytes,
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    sketch_depth: int = 2,
    cells_per_byte: float = 0.7,
    bundle_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim, and windows are matched against the original input.
    Each output row has `doc_id`, the remaining `text`, the original `n_words`, `n_removed`, and the `removed` spans
    of word positions (end-exclusive). Null, empty and shorter texts are unchanged. Rows with a null id are excluded
    from matching, and rows with the same id are not deduplicated against each other. Other columns are ignored.

    Each of the sketch's `sketch_depth` rows has `cells_per_byte` counters per byte of the corpus. A smaller sketch
    sends more windows to the exact pass but never changes the result.
    """
    if window < 1 or sketch_depth < 1:
        raise ValueError("window and sketch_depth must be at least 1")
    salted, corpus_bytes = _assign_buckets(select_id_and_text(documents), bundle_bytes)
    n_tasks = min(
        get_shuffle_partitions(salted.sparkSession),
        math.ceil(corpus_bytes / _MIN_BUNDLE_BYTES),
    )
    n_bundles = max(n_tasks, math.ceil(corpus_bytes / bundle_bytes))
    width = max(1, math.ceil(corpus_bytes * cells_per_byte))
    n_stripes = max(
        n_tasks,
        math.ceil(n_bundles / 3),
        math.ceil(sketch_depth * width / _STRIPE_CELLS),
    )
    stages = _DedupStages(window, CountMinLayout(sketch_depth, width, n_stripes))

    bundle_id = pmod(xxhash64("doc_id", "text", "lot"), lit(n_bundles)).alias("bundle")
    bundles = salted.select(bundle_id, "doc_id", "text", "copies").groupBy("bundle")
    sketches = bundles.applyInArrow(lambda group: stages.count(group), _CELLS_SCHEMA)
    merged_cells = sketches.groupBy("stripe").applyInArrow(
        lambda group: stages.merge(group), _CELLS_SCHEMA
    )
    candidates = bundles.cogroup(merged_cells.groupBy("bundle")).applyInArrow(
        lambda group, cells: stages.claim(group, cells), _CANDIDATES_SCHEMA
    )
    duplicate_flags = candidates.groupBy("stripe").applyInArrow(
        lambda group: stages.judge(group), _DUPLICATES_SCHEMA
    )
    return bundles.cogroup(duplicate_flags.groupBy("bundle")).applyInArrow(
        lambda group, flags: stages.remove(group, flags), _RESULT_SCHEMA
    )
