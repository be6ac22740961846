"""Line-level deduplication: remove blocks of lines shared with an earlier document, using pairwise alignment.

Documents are compared by line signatures (the hash and length of each line), so their text is shuffled only for the
final rewrite. A shared line, or run of short lines, pairs a document only with the first document that contains it,
so the number of pairs scales with the line count rather than the size of a duplicate cluster. This costs no recall:
a block that appears in any earlier document consists of such lines and runs, and each of them is matched in the first
document that contains it, in or out of order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gamerank.llm import runs
from gamerank.llm.frames import select_id_and_text, nest_as_document, text_hash
from gamerank.llm.patience import common_blocks
from gamerank.plans.scratch import MaterializedFrame, materialize
from gamerank.plans.skew import lookup_join

_WHITESPACE_CHARS = " \t\v\f\r"
# A word runs from a letter to the next whitespace. Ideographs are written without spaces, so each counts as a word.
_WORD_PATTERN = r"\p{IsIdeographic}|\p{L}[^\s\p{IsIdeographic}]*"
_TOKEN_PATTERN = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]+"
_TEXT_KEY = ["doc_id", "version"]

_LineSignatures = list[tuple[int, int]]


def _minimal_block_bounds(
    line_lengths: np.ndarray, line_counts: np.ndarray, min_block_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the shortest blocks that begin or end at each non-blank line, sorted by start.

    `line_lengths` is concatenated across documents. Any longer block is covered by the minimal blocks it contains.
    """
    char_offsets = runs.run_offsets(line_lengths)
    doc_offsets = runs.run_offsets(line_counts)
    non_blank = np.flatnonzero(line_lengths)
    starts = np.append(
        non_blank,
        np.searchsorted(
            char_offsets, char_offsets[non_blank + 1] - min_block_chars, "right"
        )
        - 1,
    )
    stops = np.append(
        np.searchsorted(char_offsets, char_offsets[non_blank] + min_block_chars),
        non_blank + 1,
    )
    doc_indices = np.tile(runs.run_indices(line_counts)[non_blank], 2)
    in_bounds = np.flatnonzero(
        (starts >= doc_offsets[doc_indices]) & (stops <= doc_offsets[doc_indices + 1])
    )
    in_bounds = in_bounds[np.argsort(starts[in_bounds], kind="stable")]
    return starts[in_bounds], stops[in_bounds]


def _short_line_block_hashes(lines: Column, min_block_chars: int) -> Column:
    """Return the hashes of a document's minimal blocks that span more than one line."""

    @arrow_udf("array<long>")
    def hash_blocks(signatures: pa.Array) -> pa.Array:
        line_hashes, line_lengths = (
            field.to_numpy() for field in signatures.flatten().flatten()
        )
        line_counts = signatures.value_lengths().to_numpy()
        starts, stops = _minimal_block_bounds(
            line_lengths, line_counts, min_block_chars
        )
        is_multiline = stops - starts > 1
        block_hashes = runs.span_hashes(
            line_hashes.view(np.uint64), starts[is_multiline], stops[is_multiline]
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts[is_multiline], runs.run_offsets(line_counts)),
            block_hashes,
        )

    return hash_blocks(lines)


def _effective_line_length(
    line: Column, min_block_chars: int, min_line_words: int
) -> Column:
    """Return a line's length, raised to `min_block_chars` if it has too many words to be shared by chance."""
    half_word_count = regexp_count(line, lit(_WORD_PATTERN)) + regexp_count(
        line, lit(_TOKEN_PATTERN)
    )
    is_short_phrase = (F.length(line) < min_block_chars) & (
        half_word_count >= 2 * min_line_words
    )
    return when(is_short_phrase, min_block_chars).otherwise(F.length(line))


def _build_line_signatures(
    documents: DataFrame, min_block_chars: int, min_line_words: int
) -> MaterializedFrame:
    """Build one row per distinct ID and text, with line signatures in `lines` and multi-line block hashes in `runs`."""

    def to_signature(line: Column) -> Column:
        length = _effective_line_length(line, min_block_chars, min_line_words)
        return struct(xxhash64(line).alias("hash"), length.alias("chars"))

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    lines = transform(trimmed_lines, to_signature)
    hashed_df = (
        select_id_and_text(documents)
        .dropna()
        .select("doc_id", text_hash("text").alias("version"), lines.alias("lines"))
    )
    signatures_df = hashed_df.dropDuplicates(_TEXT_KEY).withColumn(
        "runs", _short_line_block_hashes(col("lines"), min_block_chars)
    )
    return materialize(
        signatures_df, {"marks": F.sum(size("lines") + size("runs") + 1)}
    )


def _find_overlapping_pairs(
    signatures: MaterializedFrame, rare_count: int, min_block_chars: int
) -> DataFrame:
    """Pair each text's key with the key of each `earlier` text that it overlaps."""
    # Treat each multi-line block as one long line. Do the same for the full text, so exact duplicates always pair up.
    synthetic_lines = transform(
        array_append("runs", col("version")),
        lambda block_hash: struct(
            block_hash.alias("hash"), lit(min_block_chars).alias("chars")
        ),
    )
    non_blank_lines = F.filter("lines", lambda line: line["chars"] > 0)
    exploded = signatures.select(
        *_TEXT_KEY, inline(concat(non_blank_lines, synthetic_lines))
    )
    exploded = replace(exploded, rows=signatures.metrics["marks"] or 0)
    is_rare_or_long = (col("occurrences") <= rare_count) | (
        col("chars") >= min_block_chars
    )
    shared_lines_df = (
        exploded.frame.groupBy("hash", "chars")
        .agg(
            count("*").alias("occurrences"), F.min(struct(*_TEXT_KEY)).alias("earlier")
        )
        .where((col("occurrences") > 1) & is_rare_or_long)
    )
    pairs_df = lookup_join(
        exploded, shared_lines_df.drop("occurrences"), ["hash", "chars"], "inner"
    )
    return (
        pairs_df.where(col("earlier.doc_id") < col("doc_id"))
        .select(*_TEXT_KEY, "earlier")
        .distinct()
    )


def _aligned_line_indices(
    earlier: _LineSignatures, later: _LineSignatures, min_block_chars: int
) -> set[int]:
    """Return the indices of the later document's lines that fall in aligned blocks long enough to remove."""
    indices: set[int] = set()
    min_chars = max(1, min(min_block_chars, sum(length for _, length in later)))
    for block in common_blocks(earlier, later):
        if sum(later[idx][1] for idx in block) >= min_chars:
            # Keep a block's leading blank lines so that the surrounding paragraphs stay separated.
            indices.update(
                range(
                    next(idx for idx in block if later[idx][1] or not idx), block.stop
                )
            )
    return indices


def _moved_line_indices(
    earlier: _LineSignatures,
    later: _LineSignatures,
    aligned: set[int],
    min_block_chars: int,
) -> set[int]:
    """Return the line indices of shared blocks that the alignment missed because they were moved or repeated."""

    def iter_blocks(signatures: _LineSignatures) -> Iterator[tuple[tuple, range]]:
        lengths = np.array([length for _, length in signatures])
        starts, stops = _minimal_block_bounds(
            lengths, np.array([len(signatures)]), min_block_chars
        )
        return (
            (tuple(signatures[a:b]), range(a, b))
            for a, b in {*zip(starts.tolist(), stops.tolist())}
        )

    earlier_lines = set(earlier)
    unaligned = {
        idx for idx, line in enumerate(later) if line[1] and line in earlier_lines
    } - aligned
    if not unaligned:
        return set()
    earlier_blocks = {lines for lines, _ in iter_blocks(earlier)}
    candidates = (
        (lines, indices)
        for lines, indices in iter_blocks(later)
        if not unaligned.isdisjoint(indices)
    )
    return {
        idx
        for lines, indices in candidates
        if lines in earlier_blocks
        for idx in indices
    }


def _duplicate_line_indices(
    earlier: Column, later: Column, min_block_chars: int
) -> Column:
    """Return the indices of the lines to remove from the later document as duplicates of the earlier one."""

    def to_tuples(signatures: pa.ListScalar) -> _LineSignatures:
        return list(
            zip(*(field.to_numpy().tolist() for field in signatures.values.flatten()))
        )

    def find_duplicates(left: _LineSignatures, right: _LineSignatures) -> list[int]:
        aligned = _aligned_line_indices(left, right, min_block_chars)
        return list(
            aligned | _moved_line_indices(left, right, aligned, min_block_chars)
        )

    @arrow_udf("array<int>")
    def align_pairs(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    find_duplicates,
                    map(to_tuples, left_batch),
                    map(to_tuples, right_batch),
                )
            ),
            pa.list_(pa.int32()),
        )

    return align_pairs(earlier, later)


def _drop_lines(text: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(transform(remaining_indices, lambda idx: lines[idx]), "\n")

    # The single-element array binds the split result to a lambda variable, so the text is not re-split per index.
    return when(indices.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )


def remove_shared_lines(
    documents: DataFrame,
    min_block_chars: int = 40,
    rare_count: int = 32,
    min_line_words: int = 3,
) -> DataFrame:
    """Remove from each document the blocks of lines that align with an overlapping document with a smaller `doc_id`.

    A block is removed if it has at least `min_block_chars` characters or is the document's entire content. Lines are
    trimmed before comparison. Unaligned lines are checked for moved and repeated blocks, so a block of at least
    `min_block_chars` that appears in any earlier document is always removed.

    A line with at least `min_line_words` words qualifies as a block on its own, regardless of length or frequency.
    A number or symbol counts as half a word. Only trivial lines, such as "Yes." or "Chapter 2", therefore need
    matching neighbors in order to be removed.

    For each of its rare lines (at most `rare_count` occurrences, of any length), a document is paired with the first
    document that contains the line. More frequent lines also produce a pair once they form a block, alone or with
    their neighbors, and identical texts always do. Duplicate clusters and quoted passages are thus found at any size.

    Each output row has the original row as `document`, the remaining `text`, and the sorted indices of its
    `removed_lines`. Null and blank texts are unchanged. Rows with a null ID are neither modified nor matched against,
    and rows that share an ID are not deduplicated against each other.
    """
    if min_block_chars < 1:
        raise ValueError("min_block_chars must be at least 1")
    if min_line_words < 1:
        raise ValueError("min_line_words must be at least 1")
    signatures = _build_line_signatures(documents, min_block_chars, min_line_words)
    overlaps_df = _find_overlapping_pairs(signatures, rare_count, min_block_chars)
    pairs = materialize(overlaps_df.join(signatures.frame.drop("runs"), _TEXT_KEY))
    earlier_signatures = signatures.select(
        struct(*_TEXT_KEY).alias("earlier"), col("lines").alias("earlier_lines")
    )
    duplicate_indices = _duplicate_line_indices(
        col("earlier_lines"), col("lines"), min_block_chars
    )
    duplicates_df = lookup_join(pairs, earlier_signatures, ["earlier"], "inner").select(
        *_TEXT_KEY, explode(duplicate_indices).alias("place")
    )
    removals_df = materialize(
        duplicates_df.groupBy(*_TEXT_KEY).agg(
            sort_array(collect_set("place")).alias("places")
        )
    ).frame

    text = col("document.text")
    join_condition = (col("document.doc_id") == col("doc_id")) & (
        text_hash(text) == col("version")
    )
    # Use a sort-merge join, never a broadcast: removals grow with the corpus and are far larger in memory than on disk.
    return (
        nest_as_document(documents)
        .join(removals_df.hint("merge"), join_condition, "left")
        .select(
            "document",
            _drop_lines(text, col("places")).alias("text"),
            coalesce("places", array().cast("array<int>")).alias("removed_lines"),
        )
    )
