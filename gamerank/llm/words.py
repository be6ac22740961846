"""Tokenize batches of texts within Spark tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_replace, trim
from pyspark.sql.pandas.types import from_arrow_type

from gamerank.llm import runs

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

_CHUNK_BYTES = 2 << 20
# Fixed per-row overhead, so that a chunk of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 256

# Lowercases A-Z, keeps digits and the bytes of all non-ASCII characters, and replaces other non-letters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, and the word count of each text. A null text has no words."""

    values: pa.Array
    sizes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, without normalization."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
        data, sizes = runs.from_binary(texts.fill_null(""), np.uint8)
        normalized = np.frombuffer(
            data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
        )
        return cls.split(runs.to_binary(normalized, sizes).view(pa.string()))

    @property
    def starts(self) -> np.ndarray:
        """The index of each text's first word in `values`."""
        return runs.run_offsets(self.sizes)[:-1]

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.encode()
        distinct_words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[indices]

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the n-gram of the given length at each start index, with words joined by single spaces."""
        data, word_bytes = runs.from_binary(self.values, np.uint8)
        joined = np.insert(data, np.cumsum(word_bytes), ord(" ")).tobytes()
        offsets = runs.run_offsets(word_bytes + 1)
        spans = zip(
            memoryview(offsets[start_indices]),
            memoryview(offsets[start_indices + lengths] - 1),
        )
        return (joined[start:stop] for start, stop in spans)


def lookup_vocab_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 for out-of-vocabulary words."""
    return (
        pc.index_in(words, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def estimate_text_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Estimate each text's size in bytes for batching, including per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks of a few megabytes, keeping each text intact."""
    return (
        texts[chunk]
        for chunk in runs.batch_slices(estimate_text_bytes(texts), _CHUNK_BYTES)
    )


def map_texts(
    texts: Column,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: pa.DataType,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    Each task calls `make_transform` once and applies the returned function to chunks of whole texts.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield pa.chunked_array(
                list(map(transform, iter_text_chunks(batch))), result_type
            ).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not inline it into a filter on its result and evaluate it twice.
    return arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()(texts)


def word_count(text: Column) -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Return 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(TokenizedTexts.split(texts).sizes)

    return map_texts(text, lambda: count_words, pa.int64())


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to single spaces and trim. Return an empty string for null."""
    return coalesce(
        trim(regexp_replace(text, rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " ")), lit("")
    )
