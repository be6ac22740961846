"""Tests for the array and tokenization helpers against pure Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gamerank.llm import runs
from gamerank.llm.frames import split_for_broadcast
from gamerank.llm.words import TokenizedTexts
from gamerank.plans.scratch import materialize
from tests.llm.support import terms_of, words_of

_TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x00\x1c\x85 aZ9_,É\U0001f600", max_size=12),
    max_size=6,
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**55) | st.integers(0, 300)).map(sorted), max_size=5
    )
)
def test_delta_varint_encoding_round_trips(sorted_runs):
    values = np.array(sum(sorted_runs, []), np.int64)
    sizes = np.array([len(run) for run in sorted_runs], np.int64)
    decoded_values, decoded_sizes = runs.decode_delta_varint(
        runs.encode_delta_varint(values, sizes)
    )
    assert (decoded_values.tolist(), decoded_sizes.tolist()) == (
        values.tolist(),
        sizes.tolist(),
    )


@settings(deadline=None)
@given(_TEXTS_STRATEGY)
def test_sliced_batch_tokenization_matches_regex_reference(texts):
    batch = pa.array(["skipped row", *texts], pa.string())[1:]
    for tokens, reference_tokenizer in (
        (TokenizedTexts.split(batch), words_of),
        (TokenizedTexts.terms(batch), terms_of),
    ):
        assert tokens.sizes.tolist() == [
            len(reference_tokenizer(text)) for text in texts
        ]
        assert tokens.values.to_pylist() == [
            token for text in texts for token in reference_tokenizer(text)
        ]


def test_batches_stay_within_the_limit_unless_one_run_exceeds_it():
    slices = list(runs.batch_slices(np.array([4, 4, 20, 0, 3, 7, 1]), 10))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


def test_split_for_broadcast_limits_block_size_with_identical_hashes(spark):
    rows = [("x" * 100,)] * 40 + [(f"{n:0100}",) for n in range(10)]
    blocks = [
        block.collect()
        for block in split_for_broadcast(
            materialize(spark.createDataFrame(rows, "text string")), 1200
        )
    ]
    assert sorted(tuple(row) for block in blocks for row in block) == sorted(rows)
    assert max(map(len, blocks)) <= 11
