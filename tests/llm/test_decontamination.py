"""Tests that decontamination flags injected benchmark items and keeps clean documents. All items are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gamerank.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, make_df
from tests.support import assert_rows_equal


def _make_items_df(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def _collect_leaks(spark, texts, items_df, **options):
    leaks_df = find_leaks(
        make_corpus(spark, enumerate(texts)), items_df, **options
    ).select("document.doc_id", "leaks")
    return [leaks for _, leaks in sorted(leaks_df.collect())]


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_detects_items_of_any_length_at_any_offset(spark, block_bytes):
    items = [
        generate_text(("item", n), length)
        for n, length in enumerate([6, 14, 40, 64, 65, 300, 1100])
    ]
    contaminated = [
        f"{generate_text(n, n)} {items[n % 7].upper().replace(' ', ', ')} {generate_text(-n, n % 50)}"
        for n in range(200)
    ]
    clean = [generate_text(("clean", n), 500) for n in range(50)]
    texts = [
        *contaminated,
        *clean,
        f"{items[2]} {generate_text('long', 40_000)} {items[1]}",
    ]
    actual = _collect_leaks(
        spark, texts, _make_items_df(spark, enumerate(items)), block_bytes=block_bytes
    )
    assert [[leak.item_id for leak in leaks] for leaks in actual] == [
        [n % 7] for n in range(200)
    ] + [[]] * 50 + [[1, 2]]
    assert all(
        leak.score == leak.question_overlap == leak.answer_overlap == 1
        for leaks in actual
        for leak in leaks
    )


def test_verifies_question_and_answer_overlap_separately(spark):
    question = "Which river flows through the old capital of the northern province before it reaches the sea?"
    items_df = make_df(
        spark,
        [(1, question, "The Velda")],
        item_id=pa.int64(),
        question=pa.string(),
        answer=pa.string(),
    )
    texts = [
        f"Q: {question} Answer: the Velda.",
        f"{question} Nobody knows.",
        question.replace("northern", "southern") + " The Velda",
        " ".join(sorted(f"{question} The Velda".split())),
        "The Velda is a river that reaches the sea in the northern province.",
    ]
    actual = _collect_leaks(spark, texts, items_df)
    overlaps = [
        [(leak.question_overlap, leak.answer_overlap) for leak in leaks]
        for leaks in actual
    ]
    assert overlaps == [[(1, 1)], [(1, 0)], [(15 / 16, 1)], [], []]


def test_detects_answer_only_or_half_question_made_of_common_words(spark):
    common = generate_text("common", 10, vocabulary=30)
    items = [f"{generate_text(1, 20)} {common}", f"{common} {generate_text(2, 20)}"]
    (leaks,) = _collect_leaks(
        spark,
        [f"some words before {common} and after"],
        _make_items_df(spark, enumerate(items)),
    )
    assert [
        (leak.item_id, leak.question_overlap, leak.answer_overlap) for leak in leaks
    ] == [(0, 0, 1), (1, 0.5, 0)]


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(run_words=3, min_overlap=0.3, min_words=5)]
)
def test_leaks_match_brute_force(spark, rule):
    def to_text(token_ids):
        return " ".join(f"w{token_id}" for token_id in token_ids)

    def random_tokens(min_length, max_length):
        return [
            int(200 ** rng.random()) for _ in range(rng.randint(min_length, max_length))
        ]

    def random_slice(tokens):
        return tokens[rng.randint(0, len(tokens) // 2) :][: rng.randint(1, 15)]

    rng = random.Random(0)
    items = [(random_tokens(5, 30), random_tokens(1, 12)) for _ in range(70)]
    texts = [
        [
            *random_tokens(0, 30),
            *random_slice(question),
            *random_tokens(0, 9),
            *random_slice(answer),
        ]
        for question, answer in items * 4
    ]
    rows = [(n, *map(to_text, item)) for n, item in enumerate(items)]
    items_df = make_df(
        spark, rows, item_id=pa.int64(), question=pa.string(), answer=pa.string()
    )
    expected = [
        [
            n
            for n, item in enumerate(items)
            if rule.overlaps(*map(np.array, (*item, text)))
        ]
        for text in texts
    ]
    actual = _collect_leaks(spark, map(to_text, texts), items_df, rule=rule)
    assert [[leak.item_id for leak in leaks] for leaks in actual] == expected
    assert any(expected) and not all(expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_scores_use_global_bm25_statistics_for_any_block_size(spark, block_bytes):
    items = [
        generate_text(("item", n), length).split()
        for n, length in enumerate([30, 45, 60, 90] * 2)
    ]
    doc_freq = Counter(word for item in items for word in set(item))
    mean_length = sum(map(len, items)) / len(items)

    def bm25_score(item, query):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        idf = {
            word: math.log((len(items) + 1) / (doc_freq[word] + 0.5)) for word in query
        }
        return sum(
            idf[word] * item.count(word) / (item.count(word) + length_norm)
            for word in idf
        )

    questions = [item[: 2 * len(item) // 3] for item in items]
    items_df = _make_items_df(spark, enumerate(map(" ".join, items)))
    actual = _collect_leaks(
        spark, map(" ".join, questions), items_df, block_bytes=block_bytes
    )
    expected = [
        bm25_score(item, question) / bm25_score(item, item)
        for item, question in zip(items, questions)
    ]
    assert [leak.score for (leak,) in actual] == pytest.approx(expected)


def test_handles_edge_case_documents_and_items(spark):
    leaked_text = generate_text("twice", 30)
    items_df = _make_items_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "w1"),
            (None, leaked_text),
            (4, leaked_text),
            (4, leaked_text),
        ],
    )
    assert [
        leak.item_id for leak in _collect_leaks(spark, [leaked_text], items_df)[0]
    ] == [None, 4]
    documents_df = make_corpus(spark, make_edge_case_rows())
    clean_df = drop_contaminated(documents_df, items_df)
    assert clean_df.columns == documents_df.columns
    expected = [
        row
        for row in make_edge_case_rows()
        if leaked_text not in " ".join((row[1] or "").split())
    ]
    assert_rows_equal(clean_df.select("doc_id", "text"), expected)


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, "some text"), (2, None)]), _make_items_df(spark, [])
        ).count()
        == 2
    )
    assert drop_contaminated(
        make_corpus(spark, []), _make_items_df(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
