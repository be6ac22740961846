"""Tests for patience diff alignment and cross-document line deduplication."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gamerank.llm.line_dedup import remove_shared_lines
from gamerank.llm.patience import align, common_blocks
from tests.llm.support import (
    CLASHING_COLUMNS,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


def _make_text(letters) -> str:
    """Build a text with one long line seeded by each letter and a blank line for each space."""
    return "\n".join(
        "" if letter == " " else generate_text(letter, 16) for letter in letters
    )


def _collect_deduplicated_texts(spark, texts):
    rows = (
        remove_shared_lines(make_corpus(spark, enumerate(texts)))
        .select("document.doc_id", "text")
        .collect()
    )
    return [text for _, text in sorted(rows)]


@settings(deadline=None)
@given(st.text("abcdefgh", max_size=12), st.text("abcdefgh", max_size=12))
def test_alignment_pairs_equal_lines_in_order(left, right):
    matches = align(left, right)
    assert all(left[left_idx] == right[right_idx] for left_idx, right_idx in matches)
    assert all(a < c and b < d for (a, b), (c, d) in zip(matches, matches[1:]))


@settings(deadline=None)
@given(st.permutations(range(9)))
def test_alignment_of_unique_lines_is_longest_common_subsequence(permutation):
    lcs_lengths = []
    for i, line in enumerate(permutation):
        lcs_lengths.append(
            1
            + max(
                (lcs_lengths[j] for j in range(i) if permutation[j] < line), default=0
            )
        )
    assert len(align(range(9), permutation)) == max(lcs_lengths)


def test_aligns_repeated_lines_adjacent_to_unique_lines():
    assert list(common_blocks("x}}A}y}B", "}}A}z}Bw")) == [range(0, 4), range(5, 7)]


def test_aligns_repeated_lines_without_unique_anchors():
    assert list(common_blocks("xaayaaz", "vaaw")) == [range(1, 3)]


def test_removes_shared_blocks_from_later_documents_only(spark, either_size):
    texts = [
        _make_text("abcde"),
        _make_text("fgh"),
        _make_text("iabjdek"),
        _make_text("l gh mbc"),
        _make_text("deabc"),
        _make_text("abcde"),
    ]
    padded = "  " + _make_text("f") + "\r\n" + _make_text("n")
    expected = [
        _make_text("abcde"),
        _make_text("fgh"),
        _make_text("ijk"),
        _make_text("l  m"),
        "",
        "",
        _make_text("n"),
    ]
    assert _collect_deduplicated_texts(spark, [*texts, padded]) == expected


def test_removes_short_lines_only_within_duplicate_blocks_or_documents(spark):
    short_lines = "\n".join(f"line {n}" for n in range(10))
    texts = [
        f"Yes.\n{_make_text('a')}\n{short_lines}",
        f"Yes.\n{_make_text('b')}",
        f"{short_lines}\n{_make_text('c')}",
        "Hi.",
        "Hi.",
    ]
    assert _collect_deduplicated_texts(spark, texts) == [
        texts[0],
        texts[1],
        _make_text("c"),
        "Hi.",
        "",
    ]


def test_deduplicates_short_multiword_lines_at_any_document_frequency(spark):
    # Synthetic boilerplate lines.
    doc_freq = {
        "All rights reserved.": 50,
        "Share it with a friend": 2,
        "Page 1 of 2": 34,
        "版权所有": 3,
    }
    boilerplate = [line for line, count in doc_freq.items() for _ in range(count)]
    texts = [
        f"Yes.\n{_make_text([n])}\n{line}\n{_make_text([-n - 1])}\n {line}"
        for n, line in enumerate(boilerplate)
    ]
    cleaned = [f"Yes.\n{_make_text([n, -n - 1])}" for n in range(len(boilerplate))]
    assert _collect_deduplicated_texts(spark, texts) == [
        (cleaned if boilerplate.index(line) < n else texts)[n]
        for n, line in enumerate(boilerplate)
    ]


def test_deduplicates_large_groups_and_keeps_short_common_line(spark, as_if_large):
    footer = "This page is covered by the terms that apply to the whole site."
    bodies = [f"Contents\n{generate_text(n, 20)}" for n in range(100)]
    actual = _collect_deduplicated_texts(
        spark, [*(f"{body}\n{footer}" for body in bodies), *["tiny\ncopy"] * 50]
    )
    assert actual == [f"{bodies[0]}\n{footer}", *bodies[1:], "tiny\ncopy", *[""] * 49]


def test_keeps_exactly_one_copy_of_rare_consistently_ordered_lines(spark):
    rng = random.Random(0)
    texts = [
        _make_text(sorted(rng.sample(range(400), rng.randrange(1, 25))))
        for _ in range(80)
    ]
    remaining_lines = [
        line
        for text in _collect_deduplicated_texts(spark, texts)
        for line in text.split("\n")
        if line
    ]
    assert remaining_lines == list(
        dict.fromkeys(line for text in texts for line in text.split("\n"))
    )


def test_removes_reordered_and_repeated_blocks(spark):
    forward_text = _make_text(range(5_000))
    reversed_text = _make_text([*range(4_999, -1, -1), "z"])
    texts = [
        _make_text("abcde"),
        _make_text("dexabc"),
        _make_text("ayaya"),
        forward_text,
        reversed_text,
    ]
    assert _collect_deduplicated_texts(spark, texts) == [
        texts[0],
        _make_text("x"),
        _make_text("yy"),
        forward_text,
        _make_text("z"),
    ]


def test_removes_duplicate_block_of_short_lines_first_seen_in_separate_documents(spark):
    menu = [f"Menu entry {n}" for n in range(4)]
    single_entry_texts = [f"{menu[n % 4]}\n{_make_text([n])}" for n in range(160)]
    full_menu_texts = ["\n".join([_make_text(letter), *menu]) for letter in "ab"]
    assert _collect_deduplicated_texts(spark, single_entry_texts + full_menu_texts) == [
        *single_entry_texts,
        full_menu_texts[0],
        _make_text("b"),
    ]


def test_remaining_nonblank_lines_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [
        "",
        "",
        *(f"{n}".ljust(rng.choice([3, 9, 14, 22, 39]), "x") for n in range(16)),
        *map(_make_text, "abc"),
    ]
    documents = [
        [*rng.choices(line_pool, k=rng.randrange(25)), _make_text([n])]
        for n in range(150)
    ]
    seen, expected = set(), []
    for lines in documents:
        spans = [
            range(a, b)
            for b in range(len(lines) + 1)
            for a in range(b)
            if sum(map(len, lines[a:b])) >= 40
        ]
        blocks = {span: tuple(lines[span.start : span.stop]) for span in spans}
        removed_indices = {
            i for span, block in blocks.items() if block in seen for i in span
        }
        expected.append(
            [line for i, line in enumerate(lines) if line and i not in removed_indices]
        )
        seen.update(blocks.values())
    actual = _collect_deduplicated_texts(
        spark, ["\n".join(lines) for lines in documents]
    )
    assert [[line for line in text.split("\n") if line] for text in actual] == expected


def test_handles_edge_case_rows(spark):
    long_text = _make_text(range(20_000))
    documents = [
        *make_edge_case_rows(),
        (9010, generate_text("twice", 70)),
        (9011, ""),
        (1, long_text),
        (2, "own\n" + long_text),
    ]
    result_df = remove_shared_lines(make_corpus(spark, documents))
    expected_changes = {9010: "", 2: "own"}
    assert_rows_equal(
        result_df.select("document.doc_id", "text"),
        [(n, expected_changes.get(n, text)) for n, text in documents],
    )
    assert result_df.schema["document"].dataType.names == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
    ]
    assert remove_shared_lines(make_corpus(spark, [])).isEmpty()
