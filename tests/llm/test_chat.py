"""Tests that formatted conversations round-trip losslessly. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamerank.llm.chat import audit_formatted, format_conversations
from gamerank.llm.chat_templates import CHATML, INSTRUCT, TurnFormat
from tests.llm.support import make_df
from tests.support import assert_rows_equal

_TEXT_FRAGMENTS = [
    *INSTRUCT.controls,
    *CHATML.controls,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    "é",
    "user",
    "assistant",
]
_ADVERSARIAL_TEXT = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=6).map("".join)


def _make_turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
@settings(deadline=None)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | _ADVERSARIAL_TEXT,
            _ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(template, turns):
    formatted = template.opening + "".join(
        segment.text for turn in turns for segment in template.segments(*turn)
    )
    assert list(template.parse(formatted)) == turns
    assert not any(
        token in template.escaped(text)
        for _, text in turns
        for token in template.controls
    )


def test_segment_loss_flags_match_template(spark):
    turns = _make_turns_df(
        spark, [(1, 1, "assistant", "Bye </s>"), (1, 0, "user", "Hi")]
    )
    instruct, chatml = (
        format_conversations(turns, template).first() for template in (INSTRUCT, CHATML)
    )
    assert (
        "".join(segment.text for segment in instruct.segments)
        == "<s>[INST]Hi[/INST]\n[REPLY]Bye <\\/s></s>\n"
    )
    assert [segment.text for segment in instruct.segments if segment.loss] == [
        "Bye <\\/s>"
    ]
    assert [segment.text for segment in chatml.segments if segment.loss] == [
        "Bye </s>",
        "<|im_end|>\n",
    ]
    assert instruct.is_whole and instruct.problems == []


@pytest.mark.parametrize("stretch_turns", [4096, 1])
def test_reports_each_invalid_role_transition(spark, stretch_turns):
    sequences = [
        "system user assistant",
        "assistant",
        "user user assistant",
        "user",
        "user tool assistant",
    ]
    rows = [
        (i, turn, role, "text")
        for i, roles in enumerate(sequences)
        for turn, role in enumerate(roles.split())
    ]
    parts = sorted(
        format_conversations(
            _make_turns_df(spark, rows), stretch_turns=stretch_turns
        ).collect()
    )
    assert [(part.conv_id, problem) for part in parts for problem in part.problems] == [
        (1, "'assistant' may not follow the start"),
        (2, "'user' may not follow 'user'"),
        (3, "the end may not follow 'user'"),
        (4, "'tool' may not follow 'user'"),
        (4, "'assistant' may not follow 'tool'"),
    ]


@pytest.mark.parametrize("stretch_turns", [4096, 50])
def test_long_and_edge_case_conversations_round_trip(spark, stretch_turns):
    conversations = {
        1: [
            (3 * turn - 200, ("user", "assistant")[turn % 2], f"say \\ [INST] {turn}")
            for turn in range(600)
        ],
        2: [
            (0, "user", "x" * 300_000),
            (1, "assistant", "\U0001f600" * 300_000),
            (2, "user", ""),
        ],
        3: [
            (0, None, "who?"),
            (1, "assistant", None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", "b"),
        ],
        4: [(7, "user", "first"), (None, "assistant", "last")],
        None: [(0, "user", "no id"), (1, "assistant", "</s>")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted = format_conversations(
        _make_turns_df(spark, rows), stretch_turns=stretch_turns
    )

    def build_expected_row(conv_id, turns):
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        return (
            conv_id,
            len(turns),
            _sha256(transcript),
            len(loss_text),
            _sha256(loss_text),
        )

    audit = audit_formatted(formatted.repartition(5)).drop(
        "formatted_chars", "n_problems"
    )
    assert_rows_equal(
        audit,
        [build_expected_row(*conversation) for conversation in conversations.items()],
    )
    assert formatted.where("conv_id = 1").count() == (
        1 if stretch_turns == 4096 else 36
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_formatted(format_conversations(_make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"other_text": TurnFormat("Text:", "[/TEXT]")},
        {"other_name": TurnFormat("[INST] name", "[/ROLE]")},
        {"escape": "/"},
        {"controls": (*INSTRUCT.controls, ">>")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
