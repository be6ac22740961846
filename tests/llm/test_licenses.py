"""Tests for license scanning, including a comparison with brute-force phrase search."""

from __future__ import annotations

import random

import pytest

from gamerank.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from gamerank.llm.licenses import scan_licenses
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, terms_of
from tests.support import assert_rows_equal

_LICENSE_TEXTS = {
    template.name: template.text.replace("{{", "").replace("}}", "")
    for template in COMMON_LICENSES
}


def _collect_matches(spark, texts):
    return [
        row.matches
        for row in sorted(scan_licenses(make_corpus(spark, enumerate(texts))).collect())
    ]


def test_finds_every_phrase_occurrence(spark):
    phrases = ("under the mit license", "cc by nc", "cc cc cc", "nc")
    fragments = [
        "Under the",
        "MIT License.",
        "CC",
        "by-NC",
        "cc",
        "the mit",
        "licensé",
        "\n",
        "_",
        "BY",
        "ＣＣ",
    ]
    rng = random.Random(0)
    documents = [
        (n, " ".join(rng.choices(fragments, k=n % 60))) for n in range(300)
    ] + make_edge_case_rows()

    def find_occurrences(words):
        candidates = (
            (start, phrase) for start in range(len(words)) for phrase in phrases
        )
        return sorted(
            (start, phrase)
            for start, phrase in candidates
            if words[start : start + len(phrase.split())] == phrase.split()
        )

    rows = scan_licenses(
        make_corpus(spark, documents),
        [LicenseTemplate.phrase("any", phrase) for phrase in phrases],
    ).collect()
    actual = [
        (row.doc_id, row.n_words, sorted((m.start, m.template) for m in row.matches))
        for row in rows
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, len(terms_of(text)), find_occurrences(terms_of(text)))
            for doc_id, text in documents
        ],
    )
    assert {template for _, _, matches in actual for _, template in matches} == set(
        phrases
    )


def test_finds_each_template_once_in_long_document(spark):
    texts = [
        f"{generate_text(name, 2000)}\n# {license_text.upper()}\n{generate_text(0, 9)}"
        for name, license_text in _LICENSE_TEXTS.items()
    ]
    for (name, license_text), matches in zip(
        _LICENSE_TEXTS.items(), _collect_matches(spark, texts)
    ):
        spans = [
            (match.start, match.end, match.score)
            for match in matches
            if match.template == name
        ]
        assert spans == [(2000, 2000 + len(terms_of(license_text)), 1.0)]


def test_fuzzy_match_requires_key_phrases_and_most_words(spark):
    grant = _LICENSE_TEXTS["mit grant"]
    reworded = grant.replace("any person", "any natural or legal person").replace(
        "merge, publish,", "share,"
    )
    texts = [
        reworded,
        grant.replace("free of charge", "for a fee"),
        grant[:250],
        grant + grant,
    ]
    fuzzy, no_key_phrase, truncated, repeated = _collect_matches(spark, texts)
    assert [match.label for match in fuzzy] == ["mit"] and 0.9 < fuzzy[0].score < 1
    assert no_key_phrase == truncated == []
    assert [match.start for match in repeated] == [0, len(terms_of(grant))]


def test_key_phrases_distinguish_license_versions(spark):
    actual = _collect_matches(
        spark, [_LICENSE_TEXTS["gpl-2 grant"], _LICENSE_TEXTS["gpl-3 grant"]]
    )
    assert [[match.label for match in matches] for matches in actual] == [
        ["gpl-2"],
        ["gpl-3"],
    ]


def test_handles_empty_inputs_and_rejects_malformed_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
    assert (
        scan_licenses(make_corpus(spark, [(1, "cc by nc")]), []).first().matches == []
    )
    with pytest.raises(ValueError, match="unclosed"):
        scan_licenses(make_corpus(spark, []), [LicenseTemplate("open", "any", "a {{b")])
