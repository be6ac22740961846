"""License detection using a positional inverted index of each template's rarest words.

For each position at which a template contains it, a rare word in a file votes for the offset where that template
would start. Only candidate offsets with enough votes are aligned against the template and checked for its key
phrases. Files are read once, with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gamerank.llm import runs
from gamerank.llm.block_max import Postings
from gamerank.llm.frames import select_id_and_text
from gamerank.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from gamerank.llm.words import TokenizedTexts, map_texts, lookup_vocab_indices

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "template": pa.string(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))]
)


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as token IDs.

    A match may omit up to `slack` tokens, and inserted words may shift it by up to `slack` positions.
    """

    template: LicenseTemplate
    words: list[int]
    key_phrases: list[range]
    slack: int

    @classmethod
    def parse(
        cls, template: LicenseTemplate, vocabulary: pa.Array, min_score: float
    ) -> _EncodedTemplate:
        segments = TokenizedTexts.terms(pa.array(re.split(r"\{\{|\}\}", template.text)))
        token_ids = lookup_vocab_indices(segments.values, vocabulary).tolist()
        offsets = runs.run_offsets(segments.sizes).tolist()
        key_phrases = [
            range(start, stop)
            for start, stop in zip(offsets[1::2], offsets[2::2])
            if stop > start
        ]
        if not token_ids or len(segments.sizes) % 2 == 0:
            raise ValueError(
                f"template {template.name!r} has no words or an unclosed key phrase"
            )
        min_matched = max(
            math.ceil(min_score * len(token_ids)), sum(map(len, key_phrases))
        )
        return cls(template, token_ids, key_phrases, len(token_ids) - min_matched)

    @property
    def votes_needed(self) -> int:
        return math.ceil((len(self.words) - self.slack) / 2)

    def rare_places(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the positions of enough highest-IDF words that any match contains at least `votes_needed` of them."""
        return np.argsort(doc_freqs[self.words], kind="stable")[
            : self.slack + self.votes_needed
        ]

    def verify(self, token_ids: list[int]) -> tuple[int, int, float] | None:
        """Return the start, end and score of a match within a window of tokens, or None if there is no match."""
        blocks = SequenceMatcher(
            None, self.words, token_ids, autojunk=False
        ).get_matching_blocks()[:-1]
        num_matched = sum(block.size for block in blocks)
        has_key_phrases = all(
            any(
                block.a <= phrase.start and phrase.stop <= block.a + block.size
                for block in blocks
            )
            for phrase in self.key_phrases
        )
        if not has_key_phrases or num_matched < len(self.words) - self.slack:
            return None
        return (
            blocks[0].b,
            blocks[-1].b + blocks[-1].size,
            num_matched / len(self.words),
        )


class _RareWordIndex:
    """Inverted index from each template's rarest words to their (template, position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_score: float):
        inverted_index = Postings.invert(
            TokenizedTexts.terms(
                pa.array([template.text for template in templates], pa.string())
            )
        )
        self._vocabulary = inverted_index.terms
        self._patterns = [
            _EncodedTemplate.parse(template, inverted_index.terms, min_score)
            for template in templates
        ]
        postings = sorted(
            (pattern.words[position], pattern_id, position)
            for pattern_id, pattern in enumerate(self._patterns)
            for position in pattern.rare_places(inverted_index.sizes)
        )
        token_ids, self._numbers, self._places = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        # The extra, empty posting list at the end is for token ID -1, which marks out-of-vocabulary words.
        self._sizes = np.bincount(token_ids, minlength=len(inverted_index.terms) + 1)

    def _candidates(
        self, token_ids: np.ndarray, text_lengths: np.ndarray
    ) -> Iterator[tuple[_EncodedTemplate, int, int]]:
        """Yield (pattern, text index, start position) wherever enough rare words line up with the pattern."""
        hit_positions = np.flatnonzero(self._sizes[token_ids])
        votes_per_hit = self._sizes[token_ids[hit_positions]]
        offsets = runs.run_offsets(text_lengths)
        posting_indices = runs.concat_ranges(
            runs.run_offsets(self._sizes)[token_ids[hit_positions]], votes_per_hit
        )
        text_indices = np.repeat(
            np.searchsorted(offsets, hit_positions, "right") - 1, votes_per_hit
        )
        starts = (
            np.repeat(hit_positions, votes_per_hit)
            - offsets[text_indices]
            - self._places[posting_indices]
        )
        pattern_ids = self._numbers[posting_indices]
        for pattern_id, pattern in enumerate(self._patterns):
            votes = np.sort(((text_indices << 32) + starts)[pattern_ids == pattern_id])
            unique_votes, _ = runs.run_length_encode(votes)
            vote_counts = np.searchsorted(
                votes, unique_votes + pattern.slack, "right"
            ) - np.searchsorted(votes, unique_votes)
            for vote in unique_votes[vote_counts >= pattern.votes_needed].tolist():
                text_idx = round(vote / 2**32)
                yield pattern, text_idx, vote - (text_idx << 32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.terms(texts)
        token_ids = lookup_vocab_indices(tokens.values, self._vocabulary)
        offsets = runs.run_offsets(tokens.sizes)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        last_match_end: dict[tuple[str, int], int] = {}
        for pattern, text_idx, start in self._candidates(token_ids, tokens.sizes):
            name = pattern.template.name
            # Nearby candidates can resolve to the same fuzzy match, so skip words that have already been matched.
            window_start = max(
                start - pattern.slack,
                last_match_end.get((name, text_idx), 0) if pattern.slack else 0,
            )
            window = token_ids[offsets[text_idx] : offsets[text_idx + 1]][
                window_start : start + len(pattern.words) + 2 * pattern.slack
            ]
            if match := pattern.verify(window.tolist()):
                last_match_end[name, text_idx] = window_start + match[1]
                matches[text_idx].append(
                    (
                        window_start + match[0],
                        window_start + match[1],
                        pattern.template.label,
                        name,
                        match[2],
                    )
                )
        return pa.array(
            list(zip(tokens.sizes.tolist(), map(sorted, matches))), _SCAN_RESULT_TYPE
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and all license template `matches` in its full `text`, sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must contain all of
    a template's key phrases verbatim and at least a `min_score` fraction of its words in order. Each match has the word
    positions `start` and `end` (exclusive), the `label`, the `template` name, and the matched fraction as `score`.
    Null and empty texts have zero words. Rows are scanned independently regardless of ID; other columns are ignored.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    index = _RareWordIndex(templates, min_score)
    scan_result = map_texts(col("text"), lambda: index, _SCAN_RESULT_TYPE).alias("scan")
    return (
        select_id_and_text(documents)
        .select("doc_id", scan_result)
        .select("doc_id", "scan.*")
    )
