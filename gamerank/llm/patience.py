"""Patience diff: sequence alignment anchored on lines that occur exactly once on each side."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

Match = tuple[int, int]
# Maps (line, 1-based occurrence number) to the index of that occurrence.
Occurrences = dict[tuple[Hashable, int], int]


def _index_occurrences(lines: Sequence[Hashable], span: range) -> Occurrences:
    counts, occurrences = Counter(), {}
    for index in span:
        counts[lines[index]] += 1
        occurrences[lines[index], counts[lines[index]]] = index
    return occurrences


def _candidate_anchors(left: Occurrences, right: Occurrences) -> list[Match]:
    """Match lines that occur once on each side or, if there are none, the nth occurrences of repeated lines."""
    common = [occurrence for occurrence in left if occurrence in right]
    unique = [
        (line, number)
        for line, number in common
        if (line, 2) not in left and (line, 2) not in right
    ]
    return [(left[occurrence], right[occurrence]) for occurrence in unique or common]


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting.

    `matches` must be sorted by left index.
    """
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile + 1 : pile + 2] = [(match, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching lines, increasing on both sides.

    Each span's common prefix and suffix are matched first. Its unique lines are then matched as anchors, and the gaps
    between anchors are aligned in the same way.
    """
    matches: list[Match] = []
    pending_spans = [(range(len(left)), range(len(right)))]
    while pending_spans:
        left_span, right_span = pending_spans.pop()
        for edge, remainder in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_span
                and right_span
                and left[left_span[edge]] == right[right_span[edge]]
            ):
                matches.append((left_span[edge], right_span[edge]))
                left_span = left_span[remainder]
                right_span = right_span[remainder]
        if not left_span or not right_span:
            continue
        if anchors := _longest_increasing_subsequence(
            _candidate_anchors(
                _index_occurrences(left, left_span),
                _index_occurrences(right, right_span),
            )
        ):
            matches += anchors
            boundaries = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            pending_spans += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the index range in `right` of each run of aligned lines that is contiguous on both sides."""
    matches, block_start = align(left, right), 0
    for index, (left_idx, right_idx) in enumerate(matches):
        if matches[index + 1 : index + 2] != [(left_idx + 1, right_idx + 1)]:
            yield range(matches[block_start][1], right_idx + 1)
            block_start = index + 1
