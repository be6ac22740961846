"""Naive single-machine reference implementations of the library's computations, for small test inputs."""

from __future__ import annotations

import bz2
import datetime
import gzip
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import takewhile
from pathlib import Path

from gamerank.schema import GAME_TAGS, STANDARD_CATEGORIES

Edge = tuple[str, str]


def file_lines(upload: Mapping) -> list[str]:
    decompress = {".gz": gzip.decompress, ".bz2": bz2.decompress}.get(
        Path(upload["file_name"]).suffix, bytes
    )
    lines = re.split(r"\r?\n", decompress(upload["content"]).decode("utf-8-sig"))
    return lines if lines[-1] else lines[:-1]


def headers(lines: list[str]) -> list[dict[str, str]]:
    """Parse the PGN header tags of each game."""
    starts = [i for i, line in enumerate(lines) if line.startswith("[Event ")]
    games = []
    for start, end in zip(starts, [*starts[1:], len(lines)]):
        tags = {}
        for line in takewhile(bool, lines[start:end]):
            if match := re.fullmatch(r'\[([A-Za-z0-9_]+) "(.*)"\]', line, re.DOTALL):
                tags.setdefault(*match.groups())
        games.append(tags)
    return games


def tags_to_game(tags: Mapping[str, str]) -> dict:
    return {column: tags.get(tag) for tag, column in GAME_TAGS.items()}


def category(row: Mapping) -> str | None:
    return None if row["event"] is None else row["event"][6:].split(" ")[0]


def parse_rating(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[0-9]{1,4}", text) else None


def play_date(row: Mapping) -> datetime.date | None:
    match = re.fullmatch(r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})", row["utc_date"] or "")
    try:
        return match and datetime.date(*map(int, match.groups()))
    except ValueError:
        return None


def month(row: Mapping) -> str:
    return play_date(row).isoformat()[:7]


def has_opening_code(row: Mapping) -> bool:
    return bool(re.fullmatch(r"[A-E][0-9]{2}", row["eco"] or ""))


def get_winner(row: Mapping) -> str:
    return {"1-0": "W", "0-1": "B"}.get(row["result"], "D")


def seats(games: Iterable[Mapping]) -> Iterator[tuple[str, str, Mapping]]:
    """Yield (name, side, game) for each non-null player in each game."""
    return (
        (row[side], side, row)
        for row in games
        for side in ("white", "black")
        if row[side] is not None
    )


def players(games: Iterable[Mapping]) -> set[str]:
    return {name for name, _, _ in seats(games)}


def build_win_edges(games: Iterable[Mapping], prefix: str | None = None) -> list[Edge]:
    """Return a (winner, loser) edge per decisive game in the standard categories, or those starting with `prefix`."""

    def matches_selector(name: str | None) -> bool:
        return (
            name in STANDARD_CATEGORIES
            if prefix is None
            else name is not None and name.startswith(prefix)
        )

    return [
        (
            (row["white"], row["black"])
            if get_winner(row) == "W"
            else (row["black"], row["white"])
        )
        for row in games
        if None not in (row["white"], row["black"])
        and get_winner(row) != "D"
        and matches_selector(category(row))
    ]


def pagerank(
    vertices: set[str], edges: list[Edge], iterations: int
) -> dict[str, float]:
    out_degree = Counter(src for src, _ in edges)
    edge_counts = Counter(edges)
    scores = dict.fromkeys(vertices, 1.0)
    for _ in range(iterations):
        contributions = defaultdict(float)
        for (src, dst), count in edge_counts.items():
            contributions[dst] += count * scores[src] / out_degree[src]
        scores = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in vertices}
    mean = sum(scores.values()) / len(vertices)
    return {vertex: score / mean for vertex, score in scores.items()}


def compute_ranking(
    games: list[Mapping], iterations: int = 5, prefix: str | None = None
) -> list[tuple]:
    """Return (name, inner score, outer score) for each player."""
    names = players(games)
    edges = build_win_edges(games, prefix)
    inner_scores = pagerank(names, edges, iterations)
    outer_scores = pagerank(names, [(dst, src) for src, dst in edges], iterations)
    return [(name, inner_scores[name], outer_scores[name]) for name in names]


def build_adjacency(
    vertices: set[str], edges: Iterable[Edge], directed: bool
) -> dict[str, set[str]]:
    adjacency = {vertex: set() for vertex in vertices}
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            if not directed:
                adjacency[dst].add(src)
    return adjacency


def find_reachable(
    graph: Mapping[str, set[str]], start: str, max_hops: int
) -> set[str]:
    visited = {start}
    for _ in range(max_hops):
        visited = visited.union(*(graph[vertex] for vertex in visited))
    return visited


def core_numbers(graph: Mapping[str, set[str]]) -> dict[str, int]:
    """Compute k-core numbers by repeatedly removing the vertex with the lowest degree."""
    remaining, core_numbers, k = set(graph), {}, 0
    while remaining:
        degree, vertex = min(
            (len(graph[vertex] & remaining), vertex) for vertex in remaining
        )
        core_numbers[vertex] = k = max(k, degree)
        remaining.remove(vertex)
    return core_numbers
