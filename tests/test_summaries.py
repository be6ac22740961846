"""Tests that check approximate aggregations and samples against exact counts."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from gamerank.analytics.repertoires import similar_repertoires
from gamerank.analytics.summaries import stratified_sample
from gamerank.queries import reports
from gamerank.schema import STANDARD_CATEGORIES
from gamerank.sources.tables import raw_games
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_game,
    make_games_df,
    read_table,
    collect_rows,
)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def games(data_dir) -> list[dict]:
    return read_table(data_dir, "raw_games")


def _similar_pairs(games: list[dict]) -> set[tuple]:
    openings = defaultdict(set)
    for row in games:
        if None not in (row["white"], row["opening"]):
            openings[row["white"]].add(row["opening"])
    eligible_players = sorted(name for name in openings if len(openings[name]) >= 8)
    pairs = (
        (
            a,
            b,
            len(openings[a] & openings[b]),
            len(openings[a] & openings[b]) / len(openings[a] | openings[b]),
        )
        for a, b in itertools.combinations(eligible_players, 2)
    )
    return {pair for pair in pairs if pair[3] >= 0.5}


def test_approx_player_and_pairing_counts_are_within_tolerance(spark, data_dir, games):
    pairs_by_group = defaultdict(list)
    for row in filter(brute_force.play_date, games):
        if (
            None not in (row["white"], row["black"])
            and brute_force.category(row) in STANDARD_CATEGORIES
        ):
            for group_key in itertools.product(
                (brute_force.month(row), "ALL"), (brute_force.category(row), "ALL")
            ):
                pairs_by_group[group_key].append(
                    frozenset((row["white"], row["black"]))
                )
    estimates = reports.approx_active_players(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*group_key, len(pairs)) for group_key, pairs in pairs_by_group.items()],
    )
    for row in estimates:
        pairs = set(pairs_by_group[row.month, row.category])
        assert [row.players, row.pairings] == pytest.approx(
            [len(set().union(*pairs)), len(pairs)], rel=0.05, abs=2
        )


def test_approx_busiest_players_finds_all_heavy_hitters(spark, data_dir, games):
    appearances = [
        (brute_force.month(row), name)
        for name, _, row in brute_force.seats(filter(brute_force.play_date, games))
    ]
    exact_counts = Counter(appearances)
    monthly_totals = Counter(month for month, _ in appearances)
    estimates = {
        (row.month, row.name): row
        for row in reports.approx_busiest_players(spark, data_dir).collect()
    }
    assert {
        key
        for key in exact_counts
        if exact_counts[key] >= 0.01 * monthly_totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.month_seats == monthly_totals[row.month]
        assert (
            exact_counts[key] >= 0.005 * row.month_seats
            and abs(row.seats - exact_counts[key]) <= 0.001 * row.month_seats
        )


def test_stratified_sample_is_balanced_and_deterministic(spark, data_dir, games):
    strata = defaultdict(set)
    for row in games:
        ratings = [
            brute_force.parse_rating(row["white_elo"]),
            brute_force.parse_rating(row["black_elo"]),
        ]
        if None not in ratings and brute_force.category(row) in STANDARD_CATEGORIES:
            strata[brute_force.category(row), sum(ratings) // 800 * 400].add(
                row["game_id"]
            )
    sample = reports.stratified_game_sample(spark, data_dir).collect()
    assert len(sample) == sum(min(50, len(ids)) for ids in strata.values())
    for stratum, ids in strata.items():
        sampled_ids = {row.game_id for row in sample if row[1:] == (*stratum, len(ids))}
        assert sampled_ids <= ids and len(sampled_ids) == min(50, len(ids))
        for rank, game_id in enumerate(sorted(sampled_ids), 1):
            assert (
                abs(
                    rank / len(sampled_ids)
                    - sum(other_id <= game_id for other_id in ids) / len(ids)
                )
                < 0.35
            )
    assert_rows_equal(
        stratified_sample(raw_games(spark, data_dir).repartition(5)), sample
    )


def test_similar_repertoires_have_high_recall_and_exact_scores(spark, data_dir, games):
    actual = collect_rows(reports.approx_similar_repertoires(spark, data_dir))
    expected = _similar_pairs(games)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_many_identical_repertoires_produce_all_pairs(spark, as_if_large):
    rows = [
        make_game(f"clone{i}", "bob", opening=f"line {opening_id}")
        for i in range(300)
        for opening_id in range(8)
    ]
    rows += [
        make_game(name, "bob", opening=f"line {opening_id}")
        for name in ("", None)
        for opening_id in range(9)
    ]
    assert_rows_equal(
        similar_repertoires(make_games_df(spark, rows)), _similar_pairs(rows)
    )


def test_chunking_repertoires_does_not_change_pairs(spark, medium_dir):
    games_df = raw_games(spark, medium_dir)
    assert_rows_equal(
        similar_repertoires(games_df, piece_size=5),
        collect_rows(similar_repertoires(games_df)),
    )
