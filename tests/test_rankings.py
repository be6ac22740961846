"""Tests for PageRank, convergence, and rank manipulation detection."""

from __future__ import annotations

import itertools
import random
from unittest import mock

import pytest

from gamerank.graph import pagerank
from gamerank.graph.model import build_player_graph
from gamerank.ranking import convergence
from gamerank.ranking.manipulation import manipulation_scores
from gamerank.sources.tables import raw_games
from tests import brute_force
from tests.support import (
    TEN_GAMES,
    assert_rows_equal,
    make_game,
    make_games_df,
    read_table,
)

_PLAYERS = ("ann", "bob", "cat", "dan", "eve", "fay")
# Reference inner and outer scores for TEN_GAMES, computed with Spark GraphX's staticPageRank.
_EXPECTED_SCORES = {
    ("ALL_GAMES", 1): (
        (1.000000, 1.246377, 2.231884, 1.000000, 0.260870, 0.260870),
        (1.988372, 0.802326, 2.581395, 0.209302, 0.209302, 0.209302),
    ),
    ("ALL_GAMES", 5): (
        (1.220092, 1.067275, 1.722842, 1.220092, 0.384849, 0.384849),
        (2.097897, 1.169556, 2.104640, 0.209302, 0.209302, 0.209302),
    ),
    ("B", 5): (
        (0.755588, 1.183755, 0.969672, 1.579809, 0.755588, 0.755588),
        (2.214613, 0.647075, 1.197088, 0.647075, 0.647075, 0.647075),
    ),
    ("NoSuchEvent", 5): ((1.0,) * 6, (1.0,) * 6),
}


def test_pagerank_runs_until_iteration_limit_or_fixed_point(spark):
    rows = [make_game(f"p{i}", f"p{i + offset}") for i in range(8) for offset in (1, 2)]
    iteration_counts = {"short": 3, "long": 500, "endless": 999_999_999}
    walks = {
        name: pagerank.Walk(iterations) for name, iterations in iteration_counts.items()
    }
    scores_df = pagerank.pagerank(build_player_graph(make_games_df(spark, rows)), walks)
    for name, iterations in iteration_counts.items():
        assert_rows_equal(
            scores_df.select("name", name),
            [
                row[:2]
                for row in brute_force.compute_ranking(rows, min(iterations, 500))
            ],
        )


def test_converged_scores_are_within_tolerance(
    spark, awkward_dir, tmp_path, as_if_large
):
    converged_df = convergence.rank_until_settled(
        raw_games(spark, awkward_dir), str(tmp_path)
    )
    assert_rows_equal(
        converged_df,
        brute_force.compute_ranking(read_table(awkward_dir, "raw_games"), 300),
        tolerance=1e-3,
    )


def test_interrupted_run_resumes_from_checkpoint(
    spark, small_dir, tmp_path, monkeypatch
):
    games_df = raw_games(spark, small_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            convergence, "_is_within", mock.Mock(side_effect=[False, InterruptedError])
        )
        convergence.rank_until_settled(games_df, str(tmp_path))
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    monkeypatch.setattr(
        convergence,
        "_is_within",
        convergence_spy := mock.Mock(wraps=convergence._is_within),
    )
    converged_df = convergence.rank_until_settled(games_df, str(tmp_path))
    resumed_checks = convergence_spy.call_count
    convergence.rank_until_settled(games_df, str(tmp_path / "afresh"))
    assert (
        resumed_checks < convergence_spy.call_count - resumed_checks
        and len(list((tmp_path / "afresh").iterdir())) == 1
    )
    assert checkpoint_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )
    assert_rows_equal(
        converged_df,
        brute_force.compute_ranking(read_table(small_dir, "raw_games"), 300),
        tolerance=1e-3,
    )


def test_checkpoint_from_different_input_does_not_affect_scores(spark, tmp_path):
    convergence.rank_until_settled(
        make_games_df(spark, [make_game("bob", "ann"), make_game("gone", "ann")]),
        str(tmp_path),
    )
    converged_df = convergence.rank_until_settled(
        make_games_df(spark, TEN_GAMES), str(tmp_path)
    )
    assert_rows_equal(
        converged_df, brute_force.compute_ranking(TEN_GAMES, 300), tolerance=1e-3
    )


def test_manipulation_scores_separate_cheaters_from_honest_players(spark, either_size):
    # The accounts and their cheating patterns are synthetic test data.
    rng = random.Random(3)
    honest_players = [f"p{i}" for i in range(40)] + ["", "?"]
    rows = [
        make_game(
            *rng.sample(honest_players, 2),
            rng.choice(["1-0", "0-1"]),
            utc_date=f"2024.01.{rng.randrange(10, 29)}",
        )
        for _ in range(1500)
    ]
    rows += [make_game("booster", "p1")] * 30
    rows += [
        make_game("farmer", f"feeder{i}", utc_date=None)
        for i in range(12)
        for _ in range(3)
    ]
    rows += [
        make_game(f"ring{i}", f"ring{(i + 1) % 3}") for i in range(3) for _ in range(8)
    ]
    rows += [make_game("lucky", "guest"), make_game("p2", "p2"), make_game("p3", None)]

    scores = {
        row.name: row
        for row in manipulation_scores(make_games_df(spark, rows)).collect()
    }
    assert set(scores) == brute_force.players(rows)
    assert {name for name, row in scores.items() if row.manipulation_score > 0.5} == {
        *("booster", "farmer", "ring0", "ring1", "ring2")
    }
    assert (
        scores["booster"].thrown_share
        == scores["farmer"].feeder_share
        == scores["ring0"].ring_share
        == 1
    )
    assert max(scores[name].manipulation_score for name in honest_players) < 0.1


def test_detects_win_trading_rings_but_not_isolated_pairs(spark):
    # The accounts and their cheating patterns are synthetic test data.
    ring_pairs = [
        (f"{size}-{n}", f"{size}-{(n + 1) % size}")
        for size in (6, 12)
        for n in range(size)
    ]
    colluding_pairs = [
        *ring_pairs,
        *itertools.permutations([f"trader{n}" for n in range(7)], 2),
    ]
    pairs = [*colluding_pairs, ("ann", "bob"), ("bob", "ann")]
    rows = [
        make_game(*pair, utc_date=f"2024.0{month}.10")
        for pair in pairs
        for month in range(1, 7)
    ]
    rows += [make_game("bot", f"guest{n}", "0-1") for n in range(200)] + [
        make_game("bot", "6-0"),
        make_game("6-0", "bot"),
    ] * 3

    flagged_df = (
        manipulation_scores(make_games_df(spark, rows))
        .where("manipulation_score > 0.5")
        .select("name")
    )
    assert_rows_equal(
        flagged_df, zip({name for pair in colluding_pairs for name in pair})
    )
