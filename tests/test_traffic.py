"""Tests for the shuffle volume of iterative graph jobs when shuffle partitions far outnumber cores."""

from __future__ import annotations

import random

import pytest
from pyspark import SparkContext

from gamerank.graph import cohesion, communities, reach
from gamerank.graph.model import build_player_graph
from gamerank.models.bradley_terry import fit_strengths
from gamerank.ranking.convergence import rank_until_settled
from gamerank.session import settings
from tests.support import make_game, make_games_df, measure_shuffle_bytes

_NUM_GAMES = 20_000


@pytest.fixture
def games(spark, as_if_large, monkeypatch):
    """Generate games among 1,000 players, with 90% played within communities of 50."""
    rng = random.Random(0)
    names = [f"p{i}" for i in range(1000)]
    player_pools = [
        names[rng.randrange(20) :: 20] if i % 10 else names for i in range(_NUM_GAMES)
    ]
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield make_games_df(
            spark, [make_game(*rng.sample(pool, 2)) for pool in player_pools]
        )


def test_fit_strengths_does_not_shuffle_pairs_every_iteration(spark, games):
    assert (
        measure_shuffle_bytes(spark, lambda: fit_strengths(build_player_graph(games)))
        / _NUM_GAMES
        < 160
    )


def test_ranking_convergence_does_not_shuffle_row_per_player_per_partition(
    spark, games, tmp_path
):
    assert (
        measure_shuffle_bytes(spark, lambda: rank_until_settled(games, str(tmp_path)))
        / _NUM_GAMES
        < 300
    )


def test_community_detection_does_not_shuffle_edges_every_iteration(spark, games):
    assert (
        measure_shuffle_bytes(spark, lambda: communities.find_communities(games))
        / _NUM_GAMES
        < 260
    )


def test_core_decomposition_does_not_shuffle_edges_every_iteration(spark, games):
    assert (
        measure_shuffle_bytes(
            spark, lambda: cohesion.core_numbers(build_player_graph(games))
        )
        / _NUM_GAMES
        < 160
    )


def test_approximate_reach_does_not_shuffle_sketch_per_player_per_partition(
    spark, games
):
    assert (
        measure_shuffle_bytes(
            spark, lambda: reach.approximate_reach(build_player_graph(games))
        )
        / _NUM_GAMES
        < 300
    )
