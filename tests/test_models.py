"""Tests for fitted models against exact solutions and on holdout games."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from gamerank.models.newcomers import estimate_newcomer_ratings
from gamerank.models.outcomes import predict_outcomes
from gamerank.queries import HOLDOUT_START
from tests import brute_force
from tests.support import assert_rows_equal, make_games_df, read_table, collect_rows


def _train_test_split(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Split dated games into training and holdout sets at HOLDOUT_START."""
    dated_games = list(filter(brute_force.play_date, read_table(data_dir, "raw_games")))
    train_games = [
        row for row in dated_games if brute_force.play_date(row) < HOLDOUT_START
    ]
    return train_games, [
        row for row in dated_games if brute_force.play_date(row) >= HOLDOUT_START
    ]


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_predicts_every_holdout_game_without_label_leakage(spark, awkward_dir):
    train_games, holdout_games = _train_test_split(awkward_dir)
    holdout_games = [row for row in holdout_games if row["result"] is not None]
    predictions_df = predict_outcomes(
        make_games_df(spark, train_games + holdout_games), HOLDOUT_START
    )
    assert_rows_equal(
        predictions_df.select("game_id", "winner"),
        [(row["game_id"], brute_force.get_winner(row)) for row in holdout_games],
    )
    probabilities = collect_rows(predictions_df.drop("winner"))
    assert all(
        min(row[1:]) > 0 and sum(row[1:]) == pytest.approx(1) for row in probabilities
    )

    relabeled_df = make_games_df(
        spark,
        train_games
        + [{**row, "result": "0-1", "termination": "?"} for row in holdout_games],
    )
    assert_rows_equal(
        predict_outcomes(relabeled_df, HOLDOUT_START).drop("winner"),
        probabilities,
        tolerance=1e-6,
    )


def _mean_ratings(games: list[dict]) -> dict[str, float]:
    ratings_by_player = defaultdict(list)
    for name, side, row in brute_force.seats(games):
        if (rating := brute_force.parse_rating(row[f"{side}_elo"])) is not None:
            ratings_by_player[name].append(rating)
    return {name: fmean(ratings) for name, ratings in ratings_by_player.items()}


def test_estimates_every_rated_newcomer_without_label_leakage(
    spark, awkward_dir, as_if_large
):
    train_games, holdout_games = _train_test_split(awkward_dir)
    for name, side, row in brute_force.seats(holdout_games[::3]):
        row[side] = name if name == "bot" else f"new {name}"
    established_players = brute_force.players(train_games)
    ratings = _mean_ratings(train_games + holdout_games)
    estimates = estimate_newcomer_ratings(
        make_games_df(spark, train_games + holdout_games), HOLDOUT_START
    ).collect()
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(name, ratings[name]) for name in ratings.keys() - established_players],
    )

    for name, side, row in brute_force.seats(holdout_games):
        if (
            name not in established_players
            and brute_force.parse_rating(row[f"{side}_elo"]) is not None
        ):
            row[f"{side}_elo"] = "1"
    masked_estimates_df = estimate_newcomer_ratings(
        make_games_df(spark, train_games + holdout_games), HOLDOUT_START
    )
    assert_rows_equal(
        masked_estimates_df.drop("actual_rating"),
        [(row.name, row.estimated_rating) for row in estimates],
        tolerance=1e-6,
    )


def test_estimates_newcomer_ratings_with_empty_training_set(spark, awkward_dir):
    estimates = estimate_newcomer_ratings(
        make_games_df(spark, _train_test_split(awkward_dir)[1]), HOLDOUT_START
    ).collect()
    assert estimates and all(math.isfinite(row.estimated_rating) for row in estimates)


def _codes_by_white(games: list[dict]) -> dict[str, set[str]]:
    codes = defaultdict(set)
    for row in filter(brute_force.has_opening_code, games):
        if row["white"] is not None:
            codes[row["white"]].add(row["eco"])
    return codes


def _opponents_by_player(games: list[dict]) -> dict[str, set[str]]:
    opponents = defaultdict(set)
    for row in games:
        if None not in (row["white"], row["black"]) and row["white"] != row["black"]:
            opponents[row["white"]].add(row["black"])
            opponents[row["black"]].add(row["white"])
    return opponents
