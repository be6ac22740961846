"""Tests for tag parsing, player IDs and the game views used as job inputs."""

from __future__ import annotations

import datetime

import pytest

from gamerank.graph.model import build_published_graph
from gamerank.operators.games import matches, to_published_games, to_typed_games
from gamerank.session import settings
from tests.support import TEN_GAMES, assert_rows_equal, make_game, make_games_df


def test_category_is_the_word_after_the_first_six_characters(spark):
    category_by_event = {
        "Rated Blitz game": "Blitz",
        "Casual Blitz game": "",
        "World Blitz Ch": "Blitz",
        "?": "",
        None: None,
    }
    typed_df = to_typed_games(
        make_games_df(
            spark, (make_game("a", "b", event=event) for event in category_by_event)
        )
    )
    assert_rows_equal(
        typed_df.select("game_id", "category"), enumerate(category_by_event.values())
    )


def test_unfinished_and_unknown_results_count_as_draws(spark):
    winner_by_result = {
        "1-0": "W",
        "0-1": "B",
        "1/2-1/2": "D",
        "*": "D",
        "1-0 ": "D",
        None: None,
    }
    typed_df = to_typed_games(
        make_games_df(
            spark, (make_game("a", "b", result) for result in winner_by_result)
        )
    )
    assert_rows_equal(
        typed_df.select("game_id", "winner"), enumerate(winner_by_result.values())
    )


def test_started_at_is_utc_regardless_of_session_time_zone(spark):
    games_df = make_games_df(
        spark, [make_game("a", "b", utc_date="2024.03.10", utc_time="02:30:00")]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows_equal(
            to_typed_games(games_df).select("started_at"),
            [(datetime.datetime(2024, 3, 10, 2, 30),)],
        )


@pytest.mark.parametrize(
    ("selector", "game_ids"),
    [
        ("ALL_GAMES", [0, 1, 2, 4, 5, 7]),
        ("B", [0, 1, 2, 7]),
        ("UltraBullet", [3]),
        ("", [0, 1, 2, 3, 4, 5, 7, 9]),
        ("blitz", []),
    ],
)
def test_selector_matches_case_sensitive_prefix(spark, selector, game_ids):
    assert_rows_equal(
        matches(make_games_df(spark, TEN_GAMES), selector).select("game_id"),
        zip(game_ids),
    )


def test_published_games_schema_has_twelve_non_nullable_string_columns(spark):
    published_df = to_published_games(make_games_df(spark, TEN_GAMES))
    assert published_df.columns[:5] == [
        "Event",
        "WightName",
        "BlackName",
        "Winner",
        "WightRating",
    ]
    assert [
        (field.dataType.typeName(), field.nullable) for field in published_df.schema
    ] == [("string", False)] * 12


def test_published_ids_are_low_64_bits_of_name_based_uuid(spark):
    ids = {
        "ann": -4843549986349223246,
        "Ann": -6112825764344356592,
        "bob": -7199862690317456936,
        "zoë": -7499258361671966697,
        "": -6232971331865394562,
    }
    assert_rows_equal(
        build_published_graph(
            make_games_df(spark, (make_game(name, None) for name in ids))
        ).vertices,
        ids.items(),
    )


def test_category_subgraph_keeps_all_vertices_and_reverse_swaps_src_and_dst(spark):
    graph = build_published_graph(make_games_df(spark, TEN_GAMES)).in_category("Bullet")
    ids = dict(map(tuple, graph.vertices.collect()))
    assert len(ids) == 6
    assert_rows_equal(
        graph.edges.select("src", "dst"),
        [(ids["ann"], ids["cat"]), (ids["cat"], ids["dan"])],
    )
    assert_rows_equal(
        graph.reverse().edges.select("src", "dst"),
        [(ids["cat"], ids["ann"]), (ids["dan"], ids["cat"])],
    )
