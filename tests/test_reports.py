"""Tests that check reports on small inputs against hand-computed results."""

from __future__ import annotations

import datetime

import pytest

from gamerank.analytics.summaries import estimate_activity
from gamerank.queries.catalog import QUERIES
from tests.support import (
    TEN_GAMES,
    assert_rows_equal,
    make_game,
    pgn_text,
    write_data_dir,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a query on the given games and PGN text, assigning sequential game and line IDs."""

    def run_query(name: str, games=(), archive: str = "", **kwargs):
        data_dir = write_data_dir(
            tmp_path_factory.mktemp("data"),
            raw_games=[
                {"game_id": game_id, **row} for game_id, row in enumerate(games)
            ],
            pgn_lines=[
                {"line_id": n, "file_name": "a", "line": text}
                for n, text in enumerate(archive.split("\n"))
            ],
        )
        return QUERIES[name](spark, data_dir, **kwargs)

    return run_query


def _pgn_archive(tag: str, games: list[tuple[str, str]]) -> str:
    """Build PGN text from (tag value, movetext) pairs, with five lines per game."""
    return "".join(
        f'[Event "?"]\n[{tag} "{value}"]\n\n{movetext}\n\n' for value, movetext in games
    )


def test_win_streak_ends_on_draw_or_loss_and_earliest_longest_is_reported(run):
    results = ["1-0", "0-1", "1-0", "1-0", "*", "1-0", "1-0", "0-1", "1-0"]
    games = [
        make_game("ann", None, result, utc_time=f"0{hour}:00:00")
        for hour, result in enumerate(results)
    ]
    assert_rows_equal(
        run("win_streaks", games[::-1]),
        [("ann", 9, 2, datetime.datetime(2024, 1, 1, 2), 1)],
    )


def test_missing_rating_is_filled_from_latest_prior_game_in_same_category(run):
    ratings = [
        ("?", 1, "Blitz"),
        ("1400", 2, "Blitz"),
        ("1900", 3, "Rapid"),
        ("1450", 4, "Blitz"),
        ("?", 4, "Blitz"),
    ]
    games = [
        make_game(
            "ann",
            "bob",
            white_elo=rating,
            utc_time=f"0{hour}:00:00",
            event=f"Rated {category} game",
        )
        for rating, hour, category in ratings
    ]
    assert_rows_equal(
        run("rating_backfill", games),
        [(0, "white", "ann", None, None), (4, "white", "ann", 1400, 1)],
    )


def test_tournament_standings_break_ties_by_opponent_points(run):
    games = [("ann", "bob", "1-0"), ("bob", "cat", "1-0"), ("dan", "eve", "1/2-1/2")]
    standings_df = run(
        "tournament_standings",
        [make_game(*row, event="Rated Blitz tournament 1") for row in games],
    )
    expected = [
        ("ann", 1, 1, 1, 1),
        ("bob", 2, 1, 1, 1),
        ("dan", 1, 0.5, 0.5, 3),
        ("eve", 1, 0.5, 0.5, 3),
    ]
    assert sorted(standings_df.drop("event").collect()) == sorted(
        [*expected, ("cat", 1, 0, 1, 5)]
    )


def test_score_contributions_are_proportional_to_losses(run):
    games = [
        make_game("ann", "cat"),
        *[make_game("ann", "dan")] * 3,
        make_game("bob", "dan"),
    ]
    expected = [
        ("ann", 1, "cat", 1, 4 / 7),
        ("ann", 2, "dan", 3, 3 / 7),
        ("bob", 1, "dan", 1, 1.0),
    ]
    assert_rows_equal(run("ranking_score_sources", games), expected)


def test_opening_tree_counts_game_under_each_move_prefix(run):
    archive = _pgn_archive(
        "Result",
        [("1-0", "1. e4! { not d4 } e5 1-0"), ("*", "1. e4 *"), ("0-1", "1. d4 0-1")],
    )
    expected = [("e4", 1, 2, 1, 0, 1), ("e4 e5", 2, 1, 1, 0, 0), ("d4", 1, 1, 0, 1, 0)]
    assert_rows_equal(run("opening_move_tree", archive=archive), expected)


def test_clock_usage_parses_common_notations(run):
    movetexts = [
        "1. e4 {[%clk 0:01:00]} e5 {[%clk 0:00:50]}",
        "1.e4 {[%clk 0:00:40]} 1...e5 2.d4 { not 9. c4 } { [%clk 0:00:05] }",
    ]
    clocks_df = run(
        "clock_usage",
        archive=_pgn_archive(
            "TimeControl", [("60+0", movetext) for movetext in movetexts]
        ),
    )
    assert_rows_equal(clocks_df, [("60+0", 1, 3, 50.0, 0.0), ("60+0", 2, 1, 5.0, 1.0)])


def test_moves_table_extracts_annotations_and_first_clock_after_each_ply(run):
    movetext = "{[%clk 0:09:09]} 1.e4!? $2 {x}{[%clk 1:00:01]} {[%clk 0:00:02]}1... e5 2. O-O{ [%clk 0:0:3] open d4 1-0"
    expected = [
        (0, 1, "e4", "!?", 3601),
        (0, 2, "e5", "", None),
        (0, 3, "O-O", "", None),
    ]
    assert_rows_equal(
        run("moves_table_load", archive=_pgn_archive("Result", [("1-0", movetext)])),
        expected,
    )


def test_unlabeled_game_gets_most_common_eco_code_of_longest_matching_prefix(run):
    long_prefix = " ".join(f"m{i}" for i in range(60))
    labeled = [
        ("C20", "e4 e5 a3"),
        ("C20", "e4 e5 b3"),
        ("C00", "e4 e5 c3"),
        ("B00", f"{long_prefix} x"),
        ("A00", f"{long_prefix} y"),
    ]
    unlabeled = [
        ("?", "1.e4 e5! 2.h3"),
        ("F00", f"{long_prefix} z"),
        ("", "d4"),
        ("?", ""),
    ]
    classified_df = run(
        "opening_classification", archive=_pgn_archive("ECO", unlabeled + labeled)
    )
    assert_rows_equal(
        classified_df, [(0, 2, "C20"), (5, 60, "A00"), (10, 0, None), (15, 0, None)]
    )


def test_quarantine_contains_raw_lines_from_latest_run_only(spark, run, tmp_path):
    for missing_field in ("eco", "opening"):
        invalid_pgn = pgn_text([make_game("ann", "bob", **{missing_field: None})])
        run(
            "archive_validation",
            archive=pgn_text(TEN_GAMES) + invalid_pgn,
            output_dir=f"{tmp_path}/quarantine",
        )
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/quarantine").orderBy("line_id").collect()
    )
    assert "\n".join(row.line for row in quarantined_rows) == invalid_pgn


def test_estimates_activity_from_stored_sketches_only(spark, run, tmp_path):
    run("approx_active_players", TEN_GAMES, output_dir=str(tmp_path))
    estimates_df = estimate_activity(spark.read.parquet(f"{tmp_path}/activitySketches"))
    assert_rows_equal(
        estimates_df.where("month = 'ALL' AND category = 'ALL'"),
        [("ALL", "ALL", 8, 5, 6)],
    )
