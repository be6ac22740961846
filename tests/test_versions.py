"""Tests for game deduplication, revision merging, and their shuffle cost. All games are synthetic."""

from __future__ import annotations

import os

import pytest

from gamerank.operators import versions
from gamerank.operators.versions import GameStore
from gamerank.session import settings
from gamerank.sinks.keyed import KeyedTable
from tests.support import (
    assert_rows_equal,
    frame,
    make_game,
    make_games_df,
    get_executed_plan,
    measure_shuffle_bytes,
    written_plans,
)

_NUM_GAMES = 20_000


def _feed_df(spark, *records: tuple):
    """Build a feed DataFrame from (delivery_id, site, revision, white) tuples."""
    rows = (
        make_game(white, "b", delivery_id=n, site=site, revision=revision)
        for n, site, revision, white in records
    )
    return frame(spark, "game_feed", rows)


def _archive_df(spark, *records: tuple):
    """Build an archive DataFrame from (game_id, site, white) tuples."""
    return make_games_df(
        spark,
        (
            make_game(white, "b", game_id=game_id, site=site)
            for game_id, site, white in records
        ),
    )


def _distinct_games(num_games: int) -> list[dict]:
    return [make_game(f"w{i}", f"b{i}") for i in range(num_games)]


def _skewed_archive_df(spark):
    """Build a skewed archive in which all rows after the first 100 share the same site key."""
    return _archive_df(
        spark,
        *((n, "?" if n >= 100 else f"site-{n}", f"w{n}") for n in range(_NUM_GAMES)),
    )


def test_deduplicate_shuffles_once_without_row_hashes(spark, as_if_large):
    plan = get_executed_plan(
        versions.deduplicate(make_games_df(spark, _distinct_games(500)))
    )
    assert (
        plan.count("Exchange") == 1 and "xxhash64" not in plan.partition("Exchange")[2]
    )


def test_deduplicate_does_not_shuffle_older_duplicates_of_hot_key(spark, as_if_large):
    deduped_df = versions.deduplicate(_skewed_archive_df(spark)).select(
        "game_id", "copies", "conflicting"
    )
    expected = [
        *((n, 1, False) for n in range(100)),
        (_NUM_GAMES - 1, _NUM_GAMES - 100, True),
    ]
    assert (
        measure_shuffle_bytes(spark, lambda: assert_rows_equal(deduped_df, expected))
        / _NUM_GAMES
        < 2
    )


def test_deduplicate_distributes_null_sites_across_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduped_df = versions.deduplicate(
            _archive_df(spark, *((n, None, "a") for n in range(500)))
        )
        assert len(set(deduped_df.selectExpr("spark_partition_id()").collect())) == 8


def test_deduplicate_handles_nulls_and_identical_rows(spark, either_size):
    records = [
        (1, None, "a"),
        *[(2, None, "a")] * 2,
        (3, "", None),
        (4, "", ""),
        *[(5, "twice", "a")] * 2,
    ]
    records += [(None, "s", "a"), (6, "s", "a"), (None, "t", "a"), (None, None, "a")]
    expected = [
        (1, None, 1, False),
        *[(2, None, 2, False)] * 2,
        (4, "", 2, True),
        *[(5, "twice", 2, False)] * 2,
    ]
    deduped_df = versions.deduplicate(_archive_df(spark, *records))
    assert_rows_equal(
        deduped_df.select("game_id", "site", "copies", "conflicting"),
        [*expected, (6, "s", 2, False)],
    )
    assert versions.deduplicate(_archive_df(spark)).isEmpty()


def test_load_archive_shuffles_once(spark, as_if_large, tmp_path):
    with written_plans() as plans:
        GameStore(spark, str(tmp_path)).load_archive(
            make_games_df(spark, _distinct_games(500))
        )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_load_archive_does_not_shuffle_older_duplicates_of_hot_key(
    spark, as_if_large, tmp_path
):
    store = GameStore(spark, str(tmp_path))
    archive_df = _skewed_archive_df(spark)
    assert (
        measure_shuffle_bytes(spark, lambda: store.load_archive(archive_df))
        / _NUM_GAMES
        < 2
    )
    assert_rows_equal(
        store.games().select("white"),
        [(f"w{n}",) for n in (*range(100), _NUM_GAMES - 1)],
    )


def test_load_archive_handles_null_ids_and_empty_input(spark, either_size, tmp_path):
    store = GameStore(spark, str(tmp_path / "odd"))
    empty_store = GameStore(spark, str(tmp_path / "empty"))
    store.load_archive(
        _archive_df(
            spark, (None, "s", "a"), (1, "s", "b"), (1, "s", "c"), (None, "t", "d")
        )
    )
    assert_rows_equal(store.games().select("site", "white"), [("s", "b"), ("s", "c")])
    empty_store.load_archive(_archive_df(spark))
    assert empty_store.games().isEmpty()


def test_populated_store_does_not_reload_archive(spark, tmp_path):
    store = GameStore(spark, str(tmp_path))
    archive_df = _archive_df(spark, (1, "s", "a"))
    store.load_archive(archive_df)
    store.load_archive(archive_df.where("raise_error(site) IS NULL"))
    assert store.games().count() == 1


def test_merge_and_read_do_not_shuffle_stored_games(spark, as_if_large, tmp_path):
    store = GameStore(spark, str(tmp_path))
    feed_df = _feed_df(spark, *((n, f"site-{n}", 2, "new") for n in range(50)))
    store.load_archive(make_games_df(spark, _distinct_games(_NUM_GAMES)))

    assert measure_shuffle_bytes(spark, lambda: store.merge(feed_df)) / _NUM_GAMES < 2
    assert "Exchange" not in get_executed_plan(store.games())
    assert_rows_equal(
        store.games().groupBy("action").count(),
        [("updated", 50), ("kept", _NUM_GAMES - 50)],
    )


def test_merge_handles_nulls_and_duplicates(spark, either_size, tmp_path):
    store = GameStore(spark, str(tmp_path))
    store.load_archive(
        _archive_df(
            spark,
            (1, None, "a"),
            (2, "", "a"),
            *[(3, "twice", "a")] * 2,
            (4, "s", None),
        )
    )
    store.merge(_feed_df(spark))
    store.merge(
        _feed_df(
            spark,
            (1, None, 1, "x"),
            (2, None, 1, "y"),
            *[(3, "", 2, None)] * 2,
            (4, "s", None, "x"),
        )
    )
    store.merge(_feed_df(spark, (5, "S", None, "x"), (6, "", 1, "x")))
    expected = [
        (None, "inserted", 1, "y"),
        ("", "updated", 2, None),
        ("S", "inserted", None, "x"),
    ]
    expected += [("twice", "kept", 1, "a")] * 2 + [("s", "kept", 1, None)]
    assert_rows_equal(
        store.games().select("site", "action", "revision", "white"), expected
    )


@pytest.mark.parametrize(
    ("was_in_place", "partitions"), [(False, 8), (True, 3), (True, 20)]
)
def test_store_resumes_regardless_of_initial_layout_and_partition_count(
    spark, as_if_large, tmp_path, monkeypatch, was_in_place, partitions
):
    with monkeypatch.context() as patch:
        patch.setattr(
            versions,
            "KeyedTable",
            lambda *args, **_: KeyedTable(*args, join_in_place=was_in_place),
        )
        GameStore(spark, str(tmp_path)).load_archive(
            make_games_df(spark, _distinct_games(100))
        )

    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        for delivery_id in range(3):
            store = GameStore(spark, str(tmp_path))
            store.merge(_feed_df(spark, (delivery_id, f"site-{delivery_id}", 2, "new")))
        assert_rows_equal(
            store.games().groupBy("action").count(), [("updated", 3), ("kept", 97)]
        )
        assert ("Bucketed: true" in get_executed_plan(store.games())) == (
            was_in_place and partitions <= 8
        )


def test_store_writes_to_given_path_and_leaves_catalog_unchanged(spark, tmp_path):
    store_dir = tmp_path / "Zoë's 100% games, 2024"
    initial_tables = spark.catalog.listTables()
    store = GameStore(spark, os.path.relpath(store_dir) + "/")
    store.load_archive(make_games_df(spark, _distinct_games(20)))
    store.merge(_feed_df(spark, (1, "new", 1, "x")))
    assert store.games().count() == 21 and len(list(store_dir.glob("*/_SUCCESS"))) == 2
    assert spark.catalog.listTables() == initial_tables
