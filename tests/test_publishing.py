"""Tests for the CLI, its jobs, and their output tables."""

from __future__ import annotations

import csv

import pytest

from gamerank import cli
from gamerank.operators.games import to_typed_games
from gamerank.operators.versions import GameStore
from gamerank.queries.catalog import QUERIES
from gamerank.ranking.requests import run_requests
from gamerank.sinks.keyed import DELETED_COLUMN, KeyedTable
from gamerank.sinks.monthly import reload_month, write_by_month
from gamerank.sources.tables import game_feed, raw_games
from tests import brute_force
from tests.support import (
    TEN_GAMES,
    assert_rows_equal,
    frame,
    make_game,
    make_games_df,
    pgn_text,
    collect_rows,
    write_data_dir,
)


@pytest.fixture
def archive(spark, tmp_path) -> str:
    path = tmp_path / "games.pgn"
    path.write_text(pgn_text(TEN_GAMES))
    return str(path)


def _read_csv_rows(directory) -> list[dict]:
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["games-table"],
        ["games-csv", "a.pgn", ""],
        ["ranking-csv", "a.pgn"],
        ["ranking-table", "a.pgn", "5", "Blitz"],
        ["ranking-table", "a.pgn", "0", "Blitz", "chess"],
        ["ranking-table", "a.pgn", "2.5", "Blitz", "chess"],
        ["ranking-table", "a.pgn", "5", "Blitz", "chess", "--option", "bucket"],
        ["query", "no_such_query", "data", "chess"],
        ["query", "head_to_head", "data", "chess", "--set", "output_dir=out"],
        ["query", "ranking_backtest", "data", "chess", "--set", "cutoff=April"],
    ],
)
def test_invalid_arguments_fail_before_spark_starts(monkeypatch, arguments):
    monkeypatch.setattr(cli, "get_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_export_refuses_to_overwrite_input(archive, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["ranking-csv", archive, f"file://{tmp_path}/export/.."])
    assert (tmp_path / "games.pgn").exists()


def test_list_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(QUERIES)


def test_ranking_job_overwrites_only_target_table(spark, archive, tmp_path):
    dataset = tmp_path / "chess"
    cli.main(["ranking-table", archive, "2", "B", str(dataset)])
    make_games_df(spark, TEN_GAMES).write.parquet(
        str(dataset / "ranking5Blitz" / "_temporary")
    )
    cli.main(
        [
            "ranking-table",
            archive,
            "5",
            "Blitz",
            str(dataset),
            "--format",
            "json",
            "--option",
            "compression=gzip",
        ]
    )

    assert not list((dataset / "ranking5Blitz").rglob("*.parquet"))
    blitz_df = spark.read.json(f"{dataset}/ranking5Blitz/*.json.gz").select(
        "name", "innerPRgraph", "outerPRgraph"
    )
    assert_rows_equal(blitz_df, brute_force.compute_ranking(TEN_GAMES, 5, "Blitz"))
    assert_rows_equal(
        spark.read.parquet(f"{dataset}/ranking2B"),
        brute_force.compute_ranking(TEN_GAMES, 2, "B"),
    )


def test_jobs_write_catalog_tables(spark, archive):
    for _ in range(2):
        cli.main(["games-table", archive, "chess"])
    cli.main(["wide-ranking-table", archive, "chess"])
    assert spark.table("chess.gamesTable").count() == 8
    assert len(spark.table("chess.rankingWide").columns) == 9


def test_jobs_apply_keep_lines_filter(spark, archive, tmp_path):
    filter_args = ["--keep-lines", "NOT contains(line, 'dan')"]
    cli.main(["games-table", archive, f"{tmp_path}/chess", *filter_args])
    cli.main(
        ["ranking-table", archive, "5", "ALL_GAMES", f"{tmp_path}/chess", *filter_args]
    )
    expected_games = [
        {column: None if value == "dan" else value for column, value in row.items()}
        for row in TEN_GAMES
    ]
    assert spark.read.parquet(f"{tmp_path}/chess/gamesTable").count() == 6
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/chess/ranking5ALL_GAMES"),
        brute_force.compute_ranking(expected_games),
    )


def test_graph_job_overwrites_previous_edges(spark, archive, tmp_path):
    for selector in ("ALL_GAMES", "Bu"):
        cli.main(["graph-tables", archive, selector, f"{tmp_path}/chess"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/chess/edgesTable").select("game_id"),
        [(2,), (7,)],
    )
    assert spark.read.parquet(f"{tmp_path}/chess/verticesTable").count() == 6


def test_cli_runs_queries_and_streaming_jobs(spark, small_dir, tmp_path):
    live_dir = f"{tmp_path}/live"
    reports_dir = f"{tmp_path}/reports"
    cli.main(["follow", "games", small_dir, live_dir])
    cli.main(
        [
            "query",
            "stream_games_upsert",
            small_dir,
            reports_dir,
            "--set",
            f"output_dir={live_dir}",
        ]
    )
    stored_df = spark.read.parquet(f"{reports_dir}/stream_games_upsert")
    assert (
        stored_df.count()
        == game_feed(spark, small_dir).select("site").distinct().count()
    )


def test_reload_month_overwrites_only_target_partition(spark, tmp_path):
    def make_typed_games(name: str, dates: list[str | None]):
        return to_typed_games(
            make_games_df(
                spark, (make_game(name, "bob", utc_date=date) for date in dates)
            )
        )

    write_by_month(
        make_typed_games(
            "old", ["2024.01.05", "2024.02.05", "2024.02.06", "2024.03.01", None]
        ),
        str(tmp_path),
    )
    updates_df = make_typed_games("new", ["2024.01.09", "2024.02.09", "????.??.??"])
    for month in ("2024-02", "2024-03", None):
        result_df = reload_month(updates_df, str(tmp_path), month)
    assert_rows_equal(
        result_df.select("month", "white"),
        [("2024-01", "old"), ("2024-02", "new"), (None, "new")],
    )
    with pytest.raises(ValueError, match="yyyy-MM"):
        reload_month(updates_df, str(tmp_path), "../2024-02")


def test_typed_table_query_reloads_single_month_or_undated_partition(spark, tmp_path):
    def run_query(name: str, month: str | None):
        rows = [
            make_game(name, "bob", utc_date=date)
            for date in ("2024.01.05", "2024.02.05", "2024.02.30")
        ]
        data_dir = write_data_dir(tmp_path / name, raw_games=rows)
        return QUERIES["games_typed_table"](spark, data_dir, f"{tmp_path}/typed", month)

    run_query("old", None)
    run_query("newer", "2024-02")
    expected = [("2024-01", "old"), ("2024-02", "newer"), (None, "newest")]
    assert_rows_equal(run_query("newest", "undated").select("month", "white"), expected)


def test_incremental_repeated_and_interrupted_merges_match_single_merge(
    spark, awkward_dir, tmp_path
):
    archive_df = raw_games(spark, awkward_dir)
    feed_df = game_feed(spark, awkward_dir)
    baseline_store = GameStore(spark, f"{tmp_path}/once")
    incremental_store = GameStore(spark, f"{tmp_path}/parts")
    baseline_store.load_archive(archive_df)
    baseline_store.merge(feed_df)

    incremental_store.load_archive(archive_df)
    incremental_store.merge(feed_df.where("revision >= 2"))
    incremental_store.merge(feed_df)
    # Remove the last merge's _SUCCESS marker to simulate an interrupted write.
    max((tmp_path / "parts").glob("changes-*/_SUCCESS")).unlink()
    for _ in range(2):
        incremental_store.merge(feed_df)
        assert_rows_equal(
            incremental_store.games(), collect_rows(baseline_store.games())
        )


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
    )
    expected = {}
    for version in range(7):
        previous_state, deleted_key = dict(expected), (version + 2) % 4
        changes = [
            (version % 4, version, False),
            (9, version, False),
            (deleted_key, None, True),
        ]
        table.upsert(
            spark.createDataFrame(
                changes, f"key int, value int, {DELETED_COLUMN} boolean"
            ),
            version,
        )
        table.upsert(spark.createDataFrame([(9, -1)], "key int, value int"), version)
        expected = {
            key: value for key, value in previous_state.items() if key != deleted_key
        } | {version % 4: version, 9: version}
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=version), previous_state.items())


def test_keyed_table_accesses_only_affected_buckets_and_expires_old_versions(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key bigint, value bigint", ["key"], snapshot_every=2
        )

    def make_batch(num_rows: int, value: int):
        return spark.range(num_rows).selectExpr("id AS key", f"{value}L AS value")

    open_table().replace(make_batch(800, 0), version=0)
    table = open_table()
    initial_files = set(tmp_path.rglob("*.parquet"))
    for version in range(1, 7):
        table.upsert(make_batch(1, version), version)

    assert_rows_equal(table.read().groupBy("value").count(), [(0, 799), (6, 1)])
    assert len(table.read_matching(make_batch(1, 0)).inputFiles()) == 1
    new_files = set(tmp_path.rglob("*.parquet")) - initial_files
    assert (
        all(path.exists() for path in initial_files)
        and spark.read.parquet(*map(str, new_files)).count() < 300
    )
    assert sorted(path.parts[-3].split("-")[1].lstrip("0") for path in new_files) == [
        "4",
        "5",
        "6",
    ]

    for version in (7, 8):
        table.replace(make_batch(0, 0), version)
    assert table.read().isEmpty() and table.superseded() == [
        f"{tmp_path}/snapshot-0000000000-of-8"
    ]
