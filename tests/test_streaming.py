"""Tests for streaming jobs across micro-batches, restarts and replays."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from gamerank.plans import files
from gamerank.queries import live, sql
from gamerank.queries.catalog import QUERIES
from gamerank.sinks.keyed import KeyedTable
from gamerank.sources.tables import game_feed_stream, raw_games
from gamerank.streaming import games
from gamerank.streaming.activity import Rematches
from tests.support import (
    assert_rows_equal,
    make_game,
    read_table,
    collect_rows,
    run_sql,
    write_data_dir,
    write_table,
)

_LIVE_QUERIES = [
    name for name in sql.names() if QUERIES[name].__module__ == live.__name__
]


class GrowingFeed:
    """Manage a streaming job's input and output directories, adding one input file per delivery."""

    def __init__(self, folder, archive_dir: str):
        self.data_dir = folder / "data"
        self.output = folder / "output"
        self._files = 0
        self.data_dir.mkdir()
        shutil.copy(f"{archive_dir}/raw_games.parquet", self.data_dir)

    def deliver(self, rows: list[dict], table: str = "game_feed") -> None:
        self._files += 1
        write_table(
            self.data_dir / f"{table}.parquet" / f"{self._files}.parquet", table, rows
        )

    def run(self, spark, name: str):
        return QUERIES[name](spark, str(self.data_dir), str(self.output))

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a failure after a batch is written but before it is committed."""
        for path in (self.output / "checkpoint" / "commits").glob(
            f"*{self._files - 1}*"
        ):
            path.unlink()


@pytest.fixture
def feed(tmp_path, awkward_dir) -> GrowingFeed:
    return GrowingFeed(tmp_path, awkward_dir)


@pytest.mark.parametrize("name", _LIVE_QUERIES)
def test_result_is_unaffected_by_batching_restarts_and_replay(
    spark, awkward_dir, feed, name
):
    feed_rows = read_table(awkward_dir, "game_feed")
    for batch_index in range(2):
        feed.deliver(feed_rows[batch_index::3])
        feed.run(spark, name)
    feed.forget_last_commit()
    feed.deliver(feed_rows[2::3] + feed_rows[:50])
    assert_rows_equal(
        feed.run(spark, name), run_sql(awkward_dir, sql.load_statement(name))[1]
    )
    assert (
        "RocksDBStateStoreProvider"
        in (feed.output / "checkpoint" / "offsets" / "0").read_text()
    )


def test_backlog_is_ranked_once_and_interrupted_write_preserves_previous_ranking(
    spark, awkward_dir, feed, monkeypatch
):
    def create_job() -> games.LiveRanking:
        return games.LiveRanking(spark, str(feed.output), raw_games(spark, awkward_dir))

    def fail_before_commit(df, folder, partition_by):
        original_write_parquet(df, folder, partition_by)
        if "/ranking/" in folder:
            Path(folder, "_SUCCESS").unlink()
            raise InterruptedError

    feed_rows = read_table(awkward_dir, "game_feed")
    original_write_parquet = files.write_parquet
    monkeypatch.setattr(games, "rank_graph", mock.Mock(wraps=games.rank_graph))
    feed.deliver(feed_rows[0::3])
    feed.deliver(feed_rows[1::3])
    stream_df = game_feed_stream(spark, str(feed.data_dir), files_per_batch=1)
    previous_ranking = collect_rows(create_job().catch_up(stream_df))
    assert games.rank_graph.call_count == 1

    feed.deliver(feed_rows[2::3])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_parquet", fail_before_commit)
        create_job().catch_up(stream_df)
    assert_rows_equal(create_job().result(), previous_ranking)

    monkeypatch.setattr(
        games, "time", mock.Mock(**{"sleep.side_effect": InterruptedError})
    )
    with pytest.raises(InterruptedError):
        create_job().follow(stream_df, every="10 minutes")
    games.time.sleep.assert_called_once_with(600)
    assert_rows_equal(
        create_job().result(),
        run_sql(awkward_dir, sql.load_statement("stream_ranking_refresh"))[1],
    )


def test_uploads_are_ingested_exactly_once(spark, awkward_dir, feed):
    uploads = read_table(awkward_dir, "pgn_files")
    feed.deliver(uploads[::2], "pgn_files")
    feed.run(spark, "stream_archive_ingest")
    feed.forget_last_commit()
    feed.deliver(uploads[1::2], "pgn_files")
    assert_rows_equal(
        feed.run(spark, "stream_archive_ingest"),
        QUERIES["games_table_load"](spark, awkward_dir).collect(),
    )


def test_player_records_recover_from_failure_between_upserts(
    spark, awkward_dir, feed, monkeypatch
):
    name = "stream_player_records"
    feed_rows = read_table(awkward_dir, "game_feed")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df, version):
        original_upsert(table, df, version)
        raise InterruptedError

    feed.deliver(feed_rows[::2])
    feed.run(spark, name)
    feed.deliver(feed_rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        feed.run(spark, name)
    assert_rows_equal(
        feed.run(spark, name), run_sql(awkward_dir, sql.load_statement(name))[1]
    )


def test_late_game_merges_two_sessions(spark, tmp_path):
    def make_feed_row(delivery_id: int, utc_time: str) -> dict:
        return make_game(
            "ann",
            None,
            utc_time=utc_time,
            site=f"s{delivery_id}",
            delivery_id=delivery_id,
            revision=1,
        )

    feed = GrowingFeed(tmp_path, write_data_dir(tmp_path / "archive"))
    feed.deliver([make_feed_row(1, "10:00:00"), make_feed_row(2, "11:00:00")])
    assert_rows_equal(
        feed.run(spark, "stream_play_sessions").select("games"), [(1,), (1,)]
    )
    feed.deliver([make_feed_row(3, "10:30:00")])
    assert_rows_equal(feed.run(spark, "stream_play_sessions").select("games"), [(3,)])


def _make_report(
    site: str | None, white: str | None, black: str | None, start_seconds: int
) -> dict:
    """Build a synthetic feed row at revision 1 for a game starting `start_seconds` after midnight."""
    utc_time = f"{start_seconds // 3600:02}:{start_seconds // 60 % 60:02}:{start_seconds % 60:02}"
    return make_game(
        white,
        black,
        utc_time=utc_time,
        site=site,
        delivery_id=start_seconds,
        revision=1,
    )


def test_rematch_join_buffers_each_game_on_one_side_only(spark, tmp_path):
    pairings = [("ann", "bob"), ("bob", "ann")]
    feed_rows = [_make_report(f"s{n}", *pairings[n % 2], 300 * n) for n in range(40)]
    data_dir = write_data_dir(tmp_path / "data", game_feed=feed_rows * 2)
    job = Rematches(spark, str(tmp_path / "output"))
    query = job.start(game_feed_stream(spark, data_dir))
    query.awaitTermination()

    expected_pairs = run_sql(data_dir, sql.load_statement("stream_rematches"))[1]
    assert_rows_equal(job.result(), expected_pairs)
    num_state_rows = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    assert num_state_rows == 2.5 * len(feed_rows) + len(expected_pairs)


def test_rematches_handle_late_data_duplicates_and_null_keys(spark, tmp_path):
    feed = GrowingFeed(tmp_path, write_data_dir(tmp_path / "archive"))
    edge_cases = [
        (None, "a", ""),
        ("nameless", None, ""),
        ("alone", "a", "a"),
        ("middle", "a", ""),
    ]
    feed.deliver(
        [
            _make_report("middle", "", "a", 2700),
            *(_make_report(*row, 2710) for row in edge_cases),
        ]
    )
    feed.run(spark, "stream_rematches")
    late_rows = [
        _make_report(f"at {seconds}", "a", "", seconds)
        for seconds in (1799, 1800, 2700, 3600, 3601)
    ]
    feed.deliver(
        [
            *late_rows,
            *late_rows,
            _make_report("middle", "", "a", 2700),
            _make_report("alone again", "a", "a", 2720),
        ]
    )
    expected = [
        ("at 1800", "middle", "a", "", 900),
        ("middle", "at 3600", "", "a", 900),
    ]
    assert_rows_equal(feed.run(spark, "stream_rematches"), expected)


def test_rematch_state_store_does_not_preallocate_disk_space(spark, tmp_path):
    def list_manifests() -> set[Path]:
        local_dir = spark._jvm.org.apache.spark.util.Utils.getLocalDir(
            spark._jsc.sc().conf()
        )
        return set(Path(local_dir).rglob("workingDir*/MANIFEST-*"))

    existing_manifests = list_manifests()
    live.stream_rematches(
        spark, write_data_dir(tmp_path, game_feed=[_make_report("s", "ann", "bob", 0)])
    )
    assert (
        max(
            path.stat().st_blocks * 512
            for path in list_manifests() - existing_manifests
        )
        < 1 << 20
    )
