"""Tests for reading PGN files, uploads and line tables."""

from __future__ import annotations

import bz2
import gzip
import random
from collections import defaultdict
from itertools import chain, dropwhile

import pytest
from pyspark.sql.functions import col
from gamerank.operators.games import to_published_games
from gamerank.queries import archives, games, rankings
from gamerank.schema import (
    GAME_TAGS,
    PUBLISHED_GAME_COLUMNS,
    RANKING_TAGS,
    STANDARD_CATEGORIES,
)
from gamerank.sources.lines import filter_lines
from gamerank.sources.tables import pgn_files
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    frame,
    make_game,
    pgn_text,
    read_table,
    collect_rows,
    write_data_dir,
)


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines_by_file(data_dir) -> dict[str, list[str]]:
    uploads = sorted(
        read_table(data_dir, "pgn_files"), key=lambda upload: upload["file_name"]
    )
    return {upload["file_name"]: brute_force.file_lines(upload) for upload in uploads}


@pytest.fixture
def headers(lines_by_file) -> list[tuple[str, dict]]:
    return [
        (name, tags)
        for name, lines in lines_by_file.items()
        for tags in brute_force.headers(lines)
    ]


def test_archive_lines_match_uploaded_files(spark, data_dir, lines_by_file):
    expected = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines)
    ]
    assert_rows_equal(archives.archive_lines(spark, data_dir), expected)


def test_manifest_counts_lines_and_detects_duplicate_files(
    spark, data_dir, lines_by_file
):
    expected = [
        (
            name,
            len(lines),
            sum(map(bool, lines)),
            len(brute_force.headers(lines)),
            max(map(len, lines), default=0),
            min(other for other in lines_by_file if lines_by_file[other] == lines),
        )
        for name, lines in lines_by_file.items()
    ]
    assert_rows_equal(archives.archive_manifest(spark, data_dir), expected)


def test_archive_tag_census_profiles_every_tag(spark, data_dir, headers):
    files_by_tag = defaultdict(set)
    values_by_tag = defaultdict(list)
    for name, tags in headers:
        for tag, value in tags.items():
            files_by_tag[tag].add(name)
            values_by_tag[tag].append(value)
    expected = [
        (
            tag,
            len(values),
            len(files_by_tag[tag]),
            len(values) / len(headers),
            len(set(values)),
            max(map(len, values)),
        )
        for tag, values in values_by_tag.items()
    ]
    assert_rows_equal(archives.archive_tag_census(spark, data_dir), expected)


def test_games_are_numbered_before_filtering(spark, data_dir, headers):
    numbered_games = [
        (
            game_id,
            name,
            brute_force.category(brute_force.tags_to_game(tags)),
            tags.get("Site"),
        )
        for game_id, (name, tags) in enumerate(headers)
    ]
    assert_rows_equal(
        archives.game_numbering(spark, data_dir),
        [row for row in numbered_games if row[2] in STANDARD_CATEGORIES],
    )


def test_games_table_load_keeps_only_complete_standard_games(spark, data_dir, headers):
    rows = [brute_force.tags_to_game(tags) for _, tags in headers]
    rows = [
        {
            **row,
            "category": brute_force.category(row),
            "winner": brute_force.get_winner(row),
        }
        for row in rows
    ]
    expected = [
        tuple(row[source] for source in PUBLISHED_GAME_COLUMNS.values())
        for row in rows
        if None not in row.values() and row["category"] in STANDARD_CATEGORIES
    ]
    assert_rows_equal(games.games_table_load(spark, data_dir), expected)


def test_ranking_table_load_ranks_every_player(spark, data_dir, headers):
    expected = brute_force.compute_ranking(
        [brute_force.tags_to_game(tags) for _, tags in headers], prefix="Blitz"
    )
    assert_rows_equal(rankings.ranking_table_load(spark, data_dir), expected)


def test_archive_repack_preserves_games(
    spark, data_dir, lines_by_file, headers, tmp_path
):
    repacked_df = archives.archive_repack(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        repacked_df,
        [tuple(brute_force.tags_to_game(tags).values()) for _, tags in headers],
    )

    def extract_game_lines(files) -> list[str]:
        without_preambles = (
            dropwhile(lambda line: not line.startswith("[Event "), lines)
            for lines in files
        )
        return sorted(filter(None, chain.from_iterable(without_preambles)))

    output_files = (
        {"file_name": path.name, "content": path.read_bytes()}
        for path in tmp_path.glob("month=*/*.gz")
    )
    assert extract_game_lines(
        map(brute_force.file_lines, output_files)
    ) == extract_game_lines(lines_by_file.values())


def test_file_and_upload_sources_return_identical_rows(spark, data_dir, tmp_path):
    # Hidden file names are rejected, and a bare CR at the end of a file is read as a line ending.
    uploads = [
        {
            "file_name": upload["file_name"].lstrip("._"),
            "content": upload["content"].replace(b'"cut"]\r', b'"cut"]'),
        }
        for upload in read_table(data_dir, "pgn_files")
    ]
    table_dir = write_data_dir(tmp_path, pgn_files=uploads)
    archive_dir = tmp_path / "files"
    archive_dir.mkdir()
    for upload in uploads:
        (archive_dir / upload["file_name"]).write_bytes(upload["content"])
    for name in (
        "archive_lines",
        "archive_manifest",
        "archive_tag_census",
        "game_numbering",
        "line_filtered_games",
    ):
        query = getattr(archives, name)
        assert_rows_equal(
            query(spark, table_dir, archive_path=str(archive_dir)),
            collect_rows(query(spark, table_dir)),
        )


def test_games_are_assembled_from_filtered_lines(spark, data_dir, lines_by_file):
    expected = []
    for name, lines in lines_by_file.items():
        filtered_lines = [
            line
            for line in lines
            if line.startswith(tuple(f"[{tag} " for tag in RANKING_TAGS))
        ]
        starts = [
            index
            for index, line in enumerate(filtered_lines)
            if line.startswith("[Event ")
        ]
        for tags, start, end in zip(
            brute_force.headers(filtered_lines),
            starts,
            [*starts[1:], len(filtered_lines)],
        ):
            expected.append(
                (len(expected), name, *map(tags.get, RANKING_TAGS), end - start)
            )
    assert_rows_equal(archives.line_filtered_games(spark, data_dir), expected)


def test_filter_lines_accepts_optional_tags_and_condition(spark):
    lines_df = frame(
        spark,
        "pgn_lines",
        ({"line": line} for line in pgn_text([make_game("ann", "bob")]).split("\n")),
    )
    assert filter_lines(lines_df).count() == 14
    assert filter_lines(lines_df, GAME_TAGS).count() == 12
    assert filter_lines(lines_df, RANKING_TAGS).count() == 4
    assert filter_lines(lines_df, []).count() == 0
    assert filter_lines(lines_df, condition=col("line") == "").count() == 3
    assert (
        filter_lines(lines_df, RANKING_TAGS, col("line").contains("ann")).count() == 1
    )


def test_tag_line_filter_accepts_custom_tags_and_condition(spark, small_dir):
    lines = [row["line"] for row in read_table(small_dir, "pgn_lines")]
    filtered_df = archives.tag_line_filter(
        spark, small_dir, ["Site"], "length(line) > 20"
    )
    assert_rows_equal(
        filtered_df.select("line"),
        [(line,) for line in lines if line.startswith("[Site ") and len(line) > 20],
    )
    assert archives.tag_line_filter(spark, small_dir, None).count() == sum(
        map(bool, lines)
    )
