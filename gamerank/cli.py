"""Publish games and player rankings from PGN archives, run reports, and follow the live feed."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import SparkSession

from gamerank import jobs
from gamerank.graph.pagerank import DEFAULT_ITERATIONS
from gamerank.plans.files import is_within
from gamerank.queries.catalog import QUERIES, parse_arguments
from gamerank.schema import ALL_GAMES
from gamerank.session import get_session
from gamerank.sinks.datasets import Dataset
from gamerank.sources.files import FileArchive
from gamerank.sources.lines import LineTable
from gamerank.sources.tables import game_feed_stream, pgn_files_stream, raw_games
from gamerank.sources.uploads import UploadedArchive
from gamerank.streaming.activity import HourlyActivity, LiveSessions, Rematches
from gamerank.streaming.games import CurrentGames, LiveRanking, PlayerOutcomeCounts
from gamerank.streaming.uploads import UploadedGames

Command = Callable[[SparkSession, argparse.Namespace], None]

_SOURCES: dict[str, Callable[[SparkSession, str], jobs.GameSource]] = {
    "pgn": FileArchive,
    "uploads": lambda spark, path: UploadedArchive(spark.read.parquet(path)),
    "lines": lambda spark, path: LineTable(spark.read.parquet(path)),
    "games": lambda spark, path: spark.read.parquet(path),
}

_FEED_JOBS = {
    "games": CurrentGames,
    "tallies": PlayerOutcomeCounts,
    "hours": HourlyActivity,
    "sessions": LiveSessions,
    "rematches": Rematches,
    "ranking": LiveRanking,
    "uploads": UploadedGames,
}


def _parse_positive_int(text: str) -> int:
    if not re.fullmatch(r"[0-9]+", text) or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _location(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


_KEY_VALUE_ARG_SPEC = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_ITERATIONS_ARG_SPEC = {
    "type": _parse_positive_int,
    "help": "how many PageRank iterations to run",
}
_SELECTOR_ARG_SPEC = {
    "help": f"{ALL_GAMES} for the four standard speeds, or a category prefix such as Blitz"
}

_ARGUMENTS = {
    "archive": {
        "type": _location,
        "help": "a file, folder or glob of plain, gzip or bzip2 PGN files",
    },
    "--source": {
        "choices": _SOURCES,
        "default": "pgn",
        "help": "read the archive as PGN files or as a Parquet table",
    },
    "--keep-lines": {
        "metavar": "CONDITION",
        "help": "parse only the lines that meet this SQL test of the column line",
    },
    "folder": {"type": _location, "help": "the folder to write to"},
    "dataset": {
        "type": _location,
        "help": "a folder (with a slash), a catalog database or a warehouse dataset",
    },
    "--format": {
        "default": "parquet",
        "help": "the Spark data source that tables are written with",
    },
    "--option": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "an option of that data source, such as a staging bucket",
    },
    "iterations": _ITERATIONS_ARG_SPEC,
    "--iterations": {**_ITERATIONS_ARG_SPEC, "default": DEFAULT_ITERATIONS},
    "selector": _SELECTOR_ARG_SPEC,
    "--selector": {**_SELECTOR_ARG_SPEC, "default": ALL_GAMES},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of the names that the list command prints",
    },
    "data_dir": {
        "type": _location,
        "help": "the folder that holds the site's Parquet tables",
    },
    "--set": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "an argument of the query, such as output_dir, archive_path or cutoff",
    },
    "job": {"choices": _FEED_JOBS, "help": "the table to keep current"},
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running at an interval such as "1 minute"',
    },
    "--files-per-batch": {
        "type": _parse_positive_int,
        "help": "the most feed files to take into one batch",
    },
}


def _build_source(spark: SparkSession, args: argparse.Namespace) -> jobs.GameSource:
    return _SOURCES[args.source](spark, args.archive)


def _build_dataset(args: argparse.Namespace) -> Dataset:
    return Dataset(args.dataset, args.format, dict(args.option))


def _is_input_inside_output(spark: SparkSession, args: argparse.Namespace) -> bool:
    arg_values = vars(args) | dict(args.set)
    inputs = filter(None, map(arg_values.get, ("archive", "archive_path", "data_dir")))
    outputs = filter(None, map(arg_values.get, ("folder", "output_dir")))
    return any(
        is_within(spark, path, folder) for path, folder in product(inputs, outputs)
    )


def _write_games_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dataset's gamesTable with the standard games of an archive."""
    jobs.load_games_table(
        _build_source(spark, args), _build_dataset(args), args.keep_lines
    )


def _write_games_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a folder with the standard games of an archive, as CSV."""
    jobs.export_games_csv(_build_source(spark, args), args.folder, args.keep_lines)


def _write_ranking_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank every player of an archive and replace the table ranking<iterations><selector>."""
    jobs.load_ranking_table(
        _build_source(spark, args),
        args.iterations,
        args.selector,
        _build_dataset(args),
        args.keep_lines,
    )


def _write_ranking_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank every player of an archive and replace a folder with the ranking, as CSV."""
    jobs.export_ranking_csv(
        _build_source(spark, args),
        args.folder,
        args.iterations,
        args.selector,
        args.keep_lines,
    )


def _write_wide_ranking_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dataset's rankingWide: both scores overall and for Classical, Bullet and Blitz."""
    jobs.load_wide_ranking_table(
        _build_source(spark, args),
        _build_dataset(args),
        args.iterations,
        args.keep_lines,
    )


def _write_graph_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dataset's verticesTable and edgesTable with the player graph of an archive."""
    jobs.load_graph_tables(
        FileArchive(spark, args.archive), args.selector, _build_dataset(args)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a data folder and replace the dataset's table of that name with its result."""
    _build_dataset(args).overwrite(
        args.query, QUERIES[args.query](spark, args.data_dir, **args.set)
    )


def _run_feed_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a table up to date with the live feed, resuming where the last run in that folder stopped."""
    extra_args = [raw_games(spark, args.data_dir)] if args.job == "ranking" else []
    job = _FEED_JOBS[args.job](spark, args.folder, *extra_args)
    read_stream = pgn_files_stream if args.job == "uploads" else game_feed_stream
    job.follow(read_stream(spark, args.data_dir, args.files_per_batch), args.every)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "games-table": (
        _write_games_table,
        "archive dataset --source --keep-lines --format --option",
    ),
    "games-csv": (_write_games_csv, "archive folder --source --keep-lines"),
    "ranking-table": (
        _write_ranking_table,
        "archive iterations selector dataset --source --keep-lines --format --option",
    ),
    "ranking-csv": (
        _write_ranking_csv,
        "archive folder --iterations --selector --source --keep-lines",
    ),
    "wide-ranking-table": (
        _write_wide_ranking_table,
        "archive dataset --iterations --source --keep-lines --format --option",
    ),
    "graph-tables": (_write_graph_tables, "archive selector dataset --format --option"),
    "query": (_run_query, "query data_dir dataset --set --format --option"),
    "follow": (_run_feed_job, "job data_dir folder --every --files-per-batch"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gamerank", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, set=[])
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="Print every query with what it returns.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Missing or invalid arguments exit with status 2 before Spark is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query":
        try:
            args.set = parse_arguments(args.query, dict(args.set))
        except ValueError as error:
            parser.error(str(error))
    spark = get_session(f"gamerank {args.command}")
    if _is_input_inside_output(spark, args):
        parser.error(
            "the output folder holds the input, which writing to it could destroy"
        )
    args.run(spark, args)
