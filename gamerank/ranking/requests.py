"""Validate and run batches of ranking requests: `request_id`, `iterations` and `on_event`, all raw user input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from gamerank.functions import tags
from gamerank.graph.model import build_player_graph
from gamerank.graph.pagerank import pagerank
from gamerank.ranking.scores import both_walks
from gamerank.schema import INNER_SCORE, OUTER_SCORE
from gamerank.sinks.datasets import Dataset, ranking_table_name

REJECTED_REQUESTS_TABLE = "rejectedRequests"
RUNS_TABLE = "runTables"

_RESULT_SCHEMA = f"iterations int, on_event string, name string, {INNER_SCORE} double, {OUTER_SCORE} double"
_RUNS_SCHEMA = "iterations int, on_event string, table_name string"
# Each run adds columns to a shared pass over the graph; this limits the row width.
_RUNS_PER_PASS = 12
# An empty prefix matches every category.
_ALL_CATEGORIES_PREFIX = ""


def with_rejection_reason(requests: DataFrame) -> DataFrame:
    """Add a `reason` column with each request's validation errors, or null if it is valid."""
    iterations = col("iterations")
    iterations_error = (
        when(iterations.isNull(), "iterations is missing")
        .when(
            ~iterations.rlike(r"\A\d{1,9}\z"),
            "iterations is not a number of one to nine digits",
        )
        .when(iterations.try_cast("int") < 1, "iterations is less than 1")
    )
    errors = concat_ws(
        "; ", iterations_error, when(col("on_event").isNull(), "on_event is missing")
    )
    return requests.withColumn("reason", nullif(errors, lit("")))


def run_requests(games: DataFrame, requests: DataFrame, dataset: Dataset) -> DataFrame:
    """Write one ranking table per distinct valid request and return the union of those tables.

    Invalid requests are written to a separate table with their reasons and do not fail the batch. `RUNS_TABLE`
    maps each run to its `table_name`, since not all arguments can appear verbatim in a table name.
    """
    validated = with_rejection_reason(requests)
    dataset.overwrite(
        REJECTED_REQUESTS_TABLE, validated.where(col("reason").isNotNull())
    )
    valid_requests = validated.where(col("reason").isNull()).select(
        col("iterations").try_cast("int"), "on_event"
    )
    # Safe to collect: these are job arguments, one pair per output table.
    runs = sorted(map(tuple, valid_requests.distinct().collect()))
    run_rows = [(*run, ranking_table_name(*run)) for run in runs]
    dataset.overwrite(
        RUNS_TABLE,
        games.sparkSession.createDataFrame(run_rows, _RUNS_SCHEMA).coalesce(1),
    )
    if not runs:
        return games.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    graph = build_player_graph(games, _ALL_CATEGORIES_PREFIX)
    tables = []
    for start in range(0, len(runs), _RUNS_PER_PASS):
        batch = {
            str(index): run
            for index, run in enumerate(runs[start : start + _RUNS_PER_PASS])
        }
        walks = {}
        for suffix, (iterations, selector) in batch.items():
            walks |= both_walks(iterations, tags.matches_selector(selector), suffix)
        scores = pagerank(graph, walks)
        for suffix, (iterations, selector) in batch.items():
            ranking = scores.select(
                "name", *(col(s + suffix).alias(s) for s in (INNER_SCORE, OUTER_SCORE))
            )
            table = dataset.overwrite(ranking_table_name(iterations, selector), ranking)
            tables.append(
                table.select(
                    lit(iterations).alias("iterations"),
                    lit(selector).alias("on_event"),
                    "*",
                )
            )
    return reduce(DataFrame.unionByName, tables)
