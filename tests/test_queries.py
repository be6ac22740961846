"""Tests that check each query against its reference SQL and on empty input tables."""

from __future__ import annotations

import re

import pytest

from gamerank.queries import sql
from gamerank.queries.catalog import QUERIES
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    run_sql,
    write_data_dir,
    written_plans,
)

# Reports that return a fixed number of rows regardless of the input.
_FIXED_ROW_COUNTS = {"games_column_profile": 13, "ranking_versus_rating": 3}


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    with written_plans() as plans:
        result_df = QUERIES[name](spark, data_dir)
    expected_columns, expected_rows = run_sql(data_dir, sql.load_statement(name))
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        "\n".join([*plans, get_executed_plan(result_df)]),
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_on_sample_data(spark, small_dir, name):
    _assert_query_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_on_edge_cases_with_large_input_plans(
    spark, awkward_dir, as_if_large, name
):
    _assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == _FIXED_ROW_COUNTS.get(
        name, 0
    )
