"""Tests for scratch storage and for join and window skew handling when one key has a third of the rows."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    rank,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from gamerank.plans.ordering import OrderedGroups, with_preceding_row_count
from gamerank.plans.scratch import (
    CHECKPOINT_SETTING,
    MaterializedFrame,
    frees_scratch,
    new_scratch_path,
    scratch_scope,
    materialize,
)
from gamerank.plans.skew import lookup_join
from gamerank.session import job_settings, settings
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

_NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark) -> MaterializedFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return materialize(
        spark.range(_NUM_ROWS).select(
            key.alias("key"), "id", (xxhash64("id") % 100).alias("value")
        )
    )


@pytest.fixture
def fixed_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def _largest_task_share(df: DataFrame) -> float:
    partition_counts = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_counts.field("counts").to_pylist()) / _NUM_ROWS


def _local_path(materialized: MaterializedFrame) -> Path:
    return Path(urlparse(materialized.frame.inputFiles()[0]).path)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    outer_path = _local_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = _local_path(materialize(spark.range(3)))
    assert outer_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert outer_path.exists() and not scoped_path.exists()


def test_frees_scratch_keeps_result_and_deletes_intermediates(spark):
    intermediate_paths = []

    @frees_scratch
    def sum_ids(df: DataFrame) -> DataFrame:
        materialized = materialize(df)
        intermediate_paths.append(_local_path(materialized))
        return materialized.frame.agg(F.sum("id").alias("total"))

    assert_rows_equal(sum_ids(spark.range(5)), [(10,)])
    assert not intermediate_paths[0].exists()


def test_scratch_falls_back_to_warehouse_without_checkpoint_dir(spark, tmp_path):
    context = SimpleNamespace(applicationId="another", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(urlparse(new_scratch_path(session, "table")).path).is_relative_to(
        tmp_path
    )


def test_job_settings_apply_to_materialization_without_changing_caller_session(spark):
    with job_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        materialized = materialize(spark.range(100).repartition("id"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert (
        len(materialized.frame.inputFiles()) == 3
        and materialized.frame.sparkSession is spark
    )


def test_lookup_join_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed
):
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), repeat(lit("x"), 100).alias("text")
    )
    assert "Broadcast" in get_executed_plan(lookup_join(skewed, lookup_df, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, fixed_partitions):
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert_rows_equal(
        joined_df, collect_rows(skewed.frame.join(lookup_df, "key", "left"))
    )
    assert _largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions_without_partition_skew(
    skewed, fixed_partitions, keys
):
    groups = OrderedGroups(skewed, keys, ["id"])
    window = Window.partitionBy(*keys).orderBy("id")
    running_df = groups.running(
        sums={"total": col("value")},
        maxima={"peak": col("value") * col("id")},
        nearby={"earlier": lag("value", 20).over(groups.window)},
    )
    expected_df = skewed.frame.select(
        "id",
        F.sum("value").over(window),
        F.max(col("value") * col("id")).over(window),
        lag("value", 20).over(window),
    )
    assert_rows_equal(
        running_df.select("id", "total", "peak", "earlier"), collect_rows(expected_df)
    )
    assert _largest_task_share(running_df) < 0.25


def test_preceding_row_count_matches_zero_based_rank_with_many_ties(
    skewed, either_size
):
    expected_df = skewed.frame.select("id", rank().over(Window.orderBy("key")) - 1)
    assert_rows_equal(
        with_preceding_row_count(skewed, [], ["key"]).select("id", "ahead"),
        collect_rows(expected_df),
    )
