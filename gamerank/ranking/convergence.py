"""Track PageRank convergence per iteration and compute converged rankings."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from gamerank.graph.adjacency import STEPS_PER_CHECKPOINT
from gamerank.graph.model import build_player_graph
from gamerank.graph.pagerank import (
    DAMPING,
    Walk,
    validate_iterations,
    open_flow,
    open_long_flow,
    normalize_scores,
    store_scores,
)
from gamerank.plans import files
from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize
from gamerank.schema import INNER_SCORE, OUTER_SCORE

# Score changes below this threshold are reported as zero.
_CONVERGENCE_TOLERANCE = 1e-7

_SCORE_COLUMNS = (INNER_SCORE, OUTER_SCORE)
# Scores oscillate in closed cycles of two or three players; six iterations is a multiple of both periods.
_ITERATIONS_PER_CHECKPOINT = 6
_CHECKPOINT_PREFIX = "lap-"


@frees_scratch
def trace_iterations(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Return the mean change, maximum change and maximum of the normalized strength scores per iteration."""
    validate_iterations(iterations)
    change_dfs = []
    with open_flow(build_player_graph(games), {"score": Walk(reverse=True)}) as flow:
        state = flow.start
        for start in range(1, iterations + 1, STEPS_PER_CHECKPOINT):
            batch = range(start, min(start + STEPS_PER_CHECKPOINT, iterations + 1))
            # Keep each player's recent scores as extra columns to compare them without a join.
            state = state.select(
                "id", "score", col("score").alias(f"after_{start - 1}")
            )
            for iteration in batch:
                state = flow.step(state).withColumn(f"after_{iteration}", col("score"))
            score_columns = {
                iteration: f"after_{iteration}" for iteration in (start - 1, *batch)
            }
            checkpoint = materialize(
                state, {column: avg(column) for column in score_columns.values()}
            )
            normalized = {
                n: col(column) / (checkpoint.metrics[column] or 1.0)
                for n, column in score_columns.items()
            }
            steps = (
                struct(lit(n), normalized[n], F.abs(normalized[n] - normalized[n - 1]))
                for n in batch
            )
            change_dfs.append(
                checkpoint.frame.select(
                    inline(array(*steps)).alias("round_no", "score", "change")
                )
            )
            state = checkpoint.frame

    changes = {"mean_change": avg("change"), "max_change": F.max("change")}
    metrics = (
        when(delta < _CONVERGENCE_TOLERANCE, 0.0).otherwise(delta).alias(name)
        for name, delta in changes.items()
    )
    return (
        reduce(DataFrame.union, change_dfs)
        .groupBy("round_no")
        .agg(*metrics, F.max("score").alias("top_score"))
    )


def _add_score_suffix(state: DataFrame, suffix: str) -> DataFrame:
    return state.withColumnsRenamed(
        {score: f"{score}_{suffix}" for score in _SCORE_COLUMNS}
    ).hint("shuffle_hash")


def _is_within(lap: MaterializedFrame, tolerance: float) -> bool:
    """Return whether every normalized score is guaranteed to be within `tolerance` of its converged value.

    A player's drift is their score change over a checkpoint interval, divided by the reset score for that interval.
    If all drifts lie between a and b, all scores lie between 1 - b and 1 - a times their converged values.
    """
    bounds = (
        (1 - lap.metrics[f"{score}_most"], 1 - lap.metrics[f"{score}_least"])
        for score in _SCORE_COLUMNS
    )
    return lap.rows == 0 or all(
        low > 0 and high / low <= 1 + tolerance for low, high in bounds
    )


def _list_checkpoints(games: DataFrame, progress_dir: str) -> list[int]:
    spark = games.sparkSession
    return [
        int(name.removeprefix(_CHECKPOINT_PREFIX))
        for name in files.list_names(spark, progress_dir)
        if name.startswith(_CHECKPOINT_PREFIX)
        and files.is_committed(spark, f"{progress_dir}/{name}")
    ]


@frees_scratch
def rank_until_settled(
    games: DataFrame, progress_dir: str, tolerance: float = 1e-3
) -> DataFrame:
    """Return each player's inner and outer scores, within a relative `tolerance` of their converged values.

    Scores are checkpointed to `progress_dir` every six iterations, and later runs resume from the latest
    checkpoint. Each run retains only its own last checkpoint. The convergence test holds for any initial
    scores, so checkpoints remain usable when the games change.

    Scores in closed components converge slowest, and their error decays at a known rate. Every other checkpoint
    therefore applies power extrapolation (Haveliwala, Kamvar, Klein, Manning and Golub, 2003).
    """
    if tolerance < 1e-9:
        raise ValueError("a tolerance below 1e-9 is lost in floating-point noise")

    def get_checkpoint_path(checkpoint_id: int) -> str:
        return f"{progress_dir}/{_CHECKPOINT_PREFIX}{checkpoint_id:06d}"

    decay = DAMPING**_ITERATIONS_PER_CHECKPOINT
    extrapolated, drift_range = {}, {}
    for score in _SCORE_COLUMNS:
        current = col(score)
        previous = col(f"{score}_before")
        extrapolated[score] = (current - decay * previous) / (1 - decay)
        drift = (current - previous) / col(f"{score}_reset")
        drift_range |= {f"{score}_least": F.min(drift), f"{score}_most": F.max(drift)}

    graph = build_player_graph(games)
    checkpoint_tracker = files.RunFolderTracker(games.sparkSession)
    with open_long_flow(graph, along=INNER_SCORE, against=OUTER_SCORE) as flow:
        zero_scores = graph.vertices.select(
            "id", *(lit(0.0).alias(score) for score in _SCORE_COLUMNS)
        )
        reset_scores = materialize(
            flow.run(zero_scores, _ITERATIONS_PER_CHECKPOINT)
        ).frame
        state, last_checkpoint_id = reset_scores, max(
            _list_checkpoints(games, progress_dir), default=0
        )
        if last_checkpoint_id:
            saved_scores = games.sparkSession.read.schema(state.schema).parquet(
                get_checkpoint_path(last_checkpoint_id)
            )
            state = (
                graph.vertices.select("id")
                .join(saved_scores, "id", "left")
                .fillna(1.0, list(_SCORE_COLUMNS))
            )
        for checkpoint_id in itertools.count(last_checkpoint_id + 1):
            joined = flow.run(state, _ITERATIONS_PER_CHECKPOINT).join(
                _add_score_suffix(state, "before"), "id"
            )
            checkpoint = materialize(
                joined.join(_add_score_suffix(reset_scores, "reset"), "id"),
                drift_range,
                get_checkpoint_path(checkpoint_id),
            )
            checkpoint_tracker.add(get_checkpoint_path(checkpoint_id))
            checkpoint_tracker.keep_only({get_checkpoint_path(checkpoint_id)})
            if _is_within(checkpoint, tolerance):
                return normalize_scores(
                    store_scores(graph, checkpoint.frame.select("id", *_SCORE_COLUMNS))
                ).drop("id")
            state = (
                checkpoint.frame.withColumns(extrapolated)
                if checkpoint_id % 2
                else checkpoint.frame
            ).select("id", *_SCORE_COLUMNS)
