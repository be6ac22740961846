"""PageRank on the player graph.

Scores start at 1, and each iteration sets

    score(v) = 0.15 + 0.85 * sum of score(u) / outdegree(u) over edges u -> v

Parallel edges each count, and dangling vertices (no outgoing edges) do not redistribute their score. Scores
are normalized once at the end to a mean of 1. Multiple rankings are computed together as columns, so both
directions and every category share one join and one shuffle per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit

from gamerank.graph.adjacency import (
    STEPS_PER_CHECKPOINT,
    Adjacency,
    open_adjacency,
    self_loop_value,
    with_self_loops,
)
from gamerank.graph.blocks import Block, PackedAdjacency
from gamerank.graph.model import PlayerGraph, sum_by_pair
from gamerank.plans.packing import Arrays, register_pickle_by_value
from gamerank.plans.scratch import (
    MaterializedFrame,
    new_scratch_path,
    scratch_scope,
    materialize,
)
from gamerank.plans.skew import with_group_aggregates

register_pickle_by_value(__name__)

RESET_PROBABILITY = 0.15
DAMPING = 0.85
DEFAULT_ITERATIONS = 5

# Relative score changes up to this size are floating-point noise from summing in a different order.
_CONVERGENCE_TOLERANCE = 1e-13


def validate_iterations(iterations: object) -> None:
    """Raise ValueError unless `iterations` is a positive integer."""
    if (
        isinstance(iterations, bool)
        or not isinstance(iterations, int)
        or iterations < 1
    ):
        raise ValueError(
            f"iterations must be a positive whole number, not {iterations!r}"
        )


@dataclass(frozen=True, eq=False)
class Walk:
    """Configuration of one ranking: iteration count, edge direction and edge weight.

    `weight` is an expression over the edge columns; a boolean expression counts the matching edges.
    """

    iterations: int = DEFAULT_ITERATIONS
    reverse: bool = False
    weight: Column | None = None

    def __post_init__(self) -> None:
        validate_iterations(self.iterations)


class PageRankStep:
    """The iteration step for multiple walks over one graph. The state has an `id` and one score column per walk."""

    def __init__(self, adjacency: Adjacency, start: DataFrame):
        self._adjacency, self.start = adjacency, start
        self._scores = {
            name: (
                RESET_PROBABILITY * F.sum("restart")
                + DAMPING * F.sum(col(f"{name}_share") * col(name))
            ).alias(name)
            for name in start.drop("id").columns
        }

    def step(self, state: DataFrame, pending_walks: Sequence[str] = ()) -> DataFrame:
        """Run one iteration. `pending_walks` keep their initial scores; non-score columns pass through."""
        scores = self._scores | {
            name: F.sum("restart").alias(name) for name in pending_walks
        }
        passthrough_columns = (
            self_loop_value(column).alias(column)
            for column in state.columns
            if column not in ("id", *scores)
        )
        return self._adjacency.gather(state, *scores.values(), *passthrough_columns)


@contextmanager
def open_flow(
    graph: PlayerGraph, walks: Mapping[str, Walk], restart: Column | None = None
) -> Iterator[PageRankStep]:
    """Merge parallel edges in each direction the walks use, and yield a `PageRankStep` over them.

    `restart` is an expression over the vertex columns that sets each player's initial score and scales the
    reset term. It defaults to 1.
    """
    restart = lit(1.0) if restart is None else restart.cast("double")
    forward_weights, reverse_weights = {}, {}
    for name, walk in walks.items():
        weight = lit(1.0) if walk.weight is None else walk.weight.cast("double")
        (reverse_weights if walk.reverse else forward_weights)[f"{name}_share"] = weight
    share_columns = [*forward_weights, *reverse_weights]
    edges = sum_by_pair(graph.edges, forward_weights, reverse_weights).where(
        greatest(lit(0.0), *share_columns) > 0
    )
    # A zero-weight self-loop carries each vertex's reset term, even if it has no incoming edges.
    self_loops = graph.vertices.select(
        col("id").alias("src"), col("id").alias("dst"), restart.alias("restart")
    )
    with open_adjacency(
        edges.unionByName(self_loops, allowMissingColumns=True), share_columns
    ) as adjacency:
        yield PageRankStep(
            adjacency,
            graph.vertices.select("id", *(restart.alias(name) for name in walks)),
        )


# Maps each score to the `rivalries` columns that hold its (incoming, outgoing) edge counts.
_EdgeCountColumns = Mapping[str, tuple[str, str]]


def _divide_by_out_degree(
    counts: _EdgeCountColumns, block: Block, values: Arrays
) -> Arrays:
    return {
        name: values[name] / np.maximum(block.total(block.edges[out_column]), 1)
        for name, (_, out_column) in counts.items()
    }


def _send_scores(
    counts: _EdgeCountColumns, block: Block, scores: Arrays
) -> tuple[Arrays, Arrays]:
    return scores, _divide_by_out_degree(counts, block, scores)


def _propagate_deltas(
    counts: _EdgeCountColumns,
    is_first: bool,
    is_last: bool,
    block: Block,
    before: Arrays,
    heard: Arrays,
) -> tuple[Arrays, Arrays]:
    """Run one iteration of a batch. The first receives full scores; later ones receive only deltas."""
    deltas = {
        name: DAMPING * block.total(block.edges[in_column] * heard[name])
        for name, (in_column, _) in counts.items()
    }
    if is_first:
        deltas = {
            name: RESET_PROBABILITY + incoming - before[name]
            for name, incoming in deltas.items()
        }
    scores = {name: before[name] + delta for name, delta in deltas.items()}
    if is_last:
        return {"id": block.ids, **scores}, {}
    return scores, {
        name: share.astype(np.float32)
        for name, share in _divide_by_out_degree(counts, block, deltas).items()
    }


class DeltaPageRank:
    """Delta-based PageRank for long runs of a forward (`along`) and a reverse (`against`) walk.

    The state has an `id` and both scores. Deltas are sent in single precision. Their rounding error shrinks
    with them, because each `run` starts by sending the full scores.
    """

    def __init__(self, adjacency: PackedAdjacency, along: str, against: str):
        self._rivalries = adjacency
        self._counts = {along: ("won", "lost"), against: ("lost", "won")}
        self._schema = f"id bigint, {along} double, {against} double"

    def run(self, state: DataFrame, iterations: int) -> DataFrame:
        """Advance the state by `iterations` iterations in a single query."""
        steps = [
            partial(_propagate_deltas, self._counts, i == 0, i == iterations - 1)
            for i in range(iterations)
        ]
        return self._rivalries.run(
            state, partial(_send_scores, self._counts), steps, self._schema
        )


@contextmanager
def open_long_flow(
    graph: PlayerGraph, along: str, against: str
) -> Iterator[DeltaPageRank]:
    """Merge parallel edges and pack them for dozens of iterations. Zero-weight self-loops retain every vertex."""
    with open_adjacency(
        with_self_loops(graph.rivalries(), graph.vertices).fillna(0), packed=True
    ) as adjacency:
        yield DeltaPageRank(adjacency, along, against)


def store_scores(
    graph: PlayerGraph, state: DataFrame, path: str | None = None
) -> MaterializedFrame:
    """Materialize the vertices with their unnormalized scores, recording each score's total as a metric."""
    totals = {name: F.sum(name) for name in state.columns if name != "id"}
    return materialize(
        graph.vertices.join(state.hint("shuffle_hash"), "id"), totals, path
    )


def _step_and_check_convergence(
    pagerank_step: PageRankStep, state: DataFrame, pending_walks: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Run one iteration and return the materialized state and whether every score has converged."""
    score_columns = state.drop("id").columns
    next_state = pagerank_step.step(
        state.withColumns({f"{name}_before": col(name) for name in score_columns}),
        pending_walks,
    )
    changed_flags = (
        F.abs(col(name) - col(f"{name}_before")) > _CONVERGENCE_TOLERANCE * col(name)
        for name in score_columns
    )
    materialized = materialize(
        next_state, {"moved": count_if(greatest(lit(False), *changed_flags))}
    )
    return (
        materialized.frame.select("id", *score_columns),
        not materialized.metrics["moved"],
    )


def run_walks(
    graph: PlayerGraph, walks: Mapping[str, Walk], restart: Column | None = None
) -> MaterializedFrame:
    """Run each walk for its configured iterations and materialize the result with `store_scores`.

    Iterations are skipped only after a fixed point is detected, since they would produce the same scores.
    """
    steps_left, steps_since_checkpoint = (
        max(walk.iterations for walk in walks.values()),
        0,
    )
    result_path = new_scratch_path(graph.sparkSession, "scores")
    with scratch_scope(graph.sparkSession), open_flow(
        graph, walks, restart
    ) as pagerank_step:
        state = pagerank_step.start
        while steps_left:
            # Shorter walks start later, so that all of them finish on the last step.
            pending_walks = [
                name for name, walk in walks.items() if walk.iterations < steps_left
            ]
            steps_left, steps_since_checkpoint = (
                steps_left - 1,
                (steps_since_checkpoint + 1) % STEPS_PER_CHECKPOINT,
            )
            if steps_since_checkpoint or not steps_left:
                state = pagerank_step.step(state, pending_walks)
                continue
            state, converged = _step_and_check_convergence(
                pagerank_step, state, pending_walks
            )
            if converged:
                steps_left = max(
                    (walks[name].iterations for name in pending_walks), default=0
                )
        return store_scores(graph, state, result_path)


def normalize_scores(
    scores: MaterializedFrame, total: float | None = None
) -> DataFrame:
    """Scale each score column from `store_scores` to sum to `total`, which defaults to the number of players."""
    total = scores.rows if total is None else total
    factors = {
        name: total / current_total if current_total else 1.0
        for name, current_total in scores.metrics.items()
    }
    return scores.frame.withColumns(
        {name: col(name) * factor for name, factor in factors.items()}
    )


def pagerank(
    graph: PlayerGraph, walks: Mapping[str, Walk], by: Sequence[str] = ()
) -> DataFrame:
    """Return the vertices with one score column per walk, normalized to a mean of 1 overall or per `by` group."""
    scores = run_walks(graph, walks)
    if not by:
        return normalize_scores(scores)
    means = {f"{name}_mean": avg(name) for name in walks}
    normalized = {name: col(name) / col(f"{name}_mean") for name in walks}
    return with_group_aggregates(scores, by, means).withColumns(normalized).drop(*means)
