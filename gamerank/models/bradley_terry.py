"""Bradley-Terry player strengths, fitted to pairwise wins and losses (Bradley and Terry, 1952).

The log-strengths s minimize the sum over wins of ln(1 + exp(s(loser) - s(winner))) plus an L2 penalty of half
the sum of s squared. The optimizer is L-BFGS, preconditioned by each player's curvature. Its vectors are columns
of a player table, and only their inner products are collected to the driver (Chen, Wang and Zhou, "Large-scale
L-BFGS using MapReduce", 2014), so each step takes one pass over the player pairs.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, lit

from gamerank.graph.adjacency import is_self_loop, open_adjacency
from gamerank.graph.blocks import Block, PackedAdjacency, make_column_sender
from gamerank.graph.model import PlayerGraph
from gamerank.plans.packing import Arrays, register_pickle_by_value
from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize

register_pickle_by_value(__name__)

# L-BFGS history: the last three updates to s, most recent first, and the corresponding gradient differences.
_STEP_COLUMNS = ("step0", "step1", "step2")
_GRADIENT_DIFF_COLUMNS = ("turn0", "turn1", "turn2")
_GRADIENT_COLUMNS = ("gradient", *_GRADIENT_DIFF_COLUMNS)
# Stored in single precision: these affect only the search direction, not the loss or the convergence check.
_LBFGS_COLUMNS = ("curvature", *_STEP_COLUMNS, *_GRADIENT_DIFF_COLUMNS)
_POINT_SCHEMA = ", ".join(
    [
        "id bigint, s double, loss double, gradient double",
        *(f"{name} float" for name in _LBFGS_COLUMNS),
    ]
)

# A relative loss increase below this threshold is treated as floating-point noise.
_LOSS_TOLERANCE = 1e-12


def _compute_loss_terms(
    block: Block, own: Arrays, heard: Arrays
) -> tuple[Arrays, Arrays]:
    """Compute each player's loss term (the log loss of their wins plus their L2 penalty) and the loss derivatives."""
    # Edge results are from the source's perspective. The source is the opponent here, so swap won and lost.
    s = own["s"]
    won = block.edges["lost"]
    lost = block.edges["won"]
    log_odds = s[block.edges["dst"]] - heard["s"]
    log_loss = np.logaddexp(0.0, -log_odds)
    p_win = np.exp(-log_loss)
    p_lose = np.exp(-log_loss - log_odds)
    gradient = block.total(lost * p_win - won * p_lose) + s
    point = own | {
        "loss": block.total(won * log_loss) + s * s / 2,
        "gradient": gradient,
        "curvature": block.total((won + lost) * p_win * p_lose) + 1,
        "turn0": gradient - own["gradient"],
    }
    return {
        "id": block.ids,
        **point,
        **{name: point[name].astype(np.float32) for name in _LBFGS_COLUMNS},
    }, {}


class _LossEvaluator:
    """Evaluates the loss. A point is a materialized table of `id`, `s`, `gradient`, `curvature` and L-BFGS history."""

    def __init__(self, adjacency: PackedAdjacency):
        self._rivalries = adjacency
        vectors = {
            name: col(name).cast("double") for name in ("gradient", *_LBFGS_COLUMNS)
        }
        self._metrics = {
            "loss": F.sum("loss"),
            "steepest": F.max(F.abs("gradient")),
            **{
                f"mean {name}": avg(vectors[name] / vectors["curvature"])
                for name in _GRADIENT_COLUMNS
            },
            **{
                f"{a} {b}": F.sum(vectors[a] * vectors[b])
                for a, b in product(_STEP_COLUMNS, _GRADIENT_COLUMNS)
            },
            **{
                f"{a} {b}": F.sum(vectors[a] / vectors["curvature"] * vectors[b])
                for a, b in product(_GRADIENT_COLUMNS, _GRADIENT_DIFF_COLUMNS)
            },
        }

    def at_zero(self, players: MaterializedFrame) -> MaterializedFrame:
        """Evaluate the initial point, where every log-strength is zero."""
        zeros = (
            lit(0.0).alias(column)
            for column in ("s", *_STEP_COLUMNS, *_GRADIENT_COLUMNS)
        )
        return self.after(players.select("id", *zeros), lit(0.0))

    def after(self, point: MaterializedFrame, step: Column) -> MaterializedFrame:
        """Apply `step` to `point` and evaluate the resulting point."""
        shifted_history = (
            col(newer).alias(older)
            for columns in (_STEP_COLUMNS, _GRADIENT_DIFF_COLUMNS)
            for newer, older in zip(columns, columns[1:])
        )
        updated = point.frame.select(
            "id",
            (col("s") + step).alias("s"),
            step.alias("step0"),
            "gradient",
            *shifted_history,
        )
        history_columns = updated.drop("id", "s").columns
        return materialize(
            self._rivalries.run(
                updated,
                make_column_sender("s"),
                [_compute_loss_terms],
                _POINT_SCHEMA,
                carried=history_columns,
            ),
            self._metrics,
        )


def _linear_combination(weights: Mapping[str, float]) -> Column:
    return expr(
        " + ".join(f"{weight!r}D * {column}" for column, weight in weights.items())
        or "0D"
    )


def _search_direction(metrics: Mapping[str, float]) -> Column:
    """Compute the search direction from a point's metrics, using the L-BFGS two-loop recursion on column weights."""

    def dot(weights: Mapping[str, float], key_template: str) -> float:
        return sum(
            weight * metrics[key_template.format(column)]
            for column, weight in weights.items()
        )

    history = [
        (step, grad_diff)
        for step, grad_diff in zip(_STEP_COLUMNS, _GRADIENT_DIFF_COLUMNS)
        if metrics[f"{step} {grad_diff}"] > 0
    ]
    grad_weights = {"gradient": -1.0}
    step_weights = {}
    for step, grad_diff in history:
        grad_weights[grad_diff] = (
            -dot(grad_weights, step + " {}") / metrics[f"{step} {grad_diff}"]
        )
    for step, grad_diff in reversed(history):
        step_weights[step] = (
            -grad_weights[grad_diff]
            - dot(grad_weights | step_weights, "{} " + grad_diff)
            / metrics[f"{step} {grad_diff}"]
        )
    # The log-strengths sum to zero at the minimum, so mean-center each step to preserve that sum.
    return (
        _linear_combination(grad_weights) / col("curvature")
        - dot(grad_weights, "mean {}")
        + _linear_combination(step_weights)
    )


@frees_scratch
def fit_strengths(graph: PlayerGraph, tolerance: float = 0.019) -> DataFrame:
    """Fit the model and return each player's `strength`, `wins` and `losses`.

    The odds that A beats B are the ratio of A's strength to B's. The penalty makes the loss strongly convex, and
    the largest absolute gradient bounds the error of every log-strength. Fitting stops once that bound is within
    `tolerance`.
    """
    head_to_head = materialize(graph.rivalries())
    by_player = head_to_head.frame.groupBy(col("src").alias("id"))
    player_totals = materialize(
        by_player.agg(F.sum("won").alias("wins"), F.sum("lost").alias("losses"))
    )
    with open_adjacency(head_to_head.where(~is_self_loop()), packed=True) as adjacency:
        evaluator = _LossEvaluator(adjacency)
        point = evaluator.at_zero(player_totals)
        while point.rows and point.metrics["steepest"] > tolerance:
            step, max_loss = _search_direction(point.metrics), point.metrics["loss"] * (
                1 + _LOSS_TOLERANCE
            )
            while (candidate := evaluator.after(point, step)).metrics[
                "loss"
            ] > max_loss:
                step /= 2
            point = candidate

    fitted = graph.attach(
        player_totals.frame.join(point.frame.select("id", "s"), "id", "left")
    ).fillna(0)
    return fitted.select("name", exp("s").alias("strength"), "wins", "losses")
