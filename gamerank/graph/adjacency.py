"""Shared helpers for iterative graph jobs: message passing over cached, pre-partitioned edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from gamerank.graph.blocks import PackedAdjacency
from gamerank.graph.model import PlayerGraph
from gamerank.plans.scratch import MaterializedFrame, ensure_materialized, materialize
from gamerank.plans.skew import Salting, choose_partition_count
from gamerank.session import job_settings, bind_to_job_session

# Number of steps to run as one Spark query before materializing the state to truncate its lineage.
STEPS_PER_CHECKPOINT = 5

_ITERATION_SETTINGS = {
    # Omit the stage ID from generated class names so that all steps reuse one compiled, JIT-warmed class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Edge columns are hashes and floating-point weights, which do not benefit from cache compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class Adjacency:
    """Edges partitioned by source. A hub's edges are salted across partitions, and its value is replicated to each."""

    edges: DataFrame
    salting: Salting

    def send(self, values: DataFrame) -> DataFrame:
        """Inner join the edges to the vertex `values` on `src` = `id`."""
        return self.salting.join(
            self.edges, values.withColumnRenamed("id", "src"), hint="shuffle_hash"
        )

    def gather(
        self, values: DataFrame, *aggregates: Column, only: Column | None = None
    ) -> DataFrame:
        """Send `values` along the edges, optionally filter by `only`, and aggregate by destination vertex `id`."""
        messages = self.send(values) if only is None else self.send(values).where(only)
        return messages.groupBy(col("dst").alias("id")).agg(*aggregates)


def _normalize_edge_weights(
    adjacency: Adjacency, edges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    totals = edges.groupBy(col("src").alias("id")).agg(
        *(F.sum(c).alias(f"{c}_total") for c in columns)
    )
    normalized_weights = {
        c: coalesce(try_divide(c, f"{c}_total"), lit(0.0)) for c in columns
    }
    return (
        adjacency.send(totals)
        .withColumns(normalized_weights)
        .select(*adjacency.edges.columns)
    )


def _partition_by_source(
    edges: MaterializedFrame, num_partitions: int, shares: Sequence[str]
) -> Adjacency:
    salting = Salting(edges.frame, ["src"], edges.rows)
    partitioned = Adjacency(
        salting.spread(edges.frame).repartition(num_partitions, *salting.join_keys),
        salting,
    )
    return (
        Adjacency(_normalize_edge_weights(partitioned, edges.frame, shares), salting)
        if shares
        else partitioned
    )


@contextmanager
def open_adjacency(
    edges: DataFrame | MaterializedFrame,
    shares: Sequence[str] = (),
    packed: bool = False,
) -> Iterator[Adjacency | PackedAdjacency]:
    """Shuffle distinct (`src`, `dst`) edges once and cache them for the duration of a `with` block.

    Lost partitions are recomputed from the materialized edges. Each weight column in `shares` is normalized by
    its total per source. DataFrames materialized inside the block use the same shuffle partition count as the
    edges, so per-vertex aggregates are already co-partitioned for the next step.

    `packed` edges are more expensive to build but much cheaper per step. They do not support `shares`.
    """
    if packed and shares:
        raise ValueError("packed edges have no shares")
    materialized = ensure_materialized(edges)
    spark = materialized.frame.sparkSession
    num_partitions = choose_partition_count(materialized)
    with job_settings(
        spark,
        {**_ITERATION_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        adjacency = (
            PackedAdjacency.of(materialized)
            if packed
            else _partition_by_source(materialized, num_partitions, shares)
        )
        try:
            # Populate the cache eagerly so that the steps of the first query do not all compute it concurrently.
            bind_to_job_session(adjacency.edges).persist().write.format("noop").mode(
                "overwrite"
            ).save()
            yield adjacency
        finally:
            adjacency.edges.unpersist()


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop for each vertex, with nulls in all other columns.

    A vertex then receives its own value along with its neighbours', so a step needs no second join and
    references the previous state only once, which keeps the plan size linear in the number of steps.
    """
    self_loops = vertices.select(col("id").alias("src"), col("id").alias("dst"))
    return edges.unionByName(self_loops, allowMissingColumns=True)


def is_self_loop() -> Column:
    """Check whether an edge has the same source and destination."""
    return col("src") == col("dst")


def rivalries_with_self_loops(graph: PlayerGraph) -> DataFrame:
    """Return the rivalry edges between distinct players, plus one self-loop per vertex."""
    return with_self_loops(graph.rivalries().where(~is_self_loop()), graph.vertices)


def self_loop_value(column: str) -> Column:
    """Return a `gather` aggregate that selects the vertex's own value from its self-loop."""
    return F.min(when(is_self_loop(), col(column)))


def apply_steps(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    times: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Apply `step` to the state the given number of times, in a single query plan."""
    for _ in range(times):
        state = step(state)
    return state


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    shortcut: Callable[[MaterializedFrame], DataFrame] | None = None,
) -> MaterializedFrame:
    """Repeat `step` until no row of the state is flagged as `changed`. There is no iteration limit.

    If given, `shortcut` is applied after each unconverged checkpoint to advance the state further.
    """
    while True:
        checkpoint = materialize(
            apply_steps(step, state), {"changed": count_if("changed")}
        )
        if not checkpoint.metrics["changed"]:
            return checkpoint
        state = shortcut(checkpoint) if shortcut else checkpoint.frame
