"""Per-player graph cohesion metrics: triangle counts and k-core numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    posexplode,
    sequence,
    signum,
    size,
    some,
    try_divide,
    when,
)

from gamerank.graph.adjacency import (
    STEPS_PER_CHECKPOINT,
    is_self_loop,
    rivalries_with_self_loops,
    open_adjacency,
)
from gamerank.graph.blocks import Block, make_column_sender
from gamerank.graph.model import PlayerGraph
from gamerank.plans.packing import Arrays, register_pickle_by_value
from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize
from gamerank.plans.skew import RoleLookup, lookup_join

register_pickle_by_value(__name__)


@frees_scratch
def triangles(graph: PlayerGraph) -> DataFrame:
    """Compute each player's opponent count, triangle count, clustering coefficient and `circles`.

    `circles` counts directed 3-cycles: triangles in which each player has a winning record against the next.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. This bounds every out-degree,
    even for hubs, by sqrt(2 * edges), and finds each triangle exactly once by intersecting the adjacency
    lists of an edge's endpoints.
    """
    lead = signum(col("won") - col("lost")).cast("int")
    links = materialize(
        graph.rivalries()
        .where(~is_self_loop())
        .select("src", "dst", lead.alias("lead"))
    )
    degrees = materialize(
        links.frame.groupBy(col("src").alias("id")).agg(count("*").alias("opponents"))
    )
    oriented_edges = materialize(
        RoleLookup(links, ["src", "dst"])
        .attach(degrees, "id", "inner")
        .where(array("src_opponents", "src") < array("dst_opponents", "dst"))
        .select("src", "dst", "lead")
    )
    adjacency_lists = oriented_edges.frame.groupBy(col("src").alias("id")).agg(
        collect_list("dst").alias("linked"),
        collect_list(when(col("lead") > 0, col("dst"))).alias("leads"),
        collect_list(when(col("lead") < 0, col("dst"))).alias("trails"),
    )
    cycle_vertices = (
        when(col("lead") > 0, array_intersect("dst_leads", "src_trails"))
        .when(col("lead") < 0, array_intersect("src_leads", "dst_trails"))
        .otherwise(array())
    )
    edge_triangles = (
        RoleLookup(oriented_edges, ["src", "dst"])
        .attach(adjacency_lists, "id", "inner")
        .select(
            array("src", "dst").alias("ends"),
            array_intersect("src_linked", "dst_linked").alias("thirds"),
            cycle_vertices.alias("circling"),
        )
    )
    # Both endpoints belong to all of an edge's triangles; each common neighbour belongs to exactly one.
    triangle_vertices = edge_triangles.select(
        "*", posexplode(concat("ends", "thirds")).alias("corner", "id")
    )
    is_endpoint = col("corner") < 2
    in_cycle = array_contains("circling", col("id")).cast("int")
    counts = triangle_vertices.groupBy("id").agg(
        F.sum(when(is_endpoint, size("thirds")).otherwise(1)).alias("triangles"),
        F.sum(when(is_endpoint, size("circling")).otherwise(in_cycle)).alias("circles"),
    )
    neighbour_pairs = col("opponents") / 2 * (col("opponents") - 1)
    metrics = degrees.frame.join(counts, "id", "left").withColumn(
        "clustering", try_divide("triangles", neighbour_pairs)
    )
    return graph.attach(metrics).fillna(0)


def _h_indexes(block: Block, heard: np.ndarray) -> np.ndarray:
    """Compute each vertex's h-index: the largest h such that h neighbours have an estimate of at least h."""
    dst = block.edges["dst"]
    in_degrees = block.total()
    offset = dst.astype(np.int64) << 32
    estimates_desc = offset - np.sort(
        offset - np.where(block.edges["is_loop"], 0, heard)
    )
    rank = np.arange(len(dst)) - (np.cumsum(in_degrees) - in_degrees)[dst]
    return np.bincount(dst[estimates_desc > rank], minlength=len(in_degrees))


def _update_core_estimates(
    block: Block, own: Arrays, heard: Arrays
) -> tuple[Arrays, Arrays]:
    """Set each `core` estimate to the h-index of its neighbours'. Converged vertices have no self-loop and are skipped."""
    core = own["core"].astype(np.int32)
    active_indices = block.edges["dst"][block.edges["is_loop"]]
    core[active_indices] = _h_indexes(block, heard["core"])[active_indices]
    return {"core": core}, {"core": core}


def _report_core_estimates(
    block: Block, own: Arrays, heard: Arrays
) -> tuple[Arrays, Arrays]:
    """Update the active estimates once more and return each with its previous value (`was`) and in-degree (`links`)."""
    core = _h_indexes(block, heard["core"])
    in_degrees = block.total()
    report = {
        "id": block.ids,
        "core": core,
        "was": own["core"].astype(np.int64),
        "links": in_degrees,
    }
    return {name: values[in_degrees > 0] for name, values in report.items()}, {}


def _get_unconverged_levels(estimates: DataFrame) -> dict[int, int]:
    """Map each level k that an estimate just dropped below to the total in-degree of the players still at k.

    An h-index is at most sqrt(2 * edges), which bounds the number of levels collected to the driver.
    """
    is_current_level = col("level") == col("core")
    by_level = estimates.withColumn("level", explode(sequence("core", "was"))).groupBy(
        "level"
    )
    levels = by_level.agg(
        F.sum(when(is_current_level, col("links"))).alias("links"),
        some(~is_current_level).alias("is_open"),
    )
    return dict(
        levels.where("is_open AND links > 0").select("level", "links").collect()
    )


def _converge_levels(
    links: MaterializedFrame, state: DataFrame, converged: DataFrame
) -> tuple[MaterializedFrame, list[int]]:
    """Update the estimates until at most half of the edges point to players at unconverged levels."""
    steps = [
        *[_update_core_estimates] * (STEPS_PER_CHECKPOINT - 1),
        _report_core_estimates,
    ]
    schema = "id bigint, core bigint, was bigint, links bigint"
    with open_adjacency(links, packed=True) as adjacency:
        while True:
            full_state = (
                state.select("id", "core")
                .unionByName(converged)
                .withColumn("core", col("core").cast("int"))
            )
            estimates = materialize(
                adjacency.run(full_state, make_column_sender("core"), steps, schema)
            )
            state, active_levels = estimates.frame, _get_unconverged_levels(
                estimates.frame
            )
            if 2 * sum(active_levels.values()) <= links.rows:
                return estimates.select("id", "core"), list(active_levels)


@frees_scratch
def core_numbers(graph: PlayerGraph) -> DataFrame:
    """Compute each player's `core`: the largest k such that they belong to a subgraph with minimum degree k.

    Estimates start at the vertex degree and decrease to the h-index of the neighbours' estimates until
    convergence (Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition", 2013). Once a step
    drops no estimate below k, no later step will, so the players at that level have converged. Their incoming
    edges are pruned whenever they make up half of all edges, so no step processes more than twice the active edges.
    """
    links = materialize(rivalries_with_self_loops(graph).select("src", "dst"))
    degrees = links.frame.groupBy(col("src").alias("id")).agg(
        (count("*") - 1).alias("opponents")
    )
    converged = MaterializedFrame.empty(
        graph.sparkSession, "id bigint, core bigint"
    ).frame
    estimates, active_levels = _converge_levels(
        links, degrees.withColumnRenamed("opponents", "core"), converged
    )
    while active_levels:
        is_active = col("core").isin(active_levels)
        converged = converged.unionByName(estimates.frame.where(~is_active))
        active = estimates.where(is_active)
        links = materialize(
            lookup_join(links, active.select(col("id").alias("dst")), ["dst"], "inner")
        )
        source_ids = links.frame.select(col("src").alias("id")).distinct()
        converged_neighbours = materialize(
            converged.join(source_ids, "id", "left_semi")
        ).frame
        estimates, active_levels = _converge_levels(
            links, active.frame, converged_neighbours
        )
    cores = converged.unionByName(estimates.frame)
    return graph.attach(degrees.join(cores, "id")).select(
        "name", "opponents", col("core").cast("int")
    )
