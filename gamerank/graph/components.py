"""Connected and strongly connected components of the player graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    inline,
    lit,
    struct,
    when,
)

from gamerank.graph.adjacency import (
    is_self_loop,
    rivalries_with_self_loops,
    open_adjacency,
    self_loop_value,
    apply_steps,
    iterate_until_converged,
)
from gamerank.graph.model import PlayerGraph
from gamerank.plans.scratch import MaterializedFrame, frees_scratch, materialize
from gamerank.plans.skew import RoleLookup, lookup_join, with_group_aggregates


def name_groups_by_min_member(
    vertices: DataFrame, labels: DataFrame, name_column: str, **aggregates: Column
) -> DataFrame:
    """Return each player with the smallest name, `members` count and `aggregates` of their label's group."""
    members = materialize(vertices.join(labels, "id"))
    aggregates = {name_column: F.min("name"), "members": count("*"), **aggregates}
    return with_group_aggregates(members, ["label"], aggregates).select(
        "name", *aggregates
    )


def _propagate_min_labels(edges: MaterializedFrame) -> MaterializedFrame:
    """Assign each vertex a connected component `label`. `edges` must be symmetric and include self-loops.

    Each vertex takes the smallest id within a few hops. Vertices with the same label are contracted, and the
    search recurses on the resulting graph. That is several times smaller, so even a long chain needs few passes.
    """
    initial_state = edges.frame.where(is_self_loop()).select(
        col("src").alias("id"), col("src").alias("label")
    )
    with open_adjacency(edges) as adjacency:
        labels = materialize(
            apply_steps(
                lambda state: adjacency.gather(state, F.min("label").alias("label")),
                initial_state,
            )
        )
        neighbor_labels = materialize(
            adjacency.send(labels.frame)
            .select("dst", "label")
            .distinct()
            .toDF("id", "other")
        )
    boundary_edges = lookup_join(neighbor_labels, labels, ["id"], "inner").where(
        col("label") != col("other")
    )
    # Each boundary edge connects two contracted vertices, which need their own self-loops.
    contracted_edges = materialize(
        boundary_edges.select("label", explode(array("label", "other")))
        .toDF("src", "dst")
        .distinct()
    )
    if not contracted_edges.rows:
        return labels
    parents = _propagate_min_labels(contracted_edges).select(
        col("id").alias("label"), col("label").alias("parent")
    )
    return materialize(
        lookup_join(labels, parents, ["label"]).select(
            "id", coalesce("parent", "label").alias("label")
        )
    )


def component_labels(edges: DataFrame) -> MaterializedFrame:
    """Return a connected component `label` for every `id` that appears as `src` or `dst` in `edges`."""
    endpoint_pairs = (("src", "dst"), ("dst", "src"), ("src", "src"), ("dst", "dst"))
    expanded_edges = inline(
        array(
            *(
                struct(col(src).alias("src"), col(dst).alias("dst"))
                for src, dst in endpoint_pairs
            )
        )
    )
    return _propagate_min_labels(materialize(edges.select(expanded_edges).distinct()))


@frees_scratch
def connected_components(graph: PlayerGraph) -> DataFrame:
    """Return each player's connected component, ignoring edge direction."""
    labels = _propagate_min_labels(
        materialize(rivalries_with_self_loops(graph).select("src", "dst"))
    )
    return name_groups_by_min_member(graph.vertices, labels.frame, "component")


def _pointer_jump(state: MaterializedFrame) -> DataFrame:
    """Shortcut long paths by replacing each `upstream` and `downstream` pointer with its target's pointer."""
    pointers = ("upstream", "downstream")
    joined = RoleLookup(state, pointers).attach(state.select("id", *pointers), "id")
    return joined.withColumns(
        {pointer: col(f"{pointer}_{pointer}") for pointer in pointers}
    ).select(*state.frame.columns)


def _propagate_reachability(edges: MaterializedFrame) -> MaterializedFrame:
    """Find the smallest id `upstream` and `downstream` of each vertex, including the vertex itself.

    `fed` and `drained` start as true and become false once all incoming or all outgoing paths, respectively,
    are known to terminate, which proves that the vertex is not on a cycle.
    """
    forward = col("won") > 0
    backward = col("lost") > 0
    upstream = F.min(when(is_self_loop() | forward, col("upstream")))
    downstream = F.min(when(is_self_loop() | backward, col("downstream")))
    aggregates = (
        upstream.alias("upstream"),
        downstream.alias("downstream"),
        (count_if(forward & col("fed")) > 0).alias("fed"),
        (count_if(backward & col("drained")) > 0).alias("drained"),
        (
            (upstream < self_loop_value("upstream"))
            | (downstream < self_loop_value("downstream"))
        ).alias("changed"),
    )
    initial_state = edges.frame.where(is_self_loop()).select(
        *(col("src").alias(column) for column in ("id", "upstream", "downstream")),
        *(lit(True).alias(column) for column in ("fed", "drained")),
    )
    with open_adjacency(edges) as adjacency:
        return iterate_until_converged(
            initial_state,
            lambda state: adjacency.gather(state, *aggregates),
            _pointer_jump,
        )


def strong_component_labels(edges: MaterializedFrame) -> DataFrame:
    """Assign a strongly connected component `label` to each vertex of `rivalries_with_self_loops`.

    A vertex with the same upstream and downstream id belongs to that id's component, and a vertex on no cycle
    is a singleton component. Members of a component share both ids, so edges whose endpoints differ are
    dropped, and the search repeats on the shrinking remainder.
    """
    on_cycle = col("fed") & col("drained")
    label = when(~on_cycle, col("id")).when(
        col("upstream") == col("downstream"), col("upstream")
    )
    endpoints_match = array("src_upstream", "src_downstream") == array(
        "dst_upstream", "dst_downstream"
    )
    label_dfs = []
    while edges.rows or not label_dfs:
        reachability = _propagate_reachability(edges)
        label_dfs.append(reachability.frame.select("id", label.alias("label")).dropna())
        unlabeled = reachability.where(label.isNull()).select(
            "id", "upstream", "downstream"
        )
        remaining_edges = RoleLookup(edges, ["src", "dst"]).attach(
            unlabeled, "id", "inner"
        )
        edges = materialize(
            remaining_edges.where(endpoints_match).select(*edges.frame.columns)
        )
    return reduce(DataFrame.unionByName, label_dfs)


@frees_scratch
def mutual_win_groups(graph: PlayerGraph) -> DataFrame:
    """Return the strongly connected components: groups whose members all reach each other through wins.

    A group is `unbeaten` if no member ever lost to an outsider; such a group is a rank sink for strength score.
    """
    edges = materialize(rivalries_with_self_loops(graph))
    labels = materialize(strong_component_labels(edges))
    # Each player receives their own label via the self-loop and the winner's label via each loss.
    losses = edges.where(is_self_loop() | (col("won") > 0)).select(
        col("src").alias("id"), "src", "dst"
    )
    loss_summary = (
        lookup_join(losses, labels, ["id"], "inner")
        .groupBy(col("dst").alias("id"))
        .agg(
            self_loop_value("label").alias("label"),
            (F.min("label") == F.max("label")).alias("lost_only_within"),
        )
    )
    return name_groups_by_min_member(
        graph.vertices, loss_summary, "group_name", unbeaten=every("lost_only_within")
    )
