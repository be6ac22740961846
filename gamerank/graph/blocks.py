"""Block-partitioned, array-backed edges for graph jobs that run dozens of supersteps.

Vertices are hash-partitioned into blocks, and each block holds all incoming edges of its vertices. A superstep is one
shuffle and one cogroup. Each value is sent once to every block that needs it, in a packed numeric array whose order is
known to both sender and receiver. This shuffles far fewer bytes than one row per edge. A hub adds only a few numbers
per opponent to its block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from gamerank.plans.packing import (
    Arrays,
    to_numpy_arrays,
    pack,
    register_pickle_by_value,
    unpack,
)
from gamerank.plans.scratch import MaterializedFrame
from gamerank.plans.skew import estimate_usable_cores

register_pickle_by_value(__name__)

_EDGES_PER_BLOCK = 4_000_000
_MESSAGE_SCHEMA = pa.schema(
    [("block", pa.int32()), ("sender", pa.int32()), ("data", pa.binary())]
)
_MESSAGE_DDL = "block int, sender int, data binary"
# Sentinel sender IDs for state a block retains for its next step, and for columns passed directly to the last step.
_KEPT, _CARRIED = -1, -2


class Block:
    """Task-local view of a block: vertex `ids` and their incoming `edges`, sorted by `dst` (an index into `ids`)."""

    def __init__(self, layout: Arrays):
        self.ids = layout["_ids"]
        self.edges = {name: layout[name] for name in layout if not name.startswith("_")}

    def total(self, edge_values: np.ndarray | None = None) -> np.ndarray:
        """Sum `edge_values` over each vertex's incoming edges, or return the in-degrees if omitted."""
        return np.bincount(self.edges["dst"], edge_values, len(self.ids))


# Both map a block and its vertex state to (state to retain, values to send). A step also receives per-edge messages.
InitFunction = Callable[[Block, Arrays], tuple[Arrays, Arrays]]
StepFunction = Callable[[Block, Arrays, Arrays], tuple[Arrays, Arrays]]


def make_column_sender(*columns: str, keep: bool = True) -> InitFunction:
    """Build an init function that sends the given state columns unchanged, and retains the state if `keep` is set."""
    return lambda _, state: (
        state if keep else {},
        {column: state[column] for column in columns},
    )


def _build_message_table(rows: Sequence[tuple[int, int, Arrays]]) -> pa.Table:
    block_ids, senders, payloads = zip(*rows)
    return pa.table(
        [list(block_ids), list(senders), list(map(pack, payloads))],
        schema=_MESSAGE_SCHEMA,
    )


def _build_block_layout(blocks: int, arriving: pa.Table, leaving: pa.Table) -> pa.Table:
    """Build a block's layout: its edges, each edge's index into the received values, and its outgoing routing table."""
    edges = to_numpy_arrays(
        arriving.drop_columns("block").sort_by(
            [("dst", "ascending"), ("src", "ascending")]
        )
    )
    src = edges.pop("src")
    dst = edges.pop("dst")
    senders = leaving["src"].to_numpy()
    ids, vertex_index = np.unique(np.r_[dst, senders], return_inverse=True)
    source_ids, source_index = np.unique(src, return_inverse=True)
    # Received values are ordered by sender block, then by vertex ID.
    inbox_index = np.argsort(np.argsort(source_ids % blocks, kind="stable")).astype(
        np.int32
    )
    routes = np.sort(
        leaving["peer"].to_numpy().astype(np.int64) * len(ids)
        + vertex_index[len(dst) :]
    )
    peer, send_index = np.divmod(routes[np.diff(routes, prepend=-1) > 0], len(ids))
    edges |= {
        "dst": vertex_index[: len(dst)].astype(np.int32),
        "is_loop": src == dst,
        "_heard_at": inbox_index[source_index],
    }
    vertices = {
        "_ids": ids,
        "_routed": send_index.astype(np.int32),
        "_per_peer": np.bincount(peer, minlength=blocks),
    }
    return _build_message_table([(int(ids[0] % blocks), _KEPT, edges | vertices)])


def _route_messages(
    block_id: int, layout: Arrays, next_state: Arrays, outgoing: Arrays
) -> pa.Table:
    routes = enumerate(np.split(layout["_routed"], np.cumsum(layout["_per_peer"])))
    # A block always sends a message to itself, so its next step has the column names even with no incoming edges.
    routes = [(peer, route) for peer, route in routes if len(route) or peer == block_id]
    messages = [
        (peer, block_id, {name: values[route] for name, values in outgoing.items()})
        for peer, route in routes
    ]
    return _build_message_table([(block_id, _KEPT, next_state), *messages])


def _align_to_vertices(layout: Arrays, rows: pa.Table) -> Arrays:
    values = to_numpy_arrays(rows.sort_by("id"))
    ids = values.pop("id")
    has_edges = np.isin(ids, layout["_ids"], assume_unique=True)
    if not np.array_equal(ids[has_edges], layout["_ids"]):
        raise ValueError("a state needs exactly one row for each vertex with an edge")
    return {name: column[has_edges] for name, column in values.items()}


def _load(start: InitFunction, laid_out: pa.Table, state: pa.Table) -> pa.Table:
    if not laid_out.num_rows:
        return pa.table({})
    layout = unpack(laid_out["data"][0])
    next_state, outgoing = start(
        Block(layout), _align_to_vertices(layout, state.drop_columns("block"))
    )
    return _route_messages(laid_out["block"][0].as_py(), layout, next_state, outgoing)


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = to_numpy_arrays(pa.table(batch))
        block_ids = values.pop("block")
        for block_id in np.unique(block_ids).tolist():
            block_values = {
                name: column[block_ids == block_id] for name, column in values.items()
            }
            yield from _build_message_table(
                [(block_id, _CARRIED, block_values)]
            ).to_batches()


def _run_superstep(
    step: StepFunction, is_last: bool, laid_out: pa.Table, parcels: pa.Table
) -> pa.Table:
    if not laid_out.num_rows:
        return pa.table({})
    layout = unpack(laid_out["data"][0])
    payloads = list(map(unpack, parcels.sort_by("sender")["data"]))
    num_carried = parcels["sender"].to_pylist().count(_CARRIED)
    state, *inbox = payloads[num_carried:]
    if num_carried:
        state |= _align_to_vertices(
            layout, pa.concat_tables(map(pa.table, payloads[:num_carried]))
        )
    incoming = {
        name: np.concatenate([message[name] for message in inbox])[layout["_heard_at"]]
        for name in inbox[0]
    }
    next_state, outgoing = step(Block(layout), state, incoming)
    return (
        pa.table(next_state)
        if is_last
        else _route_messages(laid_out["block"][0].as_py(), layout, next_state, outgoing)
    )


def _block_id(column: str, blocks: int) -> Column:
    return pmod(column, lit(blocks)).cast("int")


def _partition_by_block(df: DataFrame, blocks: int) -> DataFrame:
    return df.repartitionById(blocks, "block")


def _cogroup_by_block(
    left: DataFrame, right: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    return (
        left.groupBy("block")
        .cogroup(right.groupBy("block"))
        .applyInArrow(lambda a, b: func(a, b), schema)
    )


@dataclass(frozen=True)
class PackedAdjacency:
    """Packed adjacency where `edges` has one row per block, each in its own partition."""

    edges: DataFrame
    blocks: int

    @classmethod
    def of(cls, edges: MaterializedFrame) -> PackedAdjacency:
        """Pack edges into blocks. Vertex IDs must be hashes, and all other columns numeric and non-null."""
        blocks = max(
            estimate_usable_cores(edges), math.ceil(edges.rows / _EDGES_PER_BLOCK)
        )
        in_edges = edges.frame.withColumn("block", _block_id("dst", blocks))
        out_edges = edges.frame.select(
            _block_id("src", blocks), "src", _block_id("dst", blocks)
        )
        partitioned_dfs = (
            _partition_by_block(df, blocks)
            for df in (in_edges, out_edges.toDF("block", "src", "peer"))
        )
        layouts = _cogroup_by_block(
            *partitioned_dfs, partial(_build_block_layout, blocks), _MESSAGE_DDL
        )
        return cls(
            _partition_by_block(layouts, blocks).sortWithinPartitions("block"), blocks
        )

    def run(
        self,
        state: DataFrame,
        start: InitFunction,
        steps: Sequence[StepFunction],
        schema: str,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Run the supersteps and return the state retained by the last one, as a DataFrame with `schema`.

        `state` has one row of numeric values per `id`. Its `carried` columns are passed directly to the last step
        in a single shuffle. Vertices with no edges are excluded.
        """
        state = state.withColumn("block", _block_id("id", self.blocks))
        messages = _cogroup_by_block(
            self.edges,
            _partition_by_block(state.drop(*carried), self.blocks),
            partial(_load, start),
            _MESSAGE_DDL,
        )
        for step in steps[:-1]:
            messages = _cogroup_by_block(
                self.edges,
                _partition_by_block(messages, self.blocks),
                partial(_run_superstep, step, False),
                _MESSAGE_DDL,
            )
        if carried:
            messages = messages.union(
                state.select("block", "id", *carried).mapInArrow(_carry, _MESSAGE_DDL)
            )
        return _cogroup_by_block(
            self.edges,
            _partition_by_block(messages, self.blocks),
            partial(_run_superstep, steps[-1], True),
            schema,
        )
