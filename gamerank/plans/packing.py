"""Serialize NumPy arrays into a single binary value to avoid Spark's per-row overhead."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Arrays = dict[str, np.ndarray]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def to_numpy_arrays(table: pa.Table) -> Arrays:
    """Convert an Arrow table to NumPy arrays keyed by column name. Columns must be numeric and non-null."""
    return {name: table[name].to_numpy() for name in table.column_names}


def pack(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize named arrays, which may differ in length, to an Arrow IPC stream."""
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(cell: pa.BinaryScalar) -> Arrays:
    """Deserialize a binary value produced by `pack` into read-only array views."""
    table = pa.ipc.open_stream(cell.as_py()).read_all()
    return {
        name: table[name][0].values.to_numpy(zero_copy_only=False)
        for name in table.column_names
    }
