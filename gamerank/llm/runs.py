"""Vectorized operations on ragged arrays, stored as one flat array plus the `sizes` of its runs (segments)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Each varint byte has seven payload bits. The high bit is set if another byte follows.
_VARINT_PAYLOAD_BITS = 7
_VARINT_CONTINUATION_BIT = 1 << _VARINT_PAYLOAD_BITS
# 2**64 divided by the golden ratio. It is odd, so its powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = run_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segmented_cumsum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute cumulative sums that reset at the start of each run."""
    prefix_sums = np.concatenate(([0], np.cumsum(values)))
    return prefix_sums[1:] - np.repeat(prefix_sums[run_offsets(sizes)[:-1]], sizes)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of each span of unsigned hashes, using prefix sums."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive runs totalling at most `max_size`. An oversized run gets its own slice."""
    offsets, start = run_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize the raw bytes of each run as one Arrow binary value."""
    offsets = pa.array(run_offsets(sizes) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_binary` into values and run sizes."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


def encode_delta_varint(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each ascending run of non-negative integers as one binary value of varint deltas."""
    offsets = run_offsets(sizes)
    deltas = np.diff(values, prepend=0)
    run_starts = offsets[:-1][sizes > 0]
    deltas[run_starts] = values[run_starts]
    byte_widths = np.ones(len(deltas), np.int64)
    for shift in range(
        _VARINT_PAYLOAD_BITS,
        int(deltas.max(initial=0)).bit_length(),
        _VARINT_PAYLOAD_BITS,
    ):
        byte_widths += deltas >= 1 << shift
    byte_offsets = run_offsets(byte_widths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas >= _VARINT_CONTINUATION_BIT
        encoded[positions] = deltas.astype(np.uint8) | (
            has_more.view(np.uint8) << _VARINT_PAYLOAD_BITS
        )
        deltas = deltas[has_more] >> _VARINT_PAYLOAD_BITS
        positions = positions[has_more] + 1
    return to_binary(encoded, np.diff(byte_offsets[offsets]))


def decode_delta_varint(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_delta_varint` into values and run sizes."""
    encoded, byte_sizes = from_binary(column, np.uint8)
    last_byte_idx = np.flatnonzero(encoded < _VARINT_CONTINUATION_BIT)
    byte_widths = np.diff(last_byte_idx, prepend=-1)
    deltas = encoded[last_byte_idx].astype(np.int64)
    for i in range(1, byte_widths.max(initial=0)):
        pending = np.flatnonzero(byte_widths > i)
        deltas[pending] = (deltas[pending] << _VARINT_PAYLOAD_BITS) | (
            encoded[last_byte_idx[pending] - i] - _VARINT_CONTINUATION_BIT
        )
    sizes = np.diff(np.searchsorted(last_byte_idx, run_offsets(byte_sizes)))
    return segmented_cumsum(deltas, sizes), sizes
