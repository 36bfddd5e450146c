"""Helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into slices with about `SLICE_BYTES` in the given string or binary column."""
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.system_memory_pool().release_unused()
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, stop in pairwise(
            run_bounds(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
        ):
            yield batch[start:stop]
        pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_byte_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each `[start, stop)` span. Spans may overlap."""
    raw = data.tobytes()
    return (
        raw[start:stop] for start, stop in zip(starts.data, stops.data, strict=True)
    )
