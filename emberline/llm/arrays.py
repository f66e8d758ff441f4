"""Convert between Arrow and NumPy inside tasks without creating a Python object per element."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from inspect import signature

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def byte_lengths(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `to_list_array`, but store each list as raw bytes, which Spark copies as one value."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column; inverse of `to_binary_array`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def compress_integers(values: np.ndarray) -> bytes:
    """Compress uint32 values, splitting them into byte planes so small values compress well."""
    byte_planes = values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_integers(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`; a larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int
) -> pa.Array:
    """Apply `function` to `texts` in chunks of about `max_bytes` to limit memory usage."""
    chunks = bounded_slices(byte_lengths(texts) + 1, max_bytes)
    return pa.concat_arrays([function(texts[chunk]) for chunk in chunks])


def rebatch(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    max_size: int,
) -> Iterator[pa.Table]:
    """Regroup a task's rows into tables of at most `max_size`, ignoring input batch boundaries."""
    pending, sizes = [], np.empty(0, dtype=np.int64)
    for batch in batches:
        sizes = np.concatenate([sizes, get_row_sizes(batch)])
        table = pa.Table.from_batches([*pending, batch])
        *full_chunks, last_chunk = bounded_slices(sizes, max_size)
        yield from (table[chunk] for chunk in full_chunks)
        pending = table[last_chunk].to_batches()
        sizes = sizes[last_chunk]
    if pending:
        yield pa.Table.from_batches(pending)


def release_memory() -> None:
    """Return freed buffers to the OS; an idle worker would otherwise retain them."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which NumPy and the tokenizer also use.
    pa.system_memory_pool().release_unused()


def releasing(function: Callable) -> Callable:
    """Decorate a task function to run `release_memory` after each call."""

    @wraps(function)
    def wrapper(*args):
        result = function(*args)
        release_memory()
        return result

    wrapper.__signature__ = signature(function)
    return wrapper
