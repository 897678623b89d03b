"""Utilities for ragged arrays stored as flat values and offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def spans(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts[1:], len(is_run_start))[: len(starts)] - starts


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values without collisions."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its values and list lengths. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array from ``values``, split at the element ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column without nulls. Inverse of ``to_binary_array``."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to the rows of a zero-padded matrix.

    Rows are padded or truncated to ``width``, which defaults to the length of the longest list.
    """
    values, counts = flat(lists)
    values = values.to_numpy()
    padded_width = max(counts.max(initial=0), width or 0)
    matrix = np.zeros((len(counts), padded_width), values.dtype)
    matrix[np.arange(padded_width) < counts[:, None]] = values
    return matrix[:, :width]
