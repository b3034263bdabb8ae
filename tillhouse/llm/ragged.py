"""Ragged arrays stored as flat values plus offsets: list ``i`` is ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def count_per_list(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the elements of each list for which ``mask`` is true."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and those differing from the previous in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal elements."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(offsets, values)


def concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate each range of ``lists`` delimited by ``offsets`` into one list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask`` back into their original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each list into one binary value, which avoids per-element overhead in Spark."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack(
    packed: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and offsets. Nulls are not supported."""
    packed = packed.cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(packed) + 1, packed.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert string or binary values to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
