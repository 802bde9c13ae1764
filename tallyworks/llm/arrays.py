"""Ragged arrays in NumPy: flat values plus `offsets`, where segment i is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. For booleans, count the true values."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def segment_value_counts(
    values: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted `segment_id, value, count` per distinct value in each segment. Values must be in [0, 2**32)."""
    pairs, counts = np.unique(segment_ids << 32 | values, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `limit`. An item over the limit gets its own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over the unsigned 64-bit range using the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, which must not contain nulls."""
    return np.asarray(pc.list_flatten(lists)), sizes_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with one value per segment, holding its raw bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
