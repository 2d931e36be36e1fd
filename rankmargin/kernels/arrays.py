"""Conversions between Arrow columns and NumPy arrays, and batching of ragged groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Padded rows per batch of groups: amortizes NumPy's call overhead while still fitting in cache.
BATCH_ROWS = 8192


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column with ``width`` numbers per row to a read-only matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return to_vector(column.flatten()).reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_binary(array: np.ndarray) -> pa.Array:
    """Serialize an array to a single-row binary column, which Spark transfers without decoding."""
    return pa.array([array.tobytes()], pa.binary())


def from_binary(value: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(value.as_py(), dtype)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    limit: int,
    sizer: Callable[[pa.RecordBatch], int],
) -> Iterator[pa.Table]:
    """Combine batches sorted by ``key`` into tables of size about ``limit``, keeping keys whole."""
    buffer, size = [], 0
    for batch in batches:
        size += sizer(batch)
        keys = to_vector(batch[key])
        if size >= limit and (split_index := int(np.searchsorted(keys, keys[-1]))):
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer, size, batch = [], 0, batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def search_sorted_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's insertion index in ``sorted_ids`` and a mask of the ids that are present."""
    indices = np.searchsorted(sorted_ids, ids)
    is_present = indices < len(sorted_ids)
    is_present[is_present] = sorted_ids[indices[is_present]] == ids[is_present]
    return indices, is_present


def lookup_row_indices(
    sorted_ids: np.ndarray, batch: pa.RecordBatch | pa.Table, column: str
) -> np.ndarray:
    """Return the index in ``sorted_ids`` of each id in ``column``. Raise if any id is missing."""
    ids = to_vector(batch[column])
    indices, is_present = search_sorted_ids(sorted_ids, ids)
    if not is_present.all():
        raise ValueError(f"There is no vector for {column} {ids[~is_present][0]}")
    return indices


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(keys))


def batch_padded_groups(
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch groups of similar size so that NumPy calls can be vectorized across groups.

    Groups are consecutive runs of rows with lengths ``counts``. Each batch is a tuple of the group
    indices, a matrix of each group's row indices, and a mask that is false for padding.
    """
    starts = np.cumsum(counts) - counts
    size_buckets = np.ceil(2 * np.log2(counts))
    for bucket in np.unique(size_buckets):
        bucket_groups = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(counts[bucket_groups].max())
        batch_size = max(1, BATCH_ROWS // len(offsets))
        for start in range(0, len(bucket_groups), batch_size):
            groups = bucket_groups[start : start + batch_size]
            mask = offsets < counts[groups, None]
            yield groups, starts[groups, None] + offsets * mask, mask
