"""Helpers for NumPy kernels that run on executors: Arrow conversion, grouping and aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

_INT64_END = 2**63


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the zero-based offsets of the list boundaries."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def iter_value_runs(column: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Iterate over ``(value, start, end)`` for each run of equal values in a non-empty column."""
    values = column.to_numpy()
    starts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
    return zip(values[starts].tolist(), starts, [*starts[1:], len(values)])


def _check_int64_overflow(estimates: np.ndarray) -> None:
    """Raise on int64 overflow, as Spark would. NumPy integers wrap around silently."""
    if np.abs(estimates).max(initial=0) >= _INT64_END:
        raise OverflowError("a score does not fit 64 bits")


def scale_lists(
    values: np.ndarray, offsets: np.ndarray, factors: pa.Array
) -> np.ndarray:
    """Multiply each integer list returned by :func:`flatten_lists` by its corresponding factor."""
    element_factors = np.repeat(factors.to_numpy(), np.diff(offsets))
    if int(values.max(initial=0)) * int(element_factors.max(initial=0)) >= _INT64_END:
        _check_int64_overflow(np.multiply(values, element_factors, dtype=np.float64))
    return values * element_factors


def sum_by_id(
    vectors: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum sparse integer vectors given as ``(ids, values)``, sorting the result by id. At least one must be non-empty."""
    ids, values = map(np.concatenate, zip(*vectors))
    order = ids.argsort()
    ids, values = ids[order], values[order]
    starts = np.concatenate([[True], ids[1:] != ids[:-1]]).nonzero()[0]
    if int(values.max()) * len(values) >= _INT64_END:
        _check_int64_overflow(np.add.reduceat(values, starts, dtype=np.float64))
    return ids[starts], np.add.reduceat(values, starts)


def argsort_descending(scores: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit integers in descending order."""
    sort_keys = (scores.max(initial=0) - scores).view(np.uint64)
    # Downcast because NumPy uses a linear-time radix sort for integers of up to 16 bits.
    return sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))).argsort(
        kind="stable"
    )


def group_row_indices(*keys: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct key combination, in key order."""
    order = np.lexsort(keys[::-1])
    if not len(order):
        return []
    is_boundary = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    return np.split(order, np.flatnonzero(is_boundary) + 1)


def lookup_indices(sorted_ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
    """Return the index of each query id in ``sorted_ids``, or -1 if it is missing."""
    if not len(sorted_ids):
        return np.full(len(query_ids), -1)
    index = sorted_ids[:-1].searchsorted(query_ids)
    return np.where(sorted_ids[index] == query_ids, index, -1)
