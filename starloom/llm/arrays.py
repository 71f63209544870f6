"""Helpers for the Arrow and NumPy arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into consecutive spans that cost at most ``budget``. A dearer element is a span of its own."""
    totals = np.concatenate([[0], np.cumsum(costs, dtype=np.int64)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + budget, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batch(texts: pa.Array, max_bytes: int = 6 << 20) -> Iterator[slice]:
    """Cut a batch of texts into spans small enough for working arrays many times their size."""
    return split_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run of equal keys."""
    changes = np.ones(len(keys), bool)
    changes[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(keys))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of lists without nulls, and the offsets at which the lists begin and end among them."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.concatenate(
        [[0], np.cumsum(lengths, dtype=np.int64)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
