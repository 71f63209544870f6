"""Inverted index that uses block-max WAND to retrieve every item whose query score meets a threshold.

Posting lists are split into blocks at shared item ID boundaries, and each block stores its maximum impact (Ding and
Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A query prunes blocks whose upper bound is below the threshold,
and WAND pivoting prunes items within the remaining blocks. Cursor updates are vectorized across many queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starloom.llm.arrays import concat_ranges, find_runs, split_by_budget

_CURSORS_AT_ONCE = 1 << 17
# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index over zero-based term and item IDs. An item's score is the sum of its query terms' impacts."""

    def __init__(
        self,
        term_ids: np.ndarray,
        item_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ) -> None:
        self._blocks = int(item_ids.max(initial=0)) // block_size + 1
        self._items = self._blocks * block_size
        order = np.lexsort((item_ids, term_ids))
        self._postings = (
            term_ids[order].astype(np.int64) * self._items + item_ids[order]
        )
        self._item = item_ids[order].astype(np.int64)
        self._impact = impacts[order]

        # A segment is the slice of a term's posting list that falls within one block.
        self._segment_start, segment_sizes = find_runs(self._postings // block_size)
        self._segment_stop = self._segment_start + segment_sizes
        self._segment_block = self._item[self._segment_start] // block_size
        self._segment_max = np.maximum.reduceat(self._impact, self._segment_start)
        self._segment_count = np.bincount(term_ids[order][self._segment_start])
        self._first_segment = np.cumsum(self._segment_count) - self._segment_count

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query_id, item_id, score)`` with a score of at least ``threshold``, which must be positive.

        ``query_ids`` and ``term_ids`` are parallel arrays of distinct (query, term) pairs, sorted by query ID.
        """
        starts, sizes = find_runs(query_ids)
        segment_counts = self._segment_count[term_ids]
        for batch in split_by_budget(
            np.add.reduceat(segment_counts, starts) + self._blocks, _CURSORS_AT_ONCE
        ):
            pairs = slice(starts[batch][0], starts[batch][-1] + sizes[batch][-1])
            segments = concat_ranges(
                self._first_segment[term_ids[pairs]], segment_counts[pairs]
            )
            # Group the segments by (query, block).
            group_ids = np.repeat(
                np.repeat(np.arange(len(sizes[batch])) * self._blocks, sizes[batch]),
                segment_counts[pairs],
            )
            group_ids += self._segment_block[segments]
            is_candidate = (
                np.bincount(group_ids, self._segment_max[segments])
                >= threshold - _ROUNDING_TOLERANCE
            )[group_ids]
            for hit_groups, item_ids, scores in self._wand(
                group_ids[is_candidate], segments[is_candidate], threshold
            ):
                yield from zip(
                    query_ids[starts[batch][hit_groups // self._blocks]].tolist(),
                    item_ids.tolist(),
                    scores.tolist(),
                )

    def _wand(
        self, group_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND with one cursor per segment until no (query, block) group has a pivot left."""
        cursors = self._segment_start[segments]
        while len(cursors):
            order = np.argsort(group_ids * self._items + self._item[cursors])
            group_ids = group_ids[order]
            segments = segments[order]
            cursors = cursors[order]
            item_ids, upper_bounds, (starts, sizes) = (
                self._item[cursors],
                self._segment_max[segments],
                find_runs(group_ids),
            )

            # The pivot is the first item at which the group's cumulative upper bound meets the threshold.
            cumulative_bounds = np.cumsum(upper_bounds)
            cumulative_bounds -= np.repeat(
                cumulative_bounds[starts] - upper_bounds[starts], sizes
            )
            pivots = np.minimum.reduceat(
                np.where(
                    cumulative_bounds >= threshold - _ROUNDING_TOLERANCE,
                    item_ids,
                    self._items,
                ),
                starts,
            )
            is_aligned = item_ids[starts] == pivots
            scores = np.add.reduceat(
                self._impact[cursors] * (item_ids == np.repeat(pivots, sizes)), starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield group_ids[starts][is_hit], pivots[is_hit], scores[is_hit]

            # Advance cursors past the pivot if it was scored; otherwise advance them to the pivot.
            skips = np.repeat(pivots + is_aligned, sizes) - item_ids
            to_advance = np.flatnonzero(skips > 0)
            cursors[to_advance] = np.searchsorted(
                self._postings, self._postings[cursors[to_advance]] + skips[to_advance]
            )
            is_active = cursors < self._segment_stop[segments]
            group_ids = group_ids[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]
