"""Executor-side step of ``announced``: find coverage gaps in one week of a dense timeline in O(n log n)."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa


class _CoverageSegmentTree:
    """A segment tree of counts that tracks which cells are covered as ranges are added and removed."""

    def __init__(self, num_cells: int):
        self._first_leaf = 1 << num_cells.bit_length()
        self._ranges = [0] * (2 * self._first_leaf)
        self._is_full = [False] * (4 * self._first_leaf)

    def change(self, begin: int, end: int, delta: int) -> None:
        """Add the cell range ``[begin, end)`` if ``delta`` is 1, or remove it if ``delta`` is -1."""
        self._change(begin, end, delta, 1, 0, self._first_leaf)

    def first_free(self, cell: int) -> int:
        """Return the first uncovered cell at or after ``cell``. One always exists past the last cell."""
        node = self._first_leaf + cell
        # Skip the largest fully covered subtree containing the node until no such subtree remains.
        while covered_nodes := [
            node >> level
            for level in range(node.bit_length())
            if self._is_full[node >> level]
        ]:
            node = covered_nodes[-1] + 1
        while node < self._first_leaf:
            node = 2 * node + self._is_full[2 * node]
        return node - self._first_leaf

    def _change(
        self, begin: int, end: int, delta: int, node: int, low: int, high: int
    ) -> None:
        if begin <= low and high <= end:
            self._ranges[node] += delta
        elif max(begin, low) < min(end, high):
            self._change(begin, end, delta, 2 * node, low, (low + high) // 2)
            self._change(begin, end, delta, 2 * node + 1, (low + high) // 2, high)
        self._is_full[node] = self._ranges[node] > 0 or (
            self._is_full[2 * node] and self._is_full[2 * node + 1]
        )


def first_uncovered(week: pa.Table) -> pa.Table:
    """Return ``_stop``, the first gap in member coverage, for anchors that begin in ``[_since, _until)``.

    A segment is a member of every anchor that begins between its ``_since`` and ``_begin``, inclusive. No row is
    returned for anchors whose members cover the rest of the week, or for earlier anchors with no member that
    extends into the week.
    """
    since, begin, end, week_begin, week_end = (
        week[name].cast(pa.int64()).to_pylist()
        for name in ("_since", "_begin", "_end", "_week", "_week_end")
    )
    gap_rows = list(_sweep(list(zip(since, begin, end)), week_begin[0], week_end[0]))
    columns = (
        pa.array([row[i] for row in gap_rows], week["_since"].type) for i in range(3)
    )
    owners = week["_owner"].take(pa.repeat(0, len(gap_rows)))
    return pa.table([owners, *columns], ["_owner", "_since", "_until", "_stop"])


def _sweep(
    segments: list[tuple[int, int, int]], week_begin: int, week_end: int
) -> Iterator[tuple[int, int, int]]:
    """Sweep the anchor's begin over each microsecond timestamp at which membership changes or a segment begins."""
    clipped = [
        (max(begin, week_begin), min(end, week_end)) for _, begin, end in segments
    ]
    bounds = sorted({bound for period in clipped for bound in period})
    cell_by_bound = {bound: cell for cell, bound in enumerate(bounds)}
    updates = defaultdict(list)
    for (since, begin, _), (low, high) in zip(segments, clipped):
        for timestamp, delta in ((since, 1), (begin + 1, -1)):
            updates[timestamp].append(
                (cell_by_bound[low], cell_by_bound[high], delta, begin < week_begin)
            )

    week_anchors = {begin for _, begin, _ in segments if begin >= week_begin}
    coverage = _CoverageSegmentTree(len(bounds))
    carryover_count = 0
    for timestamp, next_timestamp in pairwise(sorted(updates.keys() | week_anchors)):
        for low, high, delta, is_carryover in updates.get(timestamp, ()):
            coverage.change(low, high, delta)
            carryover_count += delta * is_carryover
        if carryover_count or timestamp in week_anchors:
            gap_begin = bounds[
                coverage.first_free(cell_by_bound[max(timestamp, week_begin)])
            ]
            if gap_begin < week_end:
                yield timestamp, next_timestamp, gap_begin
