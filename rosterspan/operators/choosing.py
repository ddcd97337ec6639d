"""Executor-side step of ``matching``: greedily match one block of takers to one block of slots."""

from collections import defaultdict, deque
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EMPTY_SENTINEL = np.iinfo(np.int64).max


class _FreeSlotIndex:
    """Index of unassigned slots, with one queue per distinct period. Lower positions are preferred."""

    def __init__(self, periods: list[tuple[int, int]]):
        queues = defaultdict(deque)
        for position, period in enumerate(periods):
            queues[period].append(position)
        self._begins, self._ends = np.array(list(queues), dtype=np.int64).T
        self._queues = list(queues.values())
        self._heads = np.array(
            [queue.popleft() for queue in self._queues], dtype=np.int64
        )

    def best_within(self, begin: int, end: int) -> tuple[int, int]:
        """Return the lowest free slot position within the window (``_EMPTY_SENTINEL`` if none) and its queue index."""
        heads = np.where(
            (self._begins >= begin) & (self._ends <= end), self._heads, _EMPTY_SENTINEL
        )
        queue_index = int(heads.argmin())
        return int(heads[queue_index]), queue_index

    def take(self, queue_index: int) -> None:
        """Remove the slot at the head of the given queue."""
        queue = self._queues[queue_index]
        self._heads[queue_index] = queue.popleft() if queue else _EMPTY_SENTINEL


def choose_in_turn(meeting: pa.Table) -> pa.Table:
    """Assign each ``taker``, in ascending ``turn`` order, the free ``slot`` with the lowest ``place`` that fits.

    On taker rows, ``place`` is a cutoff: the rank of the least preferred slot that the taker accepts.
    """
    takers = meeting.filter(pc.is_valid(meeting["taker"])).sort_by("turn")
    slots = meeting.filter(pc.is_valid(meeting["slot"])).sort_by("place")
    taker_indices, slot_indices = [], []
    if len(slots):
        free_slots = _FreeSlotIndex(_periods(slots))
        windows = _periods(takers)
        turns = takers["turn"].to_pylist()
        rank_cutoffs = takers["place"].to_pylist()
        for _, rows in groupby(range(len(takers)), key=turns.__getitem__):
            position, queue_index, row = min(
                (*free_slots.best_within(*windows[row]), row) for row in rows
            )
            if position < rank_cutoffs[row]:
                free_slots.take(queue_index)
                taker_indices.append(row)
                slot_indices.append(position)

    takers = takers.take(pa.array(taker_indices, pa.int64()))
    slots = slots.take(pa.array(slot_indices, pa.int64()))
    return pa.table(
        {"pool": takers["pool"], "taker": takers["taker"], "slot": slots["slot"]}
    )


def _periods(table: pa.Table) -> list[tuple[int, int]]:
    return list(
        zip(*(table[name].cast(pa.int64()).to_pylist() for name in ("begin", "end")))
    )
