"""Test block-wise matching against a sequential greedy reference."""

import random

import pytest
from pyspark.sql import functions as F

from rosterspan.operators import matching
from rosterspan.operators.matching import (
    MatchSide,
    match_across_pools,
    match_by_priority,
)
from rosterspan.operators.periods import UTC
from rosterspan.storage import stage
from tests.builders import PERIODS, to_multiset, frame, hours_to_timestamps


def create_matching_sides(spark, candidates, slots):
    return (
        MatchSide(
            frame(
                spark,
                hours_to_timestamps(rows),
                f"{PERIODS}, kind string, rank int, {id_col} int",
            ),
            id_col,
            F.col("rank"),
        )
        for id_col, rows in (("taker_id", candidates), ("slot_id", slots))
    )


@pytest.mark.parametrize("block_rows", [10_000, 90], ids=["one block", "many blocks"])
def test_block_matching_equals_sequential_greedy_matching(spark, block_rows):
    rng, candidates, slots = random.Random(1), [], []
    for i in range(200):
        pool, rank = rng.choice([0, 0, 0, 1, None]), rng.randrange(50)
        for begin in rng.sample(range(20), rng.randint(1, 2)):
            candidates.append(
                (pool, begin, begin + rng.randint(2, 14), rng.choice("ab"), rank, i)
            )
        pool, begin = rng.choice([0, 0, 0, 1, None]), rng.randrange(25)
        slots.append(
            (pool, begin, begin + rng.randint(-1, 8), rng.choice("abc"), rank, i)
        )

    available_slots = sorted(slots, key=lambda slot: slot[4:])
    expected = []
    for _, candidate_id in sorted({row[4:] for row in candidates}):
        windows = [row for row in candidates if row[5] == candidate_id]
        for slot in available_slots:
            pool, begin, end, kind, _, slot_id = slot
            if any(
                (row[0], row[3]) == (pool, kind) and row[1] <= begin < end <= row[2]
                for row in windows
            ):
                expected.append((candidate_id, slot_id))
                available_slots.remove(slot)
                break

    matches_df = match_across_pools(
        *create_matching_sides(spark, candidates, slots),
        ["key", "kind"],
        UTC,
        block_rows,
    )
    assert to_multiset(matches_df) == to_multiset(expected)
    assert 50 < len(expected) < 200


def test_returns_no_matches_without_slots(spark):
    assert match_by_priority(
        *create_matching_sides(spark, [(0, 0, 9, "a", 1, 1)], []), ["key"], UTC
    ).isEmpty()


def test_matching_pools_with_shared_candidates_equals_sequential_greedy_matching(spark):
    rng = random.Random(2)
    pools_by_candidate = [rng.sample(range(8), rng.randint(1, 3)) for _ in range(70)]
    slots = [(rng.randrange(8), 0, 1, "a", rng.randrange(9), i) for i in range(60)]
    available_slots = sorted(slots, key=lambda slot: slot[4:])
    expected = []
    for candidate_id, pools in enumerate(pools_by_candidate):
        if slot := next((slot for slot in available_slots if slot[0] in pools), None):
            expected.append((candidate_id, slot[5]))
            available_slots.remove(slot)
    candidates = [
        (pool, 0, 1, "a", candidate_id, candidate_id)
        for candidate_id, pools in enumerate(pools_by_candidate)
        for pool in pools
    ]
    assert to_multiset(
        match_across_pools(
            *create_matching_sides(spark, candidates, slots), ["key"], UTC
        )
    ) == to_multiset(expected)


def test_iterations_stage_only_matches_and_recompute_only_pools_with_released_slots(
    spark, monkeypatch
):
    candidates = [(0, 0, 1, "a", i, i) for i in range(30)] + [
        (1, 0, 1, "a", 0, 0),
        (1, 0, 1, "a", 50, 50),
    ]
    slots = [(0, 0, 1, "a", i, i) for i in range(30)] + [(1, 0, 1, "a", 50, 50)]
    writes = []

    def stage_spy(df, label):
        staged_df = stage(df, label)
        writes.append((label, staged_df.count()))
        return staged_df

    monkeypatch.setattr(matching, "stage", stage_spy)
    matches_df = match_across_pools(
        *create_matching_sides(spark, candidates, slots), ["key"], UTC, block_rows=16
    )
    assert to_multiset(matches_df) == to_multiset((i, i) for i in [*range(30), 50])
    iteration_writes = writes[[label for label, _ in writes].index("matches") :]
    assert {label for label, _ in iteration_writes} == {"matches", "held-slots"}
    assert sum(count for label, count in writes if label == "matches") == 31 + 1
