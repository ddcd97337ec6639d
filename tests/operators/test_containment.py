"""Test containment counts and ranks against a brute-force pairwise comparison."""

import random

from pyspark.sql import functions as F

from rosterspan.operators.containment import enclosing, find_higher_priority_enclosing
from rosterspan.operators.periods import UTC
from tests.builders import (
    PERIODS,
    at,
    to_multiset,
    frame,
    make_random_periods,
    count_shuffled_rows,
    hours_to_timestamps,
)


def test_enclosing_returns_count_and_top_ranks_per_inner_period(spark):
    outer = make_random_periods(seed=1, keys=30)
    outer = [
        (*row, rank)
        for row, rank in zip(outer, random.Random(0).sample(range(10_000), len(outer)))
    ]
    exact_matches = [row[:3] for row in outer[::5]]
    early_starts = [(key, begin - 1e-4, end) for key, begin, end in exact_matches]
    inner = make_random_periods(seed=2) + exact_matches + early_starts
    expected = []
    for key, begin, end in set(inner):
        ranks = sorted(
            rank
            for outer_key, start, stop, rank in outer
            if outer_key == key and start <= begin and end <= stop
        )
        expected.append((key, begin, end, len(ranks), ranks[:3]))

    outer_df = frame(spark, hours_to_timestamps(outer), f"{PERIODS}, rank int")
    actual = enclosing(
        frame(spark, hours_to_timestamps(inner), PERIODS),
        outer_df,
        ["key"],
        UTC,
        F.col("rank"),
        top=3,
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        hours_to_timestamps(expected), key=str
    )
    assert max(row.enclosing for row in actual) > 3


def test_higher_priority_enclosing_counts_distinct_owners(spark):
    schema = f"{PERIODS}, rank int, owner string"
    # Ranks include ties between owners and negative values, and span several sweep slices.
    inner, outer = (
        [
            (*row, (i % 23 // 2 - 3) * 40_000, f"owner {i % 23}")
            for i, row in enumerate(hours_to_timestamps(rows))
        ]
        for rows in (
            make_random_periods(1),
            [row for seed in range(1, 9) for row in make_random_periods(seed)],
        )
    )
    expected = set()
    for key, begin, end, rank, _ in inner:
        enclosing_owners = {
            row[3:]
            for row in outer
            if row[0] == key and row[1] <= begin and row[2] >= end
        }
        higher_priority = sorted(
            ranked_owner for ranked_owner in enclosing_owners if ranked_owner[0] < rank
        )
        if key is not None:
            expected.add(
                (
                    key,
                    begin,
                    end,
                    rank,
                    len(higher_priority),
                    higher_priority[0][1] if higher_priority else None,
                )
            )
    assert max(row[4] for row in expected) > 5
    result_df = find_higher_priority_enclosing(
        frame(spark, inner, schema),
        frame(spark, outer, schema),
        ["key"],
        UTC,
        "rank",
        "owner",
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_higher_priority_enclosing_shuffles_owners_to_nodes_once(spark):
    schema = f"{PERIODS}, rank int, owner string"
    num_owners = 1000
    outer = [(1, at(0), at(9), i * 300, f"owner {i}") for i in range(num_owners)]
    inner = [(1, at(2), at(4), 250_000, None)] * 2 + [
        (1, at(2), None, 5, None),
        (1, at(2), at(4), None, None),
    ]
    result_df = find_higher_priority_enclosing(
        frame(spark, inner, schema),
        frame(spark, outer, schema),
        ["key"],
        UTC,
        "rank",
        "owner",
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, at(2), at(4), 250_000, 834, "owner 0")]
    )
    # Two shuffles drop each owner's contained periods, and a third partitions the rest by node.
    assert count_shuffled_rows(result_df) < 3.1 * num_owners
