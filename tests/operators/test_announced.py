"""Test the direct and weekly sweep methods for announced intervals against a brute-force pairwise reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterspan.operators import announced
from rosterspan.operators.announced import find_announced_intervals
from rosterspan.storage import checkpoint
from tests.builders import PERIODS, at, to_multiset, frame, merge_consecutive_hours

parametrize_methods = pytest.mark.parametrize(
    "crowded_above", [1000, 10, 0], ids=["direct", "mixed", "weekly sweep"]
)


def run(spark, rows, crowded_above):
    intervals_df = frame(
        spark,
        [(key, *map(at, hours)) for key, *hours in rows],
        f"{PERIODS}, known timestamp_ntz",
    )
    return to_multiset(
        find_announced_intervals(
            intervals_df, ["key"], "known", crowded_above=crowded_above
        )
    )


def to_timestamp_multiset(rows):
    return to_multiset((key, *map(at, hours)) for key, *hours in rows)


def merge_periods_by_timestamp(periods):
    hours_by_timestamp = defaultdict(set)
    for begin, end, timestamp in periods:
        hours_by_timestamp[timestamp].update(range(begin, end))
    return [
        (*period, timestamp)
        for timestamp in sorted(hours_by_timestamp)
        for period in merge_consecutive_hours(hours_by_timestamp[timestamp])
    ]


def brute_force_maximal_periods(intervals):
    groups = defaultdict(list)
    for island_begin, island_end in merge_consecutive_hours(
        {hour for begin, end, _ in intervals for hour in range(begin, end)}
    ):
        island = [
            interval
            for interval in intervals
            if island_begin <= interval[0] < island_end
        ]
        for begin, end, known_at in island:
            groups[begin, end] += [
                interval
                for interval in island
                if interval[2] < begin <= interval[0] and known_at < interval[0]
            ]
    timestamped_periods = [
        (*interval[:2], max(known_at for *_, known_at in group))
        for group in groups.values()
        for interval in group
    ]
    latest_by_period = {
        (begin, end): timestamp
        for begin, end, timestamp in merge_periods_by_timestamp(timestamped_periods)
    }
    return merge_periods_by_timestamp(
        (*period, timestamp)
        for period, timestamp in latest_by_period.items()
        if not any(
            other != period and other[0] <= period[0] and period[1] <= other[1]
            for other in latest_by_period
        )
    )


@parametrize_methods
def test_random_intervals_match_brute_force(spark, crowded_above):
    rng, rows, expected = random.Random(1), [], []
    for key in range(300):
        n_intervals = 200 if key == 0 else rng.randint(1, 20)
        begins = [
            rng.randrange(n_intervals * rng.choice([1, 3])) for _ in range(n_intervals)
        ]
        intervals = [
            (begin, begin + rng.choice([1, 2, 3, 6, 30]), begin - rng.randint(-5, 12))
            for begin in begins
        ]
        rows += [(key, *interval) for interval in intervals]
        expected += [
            (key, *period) for period in brute_force_maximal_periods(intervals)
        ]
    assert run(spark, rows, crowded_above) == to_timestamp_multiset(expected)


def test_merges_only_rest_intervals_known_in_advance(spark):
    known_in_advance = [(1, 0, 20, -10), (1, 20, 40, -5)]
    extended_late = [(2, 0, 20, -10), (2, 20, 40, 5)]
    recorded_late = [(3, 0, 40, 0)]
    result = run(
        spark, known_in_advance + extended_late + recorded_late, crowded_above=100
    )
    assert result == to_timestamp_multiset([(1, 0, 40, -5), *extended_late])


def test_long_chain_with_rolling_notice_avoids_pairwise_join(spark):
    n_intervals, notice_hours = 10_000, 5_000
    chain = [(1, hour, hour + 1, hour - notice_hours) for hour in range(n_intervals)]
    expected = [
        (1, hour, hour + notice_hours, hour - 1)
        for hour in range(n_intervals - notice_hours + 1)
    ]
    assert run(spark, chain, crowded_above=100) == to_timestamp_multiset(expected)


def test_intervals_ending_at_or_crossing_week_boundaries(spark):
    rng, rows, expected = random.Random(2), [], []
    for key in range(120):
        # Hour 152 is Monday 00:00, so every third 56-hour step falls on a week boundary.
        begins = [rng.randrange(14) for _ in range(rng.randint(2, 16))]
        step_intervals = [
            (begin, begin + rng.choice([1, 1, 2, 3, 8]), begin - rng.randint(-1, 9))
            for begin in begins
        ]
        intervals = [
            tuple(152 + 56 * step for step in interval) for interval in step_intervals
        ]
        rows += [(key, *interval) for interval in intervals]
        expected += [
            (key, *period) for period in brute_force_maximal_periods(intervals)
        ]
    assert run(spark, rows, crowded_above=0) == to_timestamp_multiset(expected)


@pytest.mark.parametrize(
    "n_stamps", [1, 20_000], ids=["known together", "known at different times"]
)
def test_disjoint_rests_within_late_recorded_interval_avoid_pairwise_join(
    spark, monkeypatch, n_stamps
):
    rests = [(1, 2 * i, 2 * i + 1, -1 - i * 7919 % n_stamps) for i in range(20_000)]
    checkpoint_row_counts = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(announced, "checkpoint", checkpoint_spy)
    result = run(spark, [*rests, (1, 0, 40_000, 40_000)], crowded_above=100)
    assert result == to_timestamp_multiset(
        (key, begin, end, -1) for key, begin, end, _ in rests
    )
    assert max(checkpoint_row_counts) < 2 * len(rests)


def test_small_shuffle_partitions_are_not_coalesced(spark):
    rows = [(key, at(0), at(5), at(-1)) for key in range(400)]
    unannounced_rows = [(key, at(5), at(9), None) for key in range(400)]
    intervals_df = frame(
        spark, rows * 2 + unannounced_rows, f"{PERIODS}, known timestamp_ntz"
    )
    result = find_announced_intervals(intervals_df, ["key"], "known")
    assert to_multiset(result) == to_multiset(rows)
    partition_ids = {
        row.task
        for row in result.select(F.spark_partition_id().alias("task")).collect()
    }
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))
