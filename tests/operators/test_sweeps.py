"""Test running aggregates against brute-force loops over all rows."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rosterspan.operators.sweeps import (
    WindowFrame,
    RunningAggregate,
    compute_daily_concurrency,
    drop_contained_periods,
    count_overlaps,
    sweep,
    sweep_at,
)
from tests.builders import (
    PERIODS,
    at,
    to_multiset,
    frame,
    make_random_periods,
    count_shuffled_rows,
    hours_to_timestamps,
)


@pytest.mark.parametrize("sparse", [False, True])
def test_sweep_propagates_aggregates_across_slices_for_all_window_frames(spark, sparse):
    rows = make_random_periods(seed=1)
    aggregates = {
        "sum_before": RunningAggregate(F.sum, "value", WindowFrame.BEFORE),
        "max_so_far": RunningAggregate(F.max, "value"),
        "min_onward": RunningAggregate(F.min, "value", WindowFrame.AT_OR_AFTER),
    }
    expected = set()
    for key, position, _ in rows:
        events = [
            (event_position, value)
            for event_key, event_position, value in rows
            if event_key == key
        ]
        preceding_values = [
            value for event_position, value in events if event_position < position
        ]
        prefix_max = max(
            value for event_position, value in events if event_position <= position
        )
        suffix_min = min(
            value for event_position, value in events if event_position >= position
        )
        expected.add(
            (
                key,
                position,
                sum(preceding_values) if preceding_values else None,
                prefix_max,
                suffix_min,
            )
        )
    events = frame(spark, [*rows, (1, None, 99)], "key int, position int, value int")
    assert to_multiset(
        sweep(events, ["key"], "position", aggregates, slice_width=10, sparse=sparse)
    ) == to_multiset(expected)


@pytest.mark.parametrize("sparse", [False, True])
def test_sweep_at_evaluates_aggregates_at_row_timestamps(spark, sparse):
    rows = [*hours_to_timestamps(make_random_periods(seed=2)), (1, None, at(5))]
    events = [
        (key, begin, 1)
        for key, begin, _ in hours_to_timestamps(make_random_periods(seed=3, keys=30))
    ]

    def count_events(key, predicate):
        return (
            sum(
                event_key == key and predicate(timestamp)
                for event_key, timestamp, _ in events
            )
            or None
        )

    expected = [
        (
            key,
            begin,
            end,
            begin and count_events(key, begin.__gt__),
            count_events(key, end.__le__),
        )
        for key, begin, end in rows
    ]
    result_df = sweep_at(
        frame(spark, rows, PERIODS),
        frame(spark, events, "key int, at timestamp_ntz, one int"),
        ["key"],
        "at",
        {
            "begin_utc": {
                "earlier": RunningAggregate(F.sum, "one", WindowFrame.BEFORE)
            },
            "end_utc": {
                "later": RunningAggregate(F.sum, "one", WindowFrame.AT_OR_AFTER)
            },
        },
        sparse=sparse,
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_sparse_sweep_shuffles_each_event_once_and_preserves_duplicate_and_null_rows(
    spark,
):
    events_df = spark.range(2000).selectExpr(
        "nullif(id % 2, 0) AS key", "id AS position", "1 AS one"
    )
    probe_df = frame(
        spark,
        [(1, 1500), (1, 1500), (None, 701), (1, None), (7, 5)],
        "key long, position long",
    )
    probes = {
        "position": {"earlier": RunningAggregate(F.sum, "one", WindowFrame.BEFORE)}
    }
    result_df = sweep_at(
        probe_df, events_df, ["key"], "position", probes, slice_width=500, sparse=True
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 1500, 750),
            (1, 1500, 750),
            (None, 701, 351),
            (1, None, None),
            (7, 5, None),
        ]
    )
    assert 2000 < count_shuffled_rows(result_df) < 2100


def test_daily_concurrency_counts_active_periods_per_hour(spark):
    rows = make_random_periods(seed=4)
    hour = timedelta(hours=1)
    hourly_counts = Counter()
    for key, day, begin, end, concurrency in compute_daily_concurrency(
        frame(spark, hours_to_timestamps(rows), PERIODS), ["key"]
    ).collect():
        assert day <= begin < end <= day + 24 * hour
        for offset in range((end - begin) // hour):
            hourly_counts[key, begin + offset * hour] += concurrency
    assert hourly_counts == Counter(
        (key, at(covered_hour))
        for key, begin, end in rows
        for covered_hour in range(begin, end)
    )


def test_drops_contained_periods_and_preserves_duplicates(spark):
    rows = make_random_periods(seed=5)
    expected = [
        row
        for row in rows
        if not any(
            other != row
            and other[0] == row[0]
            and other[1] <= row[1]
            and row[2] <= other[2]
            for other in rows
        )
    ]
    assert to_multiset(
        drop_contained_periods(
            frame(spark, hours_to_timestamps(rows), PERIODS), ["key"]
        )
    ) == to_multiset(hours_to_timestamps(expected))


def test_count_overlaps_excludes_adjacent_periods_and_self_matches(spark):
    rows = [(*row, row_id) for row_id, row in enumerate(make_random_periods(seed=6))]
    expected = [
        (
            row_id,
            key,
            sum(
                other_key == key and start < end and begin < stop
                for other_key, start, stop, _ in rows
            )
            - 1,
        )
        for key, begin, end, row_id in rows
    ]
    periods_df = frame(spark, hours_to_timestamps(rows), f"{PERIODS}, id int")
    assert to_multiset(count_overlaps(periods_df, ["key"], "id")) == to_multiset(
        expected
    )
