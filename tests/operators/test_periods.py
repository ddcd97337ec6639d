"""Test period operations against a reference model that represents periods as sets of hours."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.periods import (
    UTC,
    Variants,
    cut,
    gaps,
    merge,
    merge_bounded,
    subtract,
)
from tests.builders import (
    PERIODS,
    at,
    to_multiset,
    frame,
    get_covered_hours,
    make_random_periods,
    count_shuffled_rows,
    hours_to_timestamps,
    merge_consecutive_hours,
)


@pytest.mark.parametrize("operator", [merge, merge_bounded])
def test_merge_returns_maximal_contiguous_periods_with_totals(spark, operator):
    rows = make_random_periods(seed=1)
    expected = [
        (
            key,
            begin,
            end,
            sum(
                other_key == key and begin <= start < end
                for other_key, start, _ in rows
            ),
        )
        for key, hours in get_covered_hours(rows).items()
        for begin, end in merge_consecutive_hours(hours)
    ]
    periods_df = frame(spark, hours_to_timestamps(rows), PERIODS).withColumn(
        "rows", F.lit(1)
    )
    assert to_multiset(
        operator(periods_df, ["key"], totals={"rows": F.sum})
    ) == to_multiset(hours_to_timestamps(expected))


def test_merge_is_exact_for_microseconds_and_extreme_dates(spark):
    microsecond = timedelta(microseconds=1)
    disjoint = [
        (1, at(0) + microsecond, at(0) + 2 * microsecond),
        (1, at(0) + 3 * microsecond, at(0) + 4 * microsecond),
    ]
    adjacent = [
        (2, datetime(1, 1, 1), datetime(1900, 1, 1)),
        (2, datetime(1900, 1, 1), datetime(9999, 12, 31)),
    ]
    merged_df = merge(frame(spark, disjoint + adjacent, PERIODS), ["key"])
    assert to_multiset(merged_df) == to_multiset(
        [*disjoint, (2, datetime(1, 1, 1), datetime(9999, 12, 31))]
    )


def test_pivots_lie_within_periods_and_have_bounded_cardinality(spark):
    begin = times.timestamp_ntz_lit(at(0)) + F.expr(
        "make_dt_interval(0, 0, 0, pmod(hash(id), 30 * 86400))"
    )
    duration = F.expr("make_dt_interval(0, 1, 0, pmod(hash(id, 1), 86400))")
    periods_df = spark.range(300_000).withColumns(
        {"begin_utc": begin, "end_utc": begin + duration}
    )
    all_in_bounds, num_pivots = periods_df.agg(
        F.bool_and(UTC.pivot().between(F.col("begin_utc"), F.col("end_utc"))),
        F.count_distinct(UTC.pivot()),
    ).first()
    assert all_in_bounds
    assert num_pivots <= 2 * 32 * 24


def test_gaps_returns_uncovered_hours_between_first_and_last_period(spark):
    rows = make_random_periods(seed=2)
    expected = [
        (key, *gap)
        for key, hours in get_covered_hours(rows).items()
        for gap in merge_consecutive_hours(set(range(min(hours), max(hours))) - hours)
    ]
    assert to_multiset(
        gaps(frame(spark, hours_to_timestamps(rows), PERIODS), ["key"])
    ) == to_multiset(hours_to_timestamps(expected))


@pytest.mark.parametrize("n_variants", [1, 3, 16, 17])
def test_merge_and_gaps_process_variants_independently(spark, n_variants):
    rng = random.Random(5)
    rows = []
    expected_merged = []
    expected_gaps = []
    for variant in range(n_variants):
        variant_rows = [
            row for row in make_random_periods(seed=5) if rng.random() < 0.7
        ]
        rows += [(*row, variant) for row in variant_rows]
        for key, hours in get_covered_hours(variant_rows).items():
            expected_merged += [
                (key, *period, variant) for period in merge_consecutive_hours(hours)
            ]
            expected_gaps += [
                (key, *gap, variant)
                for gap in merge_consecutive_hours(
                    set(range(min(hours), max(hours))) - hours
                )
            ]
    periods_df = frame(spark, hours_to_timestamps(rows), f"{PERIODS}, variant int")
    variants = Variants("variant", range(n_variants))
    for operator, expected in ((merge, expected_merged), (gaps, expected_gaps)):
        result_df = operator(periods_df, ["variant", "key"], variants=variants)
        assert result_df.columns == ["variant", "key", *UTC]
        assert to_multiset(result_df.select("key", *UTC, "variant")) == to_multiset(
            hours_to_timestamps(expected)
        )


def test_subtract_returns_set_difference_of_covered_hours(spark):
    base_rows = make_random_periods(seed=3)
    exclusion_rows = make_random_periods(seed=4, keys=30)
    excluded_hours = get_covered_hours(exclusion_rows)
    expected = [
        (key, *period)
        for key, hours in get_covered_hours(base_rows).items()
        for period in merge_consecutive_hours(hours - excluded_hours[key])
    ]
    rows = [(*row, None) for row in base_rows] + [
        (*row, True) for row in exclusion_rows
    ]
    periods_df = frame(spark, hours_to_timestamps(rows), f"{PERIODS}, busy boolean")
    assert to_multiset(
        subtract(periods_df, ["key"], removes=F.col("busy"))
    ) == to_multiset(hours_to_timestamps(expected))


def test_subtract_shuffles_periods_instead_of_endpoints(spark):
    rows = [(None, begin, begin + 1) for begin in range(0, 200, 2)]
    remaining_df = subtract(
        frame(spark, hours_to_timestamps(rows * 2), PERIODS),
        ["key"],
        removes=F.lit(None).cast("boolean"),
    )
    assert to_multiset(remaining_df) == to_multiset(hours_to_timestamps(rows))
    # Up to three shuffled rows per period: two duplicates enter the pre-aggregation, and one row leaves it.
    assert count_shuffled_rows(remaining_df) <= 3 * len(rows)


def test_cut_emits_no_empty_segment_for_period_ending_at_midnight(spark):
    segments_df = cut(frame(spark, [(1, at(0), at(32))], PERIODS), times.DAY, "day")
    assert to_multiset(segments_df) == to_multiset(
        [(1, at(0), at(8), at(-16)), (1, at(8), at(32), at(8))]
    )
