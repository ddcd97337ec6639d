"""Tests for DST transitions, category lookups and the accuracy of approximate aggregates."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from rosterspan.plans.categories import with_known_category
from rosterspan.plans.timelines import calendars, queries, statistics
from tests.builders import at, to_multiset, frame, make_source_df

ZONED_STATUS_SCHEMA = "status_id int, person_id string, zone string, code string, begin_utc timestamp_ntz, end_utc timestamp_ntz"


def create_new_york_status_df(spark, *periods):
    return frame(
        spark,
        [(1, "pilot", "America/New_York", "LC", *period) for period in periods],
        ZONED_STATUS_SCHEMA,
    )


def test_local_days_have_23_or_25_hours_on_dst_transitions(spark):
    autumn = (datetime(2023, 11, 5, 4), datetime(2023, 11, 6, 5))
    spring = (datetime(2024, 3, 10, 5), datetime(2024, 3, 11, 4))
    daily_totals_df = calendars.sum_time_per_local_day(
        create_new_york_status_df(spark, autumn, spring, spring)
    ).select("local_date", "seconds")
    assert to_multiset(daily_totals_df) == to_multiset(
        [(date(2023, 11, 5), 25 * 3600), (date(2024, 3, 10), 23 * 3600)]
    )


def test_local_end_can_precede_local_begin_when_dst_ends(spark):
    row = calendars.convert_to_local_times(
        create_new_york_status_df(
            spark, (datetime(2023, 11, 5, 5, 30), datetime(2023, 11, 5, 6))
        )
    ).first()
    local_times = (row.begin_local, row.end_local, row.shown_end_local)
    assert [f"{wall_time:%H:%M}" for wall_time in local_times] == [
        "01:30",
        "01:00",
        "00:59",
    ]


@pytest.mark.parametrize(
    "crowded_above", [1000, 5], ids=["arrays", "flattened timelines"]
)
def test_known_category_lookup_is_bitemporal(spark, crowded_above):
    rng = random.Random(1)
    versions = []
    statuses = []
    expected = []
    for _ in range(120):
        effective_date = at(24 * rng.randrange(20)).date()
        recorded_hour = rng.randrange(0, 400, 20)
        versions.append(
            {
                "person_id": rng.choice("aaaaaaaabcdefghijkl"),
                "category": rng.choice(["A", "B", "a", ""]),
                "effective_date": effective_date,
                "expiry_date": rng.choice(
                    [date.max, effective_date + timedelta(days=rng.randint(-1, 6))]
                ),
                "valid_from": at(recorded_hour),
                "valid_to": rng.choice(
                    [None, at(recorded_hour), at(recorded_hour + 100)]
                ),
            }
        )
    ranked_versions = sorted(versions, key=lambda row: row["category"])
    ranked_versions.sort(
        key=lambda row: (row["effective_date"], row["valid_from"]), reverse=True
    )
    for _ in range(500):
        person, begin, created = (
            rng.choice("aaaabcdefz"),
            at(rng.randrange(600)),
            at(rng.randrange(0, 600, 10)),
        )
        matches = (
            (row["category"], row["valid_from"])
            for row in ranked_versions
            if row["person_id"] == person
            and row["effective_date"] <= begin.date() <= row["expiry_date"]
            and row["valid_from"] <= created < (row["valid_to"] or datetime.max)
        )
        statuses.append((person, begin, created))
        expected.append((*statuses[-1], *next(matches, (None, None))))
    statuses_df = frame(
        spark,
        statuses,
        "person_id string, begin_utc timestamp_ntz, created_utc timestamp_ntz",
    )
    categories_df = make_source_df(spark, "person_category", versions)
    assert to_multiset(
        with_known_category(
            statuses_df, "begin_utc", "created_utc", categories_df, crowded_above
        )
    ) == to_multiset(expected)


def test_approximate_head_counts_are_within_five_percent(spark, messy_dir, messy_specs):
    groups = defaultdict(list)
    for row in messy_specs.rows("status_periods"):
        day = row["begin_utc"].date()
        for week in (day - timedelta(days=day.weekday()), None):
            groups[row["code"], week].append(row["person_id"])
    estimates = queries.approx_people_by_code(spark, messy_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, len(person_ids)) for group, person_ids in groups.items()
    )
    for code, week, _, estimate in estimates:
        exact_count = len(set(groups[code, week]))
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, messy_dir, messy_specs
):
    groups = defaultdict(list)
    for row in sorted(
        messy_specs.rows("worked_duties"), key=lambda row: row["seconds"]
    ):
        groups[row["bid_period"], row["legs"]].append(row["seconds"])
    estimates = queries.approx_duty_quantiles(spark, messy_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, len(values)) for group, values in groups.items()
    )
    for bid_period, legs, size, *quantiles in estimates:
        values, tolerance = groups[bid_period, legs], 0.005 * size + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= probability * size
                <= bisect_right(values, value) + tolerance
            )


def test_sketches_remain_accurate_at_high_cardinality(spark):
    sunday = "TIMESTAMP_NTZ '2024-01-14 23:59:59'"
    monday = "TIMESTAMP_NTZ '2024-01-15 00:00:00'"
    df = spark.range(300_000).selectExpr(
        "IF(id = 0, 'lonely', 'LC') AS code",
        "IF(id = 0, '', CAST(id % 100000 AS STRING)) AS person_id",
        f"IF(id <= 60000, {sunday}, {monday}) AS begin_utc",
        "NULL AS bid_period",
        "1 AS legs",
        "id * 7 % 300000 AS seconds",
    )
    head_counts = {
        row[:2]: row.people
        for row in statistics.estimate_weekly_head_counts(df).collect()
    }
    first_week = date(2024, 1, 8)
    second_week = date(2024, 1, 15)
    large_group_counts = {
        ("LC", first_week): 60_000,
        ("LC", second_week): 100_000,
        ("LC", None): 100_000,
    }
    assert head_counts == pytest.approx(
        {**large_group_counts, ("lonely", first_week): 1, ("lonely", None): 1}, rel=0.05
    )
    quantiles = statistics.estimate_duty_length_quantiles(df).first()[3:]
    assert quantiles == pytest.approx((150_000, 270_000, 297_000), abs=0.005 * 300_000)
