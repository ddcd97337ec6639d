"""Tests that time per local day is summed without buffering a task's periods or days in hash tables."""

from datetime import date

from pyspark.sql import functions as F

from rosterspan.plans.timelines.calendars import sum_time_per_local_day
from tests.builders import to_multiset, frame, get_physical_plan, hours_to_timestamps


def test_merges_and_sums_periods_without_aggregate_in_final_stage(spark):
    hour_ranges = [(0, 2), (1, 2), (3, 5), (6, 8), (6, 8), (12, 14), (14, 37)]
    schema = "person_id string, begin_utc timestamp_ntz, end_utc timestamp_ntz"
    periods_df = frame(
        spark, hours_to_timestamps(("pilot", *bounds) for bounds in hour_ranges), schema
    )
    daily_totals_df = sum_time_per_local_day(
        periods_df.withColumns({"zone": F.lit("America/New_York"), "code": F.lit("LC")})
    )
    final_stage, _, _ = get_physical_plan(daily_totals_df).partition("Exchange")
    assert "Aggregate" not in final_stage
    expected = [(date(2024, 1, 15), 7 * 3600), (date(2024, 1, 16), 24 * 3600)]
    assert to_multiset(daily_totals_df.select("local_date", "seconds")) == to_multiset(
        expected
    )
