"""Local time conversion and aggregation of activity time by local day and bid period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import extract_base, get_base_timezone
from rosterspan.operators.joins import overlap_join
from rosterspan.operators.periods import UTC, Period, merge
from rosterspan.plans.categories import with_home_category
from rosterspan.rules import Rules

_SPAN = Period("span_begin_utc", "span_end_utc")


def with_home_zone(
    statuses: DataFrame, home_categories: DataFrame, rules: Rules
) -> DataFrame:
    """Add the ``zone`` of the person's home base as of the status start, dropping rows without a time zone."""
    return (
        with_home_category(statuses, "begin_utc", home_categories)
        .withColumn("zone", get_base_timezone(extract_base("category"), rules))
        .where("zone IS NOT NULL")
    )


def convert_to_local_times(statuses_with_zone: DataFrame) -> DataFrame:
    """Convert each status's bounds to local time and add the inclusive end displayed to planners."""
    local_end = times.to_local("end_utc", "zone")
    return statuses_with_zone.select(
        "status_id",
        "person_id",
        "zone",
        times.to_local("begin_utc", "zone").alias("begin_local"),
        local_end.alias("end_local"),
        times.to_display_end(local_end).alias("shown_end_local"),
    )


def find_invalid_local_begins(statuses_with_zone: DataFrame) -> DataFrame:
    """Return statuses whose stored ``begin_local`` is null or differs from ``begin_utc`` converted to local time."""
    return (
        statuses_with_zone.withColumn(
            "expected_local", times.to_local("begin_utc", "zone")
        )
        .withColumn(
            "off_by_seconds", times.seconds_between("expected_local", "begin_local")
        )
        .where("NOT off_by_seconds <=> 0")
        .select(
            "status_id",
            "person_id",
            "zone",
            "begin_local",
            "expected_local",
            "off_by_seconds",
        )
    )


def sum_time_per_local_day(statuses_with_zone: DataFrame) -> DataFrame:
    """Sum elapsed seconds per person, time zone, activity code and local day.

    Overlapping time is counted once, and DST transition days have 23 or 25 hours.
    """
    keys = ["person_id", "zone", "code"]
    first_date, last_date = (
        times.date_of(times.to_local(ts, "zone"))
        for ts in ("begin_utc", times.previous_timestamp("end_utc"))
    )
    day_bounds = {
        _SPAN.begin: times.to_utc(times.start_of_day("local_date"), "zone"),
        _SPAN.end: times.to_utc(
            times.start_of_day(F.date_add("local_date", 1)), "zone"
        ),
    }
    # Days outnumber periods, so sum over a sorted window; groupBy would hold them all in two hash tables.
    day_window = Window.partitionBy(*keys, "local_date").orderBy("part")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        merge(statuses_with_zone, keys)
        .withColumn(
            "day_no",
            F.explode(F.sequence(F.unix_date(first_date), F.unix_date(last_date))),
        )
        .withColumn("local_date", F.date_from_unix_date("day_no"))
        .withColumns(day_bounds)
        .withColumn("part", times.seconds_between(*UTC.common(_SPAN)))
        .withColumns(
            {
                "seconds": F.sum("part").over(running_window),
                "next_part": F.lead("part").over(day_window),
            }
        )
        .where("next_part IS NULL")
        .select(*keys, "local_date", "seconds")
    )


def sum_time_per_bid_period(statuses: DataFrame, bid_period: DataFrame) -> DataFrame:
    """Sum activity time by the bid period it overlaps, ignoring the bid period recorded on the status."""
    bid_period_spans = bid_period.select(
        "role",
        "bid_period",
        times.start_of_day("start_date").alias(_SPAN.begin),
        times.start_of_day(F.date_add("end_date", 1)).alias(_SPAN.end),
    )
    return (
        overlap_join(
            statuses.drop("bid_period"),
            F.broadcast(bid_period_spans),
            ["role"],
            UTC,
            _SPAN,
        )
        .groupBy("person_id", "role", "bid_period", "code")
        .agg(
            F.count("*").alias("statuses"),
            F.sum(times.seconds_between(*UTC.common(_SPAN))).alias("seconds"),
        )
    )
