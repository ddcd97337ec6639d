"""Overlap resolution, conflict detection and concurrency metrics for activities and duties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.joins import DAILY_GRID, overlap_left_join
from rosterspan.operators.periods import UTC, Period, merge, merge_bounded
from rosterspan.operators.precedence import flatten
from rosterspan.operators.sweeps import compute_daily_concurrency
from rosterspan.plans.timelines.history import PERSON_DUTY_KEYS
from rosterspan.rules import Rules
from rosterspan.storage import stage

_STATUS = Period("status_begin_utc", "status_end_utc")


def resolve_overlaps_by_latest(statuses: DataFrame) -> DataFrame:
    """Build one timeline per person, resolving overlaps by latest creation time, then highest status ID."""
    precedence = F.struct(
        times.descending_time_key("created_utc").alias("created_order"),
        F.bitwise_not("status_id").alias("id_order"),
        "status_id",
        "code",
    )
    return flatten(statuses, ["person_id"], precedence).select(
        "person_id", *UTC, "winner.status_id", "winner.code"
    )


def find_duty_conflicts(
    duties: DataFrame, statuses: DataFrame, rules: Rules
) -> DataFrame:
    """Left join each duty to the non-reserve activities it overlaps. Unmatched duties appear once with nulls.

    Reads ``duties`` several times.
    """
    activities = (
        statuses.where(F.col("code") != rules.reserve_code)
        .select("person_id", "status_id", "code", "rest", *UTC)
        .withColumnsRenamed(UTC.renamed_to(_STATUS))
    )
    overlap_seconds = F.when(
        F.isnotnull("status_id"), times.seconds_between(*UTC.common(_STATUS))
    )
    return overlap_left_join(
        duties, stage(activities, "activities"), ["person_id"], UTC, _STATUS, DAILY_GRID
    ).select(
        *PERSON_DUTY_KEYS,
        "status_id",
        "code",
        "rest",
        overlap_seconds.alias("overlap_seconds")
    )


def find_double_bookings(bookings: DataFrame, rules: Rules) -> DataFrame:
    """Return periods in which a person has overlapping non-reserve bookings, with the ``peak`` concurrency."""
    non_reserve_bookings = bookings.where(~F.col("code").eqNullSafe(rules.reserve_code))
    overlaps = (
        compute_daily_concurrency(non_reserve_bookings, ["person_id"])
        .where("depth >= 2")
        .withColumnRenamed("depth", "peak")
    )
    daily_overlaps = merge_bounded(
        overlaps, ["person_id", "day"], totals={"peak": F.max}
    )
    return merge(daily_overlaps, ["person_id"], totals={"peak": F.max})


def compute_daily_peaks(duties: DataFrame) -> DataFrame:
    """Return the peak number of concurrent duties per UTC date and the time it was first reached."""
    peak_sort_key = F.struct((-F.col("depth")).alias("order"), "begin_utc")
    return (
        compute_daily_concurrency(duties, keys=[])
        .groupBy("day")
        .agg(
            F.max("depth").alias("peak"),
            F.min_by("begin_utc", peak_sort_key).alias("peak_utc"),
        )
        .select(times.date_of("day").alias("utc_date"), "peak", "peak_utc")
    )
