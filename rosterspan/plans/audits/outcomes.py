"""Break down the time offered on the availability lists by how it was actually used."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import case_when
from rosterspan.operators.joins import overlap_join
from rosterspan.operators.periods import UTC, Period, to_boundary_events, merge_bounded
from rosterspan.plans.availability.runs import PERSON_KEYS, Runs
from rosterspan.rules import Rules

LISTING_KEYS = (*PERSON_KEYS, "base")
# In order of precedence where bookings overlap. Time no longer covered by any booking counts as released.
OUTCOMES = ("flown", "standby", "rest", "other", "unused", "released")

_OFFER = Period("offer_begin_utc", "offer_end_utc")


def build_offered_periods(listed_windows: DataFrame) -> DataFrame:
    """Merge each listing's windows into disjoint periods, clipped to the end of the target day in base local time."""
    day_end = times.to_utc(times.start_of_day(F.date_add("run_date", 2)), "zone")
    return merge_bounded(
        listed_windows.withColumn("end_utc", F.least("end_utc", day_end)), LISTING_KEYS
    )


def is_near_target_days(runs: Runs) -> Column:
    """Return whether a period can overlap the range of the runs' target days in any time zone."""
    lower_bound = times.start_of_day(runs.dates[0])
    upper_bound = times.start_of_day(runs.dates[-1] + timedelta(days=3))
    return (F.col("end_utc") > lower_bound) & (F.col("begin_utc") < upper_bound)


def sum_seconds_by_outcome(
    offered_periods: DataFrame, bookings: DataFrame, rules: Rules
) -> DataFrame:
    """Sum the offered seconds per listing, in total and for each of the ``OUTCOMES``. Reads ``offered_periods`` twice.

    Boundary events are pre-aggregated by timestamp before the shuffle, so a listing has at most one row per second of
    its day, regardless of how many bookings overlap.
    """
    offers = offered_periods.withColumnsRenamed(UTC.renamed_to(_OFFER))
    clipped_bookings = overlap_join(
        bookings, offers, ["person_id"], UTC, _OFFER
    ).withColumns(UTC.clipped_to(_OFFER))
    outcome_periods = clipped_bookings.select(
        *LISTING_KEYS, *UTC, _classify_booking_outcome(rules).alias("outcome")
    ).unionByName(offered_periods.withColumn("outcome", F.lit("released")))

    def sum_for_outcome(value_col: str, outcome: str) -> Column:
        return F.sum(F.when(F.col("outcome") == outcome, F.col(value_col)).otherwise(0))

    event_window = Window.partitionBy(*LISTING_KEYS).orderBy("at")
    effective_outcome = case_when(
        {outcome: F.sum(outcome).over(event_window) > 0 for outcome in OUTCOMES}
    )
    return (
        to_boundary_events(outcome_periods)
        .groupBy(*LISTING_KEYS, "at")
        .agg(*(sum_for_outcome("step", outcome).alias(outcome) for outcome in OUTCOMES))
        .withColumns(
            {
                "outcome": effective_outcome,
                "seconds": times.seconds_between("at", F.lead("at").over(event_window)),
            }
        )
        .where("outcome IS NOT NULL")
        .groupBy(*LISTING_KEYS)
        .agg(
            F.sum("seconds").alias("offered_seconds"),
            *(
                sum_for_outcome("seconds", outcome).alias(f"{outcome}_seconds")
                for outcome in OUTCOMES
            ),
        )
    )


def _classify_booking_outcome(rules: Rules) -> Column:
    cases = {
        "flown": F.isnull("code"),
        "standby": F.col("code") == rules.standby_code,
        "rest": F.col("rest") == 1,
        "other": F.col("code") != rules.reserve_code,
    }
    return case_when(cases, otherwise="unused")
