"""Pilot categories and activities as of each run's snapshot."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import any_of
from rosterspan.functions.crew import CATEGORY, split_category, is_in_force
from rosterspan.operators.groups import join_groups, filter_group_extremes
from rosterspan.operators.periods import UTC, merge
from rosterspan.operators.versions import visible_at
from rosterspan.plans.activities import build_activity_periods
from rosterspan.plans.availability.runs import (
    PERSON_KEYS,
    BidCalendar,
    Run,
    Runs,
    local_to_utc,
)
from rosterspan.rules import Rules
from rosterspan.storage import checkpoint_lookup, stage

# The columns that identify an activity, excluding its period and creation time.
ACTIVITY_KEYS = (*PERSON_KEYS, *CATEGORY, "bid_period", "code", "rest")


def get_effective_categories(person_category: DataFrame, runs: Runs) -> DataFrame:
    """Return each person's latest category rows that cover the target day, keeping all ties."""
    effective_rows = runs.snapshot(
        person_category, lambda run: is_in_force(run.target_day)
    )
    ranked = effective_rows.withColumn(
        "recency", F.struct("effective_date", "valid_from")
    )
    return (
        filter_group_extremes(ranked, PERSON_KEYS, {"recency": F.max("recency")})
        .withColumns(split_category())
        .select(*PERSON_KEYS, *CATEGORY, "effective_date", "expiry_date")
    )


def get_pilot_activities(
    activity_status: DataFrame,
    codes: DataFrame,
    categories: DataFrame,
    calendar: BidCalendar,
    runs: Runs,
    rules: Rules,
    store_statuses: bool = False,
) -> DataFrame:
    """Return the unmerged activities around the target day, each joined to its pilot's category.

    Run dates come from the category join, so a status is shuffled at most once regardless of the number of runs.
    With ``store_statuses``, statuses are also cleaned only once and staged for all consumers of the result.
    """

    def in_scope(run: Run) -> Column:
        return is_in_run_scope(run, calendar, rules)

    # Runs and categories are matched on the raw bounds, so derive these columns before cleaning changes them.
    run_flag_names = {run: f"in_run_{index}" for index, run in enumerate(runs)}
    filter_cols = {run_flag_names[run]: in_scope(run) for run in runs}
    filter_cols |= {
        "first_date": times.date_of("begin_utc"),
        "last_date": times.date_of("end_utc"),
    }
    periods = build_activity_periods(
        activity_status.where(any_of(map(in_scope, runs))).withColumns(filter_cols),
        codes,
    ).select(
        "person_id", "bid_period", "code", "rest", "created_utc", *UTC, *filter_cols
    )
    if store_statuses:
        pilots = checkpoint_lookup(categories.select("person_id").distinct())
        periods = stage(
            join_groups(periods, pilots, ["person_id"], "left_semi"), "statuses"
        )
    return (
        join_groups(periods, categories, ["person_id"])
        .where(runs.value(lambda run: F.col(run_flag_names[run])))
        .where("first_date <= expiry_date AND last_date >= effective_date")
        .select(*ACTIVITY_KEYS, "created_utc", *UTC)
    )


def is_in_run_scope(run: Run, calendar: BidCalendar, rules: Rules) -> Column:
    """Return whether a status version belongs to a pilot, is in the run's snapshot and is near its target day."""
    # The padded periods all cover the target day, so together they form one contiguous date range.
    periods = calendar.covering(run.target_day, rules.status_margin_days)
    if not periods:
        return F.lit(False)
    first_day = times.start_of_day(min(period.start_date for period in periods))
    last_day = times.start_of_day(max(period.end_date for period in periods))
    overlaps_range = (F.col("end_utc") >= first_day) & (
        F.col("begin_utc") < last_day + times.interval_lit(times.DAY)
    )
    return (F.col("role") == rules.role) & visible_at(run.as_of) & overlaps_range


def is_upcoming(run: Run, rules: Rules, days: int | None) -> Column:
    """Return whether a status may end after the notice period and begins by ``days`` local days after the run date."""
    # Cleaning may still move the end time forward by a minute.
    ends_after_notice = F.col("end_utc") >= times.timestamp_ntz_lit(
        run.as_of + rules.notice - times.MINUTE
    )
    if days is None:
        return ends_after_notice
    cutoff_local = datetime.combine(run.run_date + timedelta(days=days + 1), time.min)
    cutoff_utc = max(
        (local_to_utc(cutoff_local, zone) for zone in rules.base_zones.values()),
        default=cutoff_local,
    )
    return ends_after_notice & (
        F.col("begin_utc") < times.timestamp_ntz_lit(cutoff_utc)
    )


def find_people_with_reserve(
    activity_status: DataFrame,
    codes: DataFrame,
    runs: Runs,
    rules: Rules,
    days: int | None,
) -> DataFrame:
    """Return the people in each run with a reserve status that satisfies ``is_upcoming``."""
    upcoming_statuses = runs.snapshot(
        activity_status, lambda run: is_upcoming(run, rules, days)
    )
    reserve_codes = codes.where(F.col("code") == rules.reserve_code)
    return (
        upcoming_statuses.join(reserve_codes, "code_id", "left_semi")
        .select(*PERSON_KEYS)
        .distinct()
    )


def build_timeline(activities: DataFrame) -> DataFrame:
    """Merge periods that share the same activity keys and creation time."""
    return merge(
        activities,
        [*PERSON_KEYS, *CATEGORY, "bid_period", "code", "created_utc", "rest"],
    )
