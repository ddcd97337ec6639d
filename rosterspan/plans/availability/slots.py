"""Match standby slots to standby activities to determine which slots are still assigned."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import split_category, is_active_slot
from rosterspan.operators.joins import TimeGrid, point_join
from rosterspan.operators.periods import Period
from rosterspan.operators.versions import is_current
from rosterspan.plans.availability.runs import Runs
from rosterspan.rules import Rules

# The interval in which a standby must begin to match a slot, and a join grid sized for its typical length.
BAND = Period("band_begin_local", "band_end_local")
BAND_GRID = TimeGrid(timedelta(hours=6), cells=4096)


def with_band(slots: DataFrame, rules: Rules) -> DataFrame:
    """Add ``BAND``: the slot padded by the margin on each side, including both endpoints."""
    margin = times.interval_lit(rules.slot_margin)
    return slots.withColumns(
        {
            BAND.begin: F.col("begin_local") - margin,
            BAND.end: times.next_timestamp(F.col("end_local") + margin),
        }
    )


def get_standby_starts(
    statuses: DataFrame, activity_code: DataFrame, rules: Rules
) -> DataFrame:
    """Return the start times of active standbys. The slot system compares codes exactly as stored."""
    return (
        statuses.where((F.col("active") == "Y") & (F.col("role") == rules.role))
        .join(
            activity_code.where(F.col("code") == rules.standby_code),
            "code_id",
            "left_semi",
        )
        .where("begin_local IS NOT NULL")
        .select(
            "person_id",
            "status_id",
            "valid_from",
            F.col("begin_local").alias("status_begin_local"),
        )
    )


def get_open_or_assigned_slots(
    standby_slot: DataFrame,
    activity_status: DataFrame,
    activity_code: DataFrame,
    runs: Runs,
    rules: Rules,
) -> DataFrame:
    """Return the open or ``still_assigned`` slots in each run's horizon, repeated for each matching standby."""

    def begins_in_horizon(first_day: date) -> Column:
        begin = F.col("begin_local")
        horizon_end = first_day + timedelta(days=rules.slot_horizon_days)
        return (begin >= times.start_of_day(first_day)) & (
            begin < times.start_of_day(horizon_end)
        )

    slots = runs.select(
        standby_slot.where(is_active_slot()),
        lambda run: begins_in_horizon(run.run_date),
    )
    earliest_begin = times.start_of_day(runs.dates[0]) - times.interval_lit(
        rules.slot_margin
    )
    upcoming_statuses = activity_status.where(
        is_current() & (F.col("begin_local") >= earliest_begin)
    )
    matches = point_join(
        get_standby_starts(upcoming_statuses, activity_code, rules),
        with_band(slots, rules).select("run_date", "slot_id", "person_id", *BAND),
        ["person_id"],
        "status_begin_local",
        BAND,
        grid=BAND_GRID,
    ).select("run_date", "slot_id", F.lit(1).alias("still_assigned"))

    slot_cols = standby_slot.columns
    category_idx = slot_cols.index("category")
    return (
        slots.join(matches, ["run_date", "slot_id"], "left")
        .where("still_assigned = 1 OR state = 'O'")
        .fillna(0, ["still_assigned"])
        .withColumns({"role": F.lit(rules.role), **split_category()})
        .select(
            "run_date",
            *slot_cols[:category_idx],
            "role",
            "seat",
            "base",
            "fleet",
            *slot_cols[category_idx + 1 :],
            "still_assigned"
        )
    )
