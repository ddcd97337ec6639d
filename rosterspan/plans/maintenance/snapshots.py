"""Point-in-time queries over the versioned tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import clamp, flag
from rosterspan.operators.periods import Period, to_boundary_events, merge
from rosterspan.operators.versions import VALIDITY, join_histories, snapshot_diff
from rosterspan.plans.availability.runs import Run, date_range
from rosterspan.rules import Rules

# Change detection uses only the columns that affect how the daily run interprets a status.
COMPARED_COLUMNS = (
    "person_id",
    "code_id",
    "bid_period",
    "role",
    "active",
    "begin_utc",
    "end_utc",
)

_VISIBLE_RUNS = Period("first_run", "after_last_run")
_TRIP = Period("trip_valid_from", "trip_valid_to")
_DUTY = Period("duty_valid_from", "duty_valid_to")


def diff_statuses(
    activity_status: DataFrame, old: datetime, new: datetime
) -> DataFrame:
    """Return the statuses that were added, removed or changed between two snapshots."""
    return snapshot_diff(
        activity_status, ["status_id"], COMPARED_COLUMNS, old, new
    ).select(
        "status_id",
        F.coalesce("new.person_id", "old.person_id").alias("person_id"),
        "change",
        "changed_columns",
    )


def build_duty_history(trip: DataFrame, trip_duty: DataFrame) -> DataFrame:
    """Join the trip and duty histories into one versioned table with their combined state per validity period."""
    duty_cols = ["actual_release_utc", "layover_minutes"]
    trips = trip.select("trip_id", "action", *VALIDITY).withColumnsRenamed(
        VALIDITY.renamed_to(_TRIP)
    )
    duties = trip_duty.select(
        "trip_id", "duty_seq", *duty_cols, *VALIDITY
    ).withColumnsRenamed(VALIDITY.renamed_to(_DUTY))
    return join_histories(
        trips.distinct(), duties.distinct(), ["trip_id"], _TRIP, _DUTY
    ).select(
        "trip_id", "duty_seq", _TRIP.begin, _DUTY.begin, *VALIDITY, "action", *duty_cols
    )


def count_active_statuses_per_run(
    activity_status: DataFrame, first: date, last: date, rules: Rules
) -> DataFrame:
    """Count the active statuses per ``code_id`` in the snapshot of each run date from ``first`` to ``last``.

    Statuses are not exploded per date. Each is converted to ranges of run dates, and a running sum over the
    range boundaries gives the count for every date, so a long date range costs about the same as a short one.
    """
    runs = [Run.on(run_date, rules) for run_date in date_range(first, last)]
    active_statuses = activity_status.where("active = 'Y'").select(
        "status_id",
        "code_id",
        _first_run_at_or_after(F.col("valid_from"), runs).alias(_VISIBLE_RUNS.begin),
        _first_run_at_or_after(
            F.coalesce("valid_to", times.max_timestamp()), runs
        ).alias(_VISIBLE_RUNS.end),
    )
    run_ranges = merge(
        active_statuses.where(_VISIBLE_RUNS.is_proper()),
        ["status_id", "code_id"],
        _VISIBLE_RUNS,
    )
    date_window = Window.partitionBy("code_id").orderBy("day_no")
    return (
        to_boundary_events(run_ranges, _VISIBLE_RUNS)
        .groupBy("code_id", F.unix_date(times.date_of("at")).alias("day_no"))
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "statuses": F.sum("step").over(date_window),
                "next_change": F.lead("day_no").over(date_window),
            }
        )
        .where("statuses > 0")
        .withColumn("day_no", F.expr("explode(sequence(day_no, next_change - 1))"))
        .select(
            F.date_from_unix_date("day_no").alias("run_date"), "code_id", "statuses"
        )
    )


def _first_run_at_or_after(timestamp: Column, runs: Sequence[Run]) -> Column:
    """Return midnight on the date of the first run at or after ``timestamp``, or on the day after the last run if none.

    DST changes shift a snapshot by far less than half a day, so rounding the elapsed days finds the nearest run.
    """
    snapshots = F.split(
        F.lit(",".join(run.as_of.isoformat() for run in runs)), ","
    ).cast("array<timestamp_ntz>")
    elapsed_days = (
        times.seconds_between(times.timestamp_ntz_lit(runs[0].as_of), timestamp)
        / times.DAY.total_seconds()
    )
    run_index = clamp(F.rint(elapsed_days).cast("int"), 0, len(runs) - 1)
    return times.start_of_day(
        F.date_add(
            F.lit(runs[0].run_date), run_index + flag(timestamp > snapshots[run_index])
        )
    )
