"""Per-pilot schedules, blocked periods and free reserve windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions.crew import CATEGORY
from rosterspan.functions.times import interval_lit
from rosterspan.operators.joins import overlap_join
from rosterspan.operators.periods import (
    UTC,
    Period,
    Variants,
    gaps,
    merge,
    merge_bounded,
)
from rosterspan.plans.availability.runs import PERSON_KEYS, BidCalendar, Runs
from rosterspan.plans.availability.statuses import ACTIVITY_KEYS
from rosterspan.rules import Rules

# The prefix that downstream planners expect on buffer codes.
BUFFER_PREFIX = "zPOST_"

SCHEDULE_COLUMNS = (
    *PERSON_KEYS,
    *CATEGORY,
    "bid_period",
    "code",
    "pairing_no",
    "trip_date",
    *UTC,
    "rest",
)
FREE_GAP = Period("free_begin_utc", "free_end_utc")


def merge_activity_entries(
    activities: DataFrame, variants: Variants | None = None
) -> DataFrame:
    """Merge activity periods into schedule entries, regardless of creation time."""
    return merge(activities, ACTIVITY_KEYS, variants=variants)


def build_schedule(
    activities: DataFrame, trips: DataFrame, variants: Variants | None = None
) -> DataFrame:
    """Build the schedule from unmerged activities and trip entries."""
    return (
        merge_activity_entries(activities, variants)
        .unionByName(trips, allowMissingColumns=True)
        .select(*SCHEDULE_COLUMNS)
    )


def build_blocked_periods(schedule: DataFrame, runs: Runs, rules: Rules) -> DataFrame:
    """Return the schedule plus a buffer of protected time after every non-reserve entry."""
    buffers = schedule.where(F.col("code") != rules.reserve_code).withColumns(
        {
            "code": F.concat(F.lit(BUFFER_PREFIX), "code"),
            "begin_utc": F.col("end_utc"),
            "end_utc": _buffer_end(runs, rules),
            "rest": F.lit(0),
        }
    )
    return schedule.unionByName(buffers)


def find_free_reserve_windows(
    schedule: DataFrame, runs: Runs, rules: Rules
) -> DataFrame:
    """Intersect reserve periods with the gaps between blocked periods, keeping each gap as ``FREE_GAP``.

    Only gaps between two blocked periods count, so a pilot needs a later entry to have a window.
    """
    is_reserve = F.col("code") == rules.reserve_code
    as_of = runs.as_of()
    group_keys = [*PERSON_KEYS, *CATEGORY]
    # Every buffer ends after the snapshot time, so no gap precedes it. Clamping start times to the
    # snapshot collapses each pilot's history into one row before the shuffle.
    blocked = schedule.where(~is_reserve).withColumns(
        {
            "begin_utc": F.greatest("begin_utc", as_of),
            "end_utc": _buffer_end(runs, rules),
        }
    )
    free_gaps = (
        gaps(blocked, group_keys, UTC, runs.variants)
        .drop(*CATEGORY)
        .withColumnsRenamed(UTC.renamed_to(FREE_GAP))
    )
    # Reserve periods in the schedule are already merged, except across bid periods.
    reserve = merge_bounded(
        schedule.where(is_reserve & (F.col("end_utc") > as_of)), group_keys
    )
    return overlap_join(reserve, free_gaps, PERSON_KEYS, UTC, FREE_GAP).withColumns(
        UTC.clipped_to(FREE_GAP)
    )


def count_standbys(
    entries: DataFrame, calendar: BidCalendar, runs: Runs, rules: Rules
) -> DataFrame:
    """Return each pilot's count of merged standbys in the target day's bid period, with the latest bounds."""
    in_period = runs.value(
        lambda run: F.col("bid_period").isin(calendar.names(run.target_day))
    )
    return (
        entries.where((F.col("code") == rules.standby_code) & in_period)
        .groupBy(*PERSON_KEYS)
        .agg(
            F.count("*").alias("standby_count"),
            F.max("begin_utc").alias("last_begin_utc"),
            F.max("end_utc").alias("last_end_utc"),
        )
    )


def _buffer_end(runs: Runs, rules: Rules) -> Column:
    """Return the buffer end, no earlier than the end of the notice period to prevent short-notice standby."""
    end, as_of = F.col("end_utc"), runs.as_of()
    is_upcoming_long_rest = (
        F.expr("rest = 1")
        & (F.expr("end_utc - begin_utc") >= interval_lit(rules.short_buffer_rest))
        & (end > as_of + interval_lit(rules.short_buffer_lead))
    )
    duration = F.when(
        is_upcoming_long_rest, interval_lit(rules.short_buffer)
    ).otherwise(interval_lit(rules.buffer))
    return F.greatest(end + duration, as_of + interval_lit(rules.notice))
