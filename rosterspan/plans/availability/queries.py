"""The results and intermediate stages of one daily run, from the source tables in ``data_dir``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rosterspan.functions.crew import CATEGORY, get_base_timezone
from rosterspan.operators.periods import UTC
from rosterspan.plans.activities import classify_codes, count_code_usage
from rosterspan.plans.availability import explain, rest, schedule, statuses, trips
from rosterspan.plans.availability.plan import AvailabilityPlan, build_plan
from rosterspan.plans.availability.runs import Runs
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sources.tables import Tables

RUN_DATE = date(2024, 1, 15)


def rest_code_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each activity code as rest or work and count its usage."""
    tables = Tables(spark, data_dir)
    return count_code_usage(
        tables["activity_status"], classify_codes(tables["activity_code"], rules)
    )


def category_in_force(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each person's base, fleet, seat and time zone for the target day."""
    return build_plan(spark, data_dir, run_date, rules).category_rows.select(
        "person_id",
        *CATEGORY,
        get_base_timezone("base", rules).alias("zone"),
        "effective_date",
        "expiry_date"
    )


def status_timeline(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each pilot's activities around the target day as merged periods with a rest flag."""
    return statuses.build_timeline(
        build_plan(spark, data_dir, run_date, rules).activities
    ).drop("run_date")


def duty_periods(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each leg that a pilot works around the target day, with its duty period."""
    plan = build_plan(spark, data_dir, run_date, rules)
    return trips.build_leg_periods(plan.trip_snapshot, plan.category_rows).drop(
        "run_date"
    )


def layover_periods(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rest period after each duty of a pilot's trips."""
    return (
        build_plan(spark, data_dir, run_date, rules)
        .trip_entries.where("rest = 1")
        .drop("run_date", "code", "rest")
    )


def full_schedule(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each pilot's timeline of activities, whole trips and layovers."""
    return build_plan(spark, data_dir, run_date, rules).schedule.drop("run_date")


def blocked_time(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each pilot's schedule plus the buffers in which no standby may start."""
    plan = build_plan(spark, data_dir, run_date, rules)
    return schedule.build_blocked_periods(plan.schedule, plan.runs, rules).drop(
        "run_date"
    )


def idle_gaps(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the unscheduled gaps between each pilot's schedule entries."""
    return rest.find_idle_periods(
        build_plan(spark, data_dir, run_date, rules).schedule
    ).drop("run_date")


def rest_pieces(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each pilot's distinct rest periods, with the time each became known."""
    plan = build_plan(spark, data_dir, run_date, rules)
    return (
        rest.build_rest_periods(plan.activities, plan.schedule)
        .drop("run_date")
        .distinct()
    )


def prospective_rest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return continuous rest periods known in advance, with the span in which each satisfies the rest rule."""
    return build_plan(spark, data_dir, run_date, rules).rests.drop("run_date")


def reserve_windows(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all upcoming free reserve windows, flagged for rest rule violations."""
    plan = build_plan(spark, data_dir, run_date, rules).on_reserve()
    return (
        rest.flag_violations(plan.windows, rest.merge_valid_spans(plan.rests))
        .drop("run_date")
        .distinct()
    )


def unrested_reserve(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return upcoming free reserve time that cannot be used unless the pilot is given a rest first."""
    plan = build_plan(spark, data_dir, run_date, rules).on_reserve()
    unrested_periods = rest.subtract_valid_spans(
        plan.windows, rest.merge_valid_spans(plan.rests)
    )
    return unrested_periods.drop("run_date").withColumn("seconds", UTC.seconds())


def standby_tally(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each pilot's standby count in the target day's bid period, with the latest standby's bounds."""
    plan = build_plan(spark, data_dir, run_date, rules)
    entries = schedule.merge_activity_entries(plan.activities)
    return schedule.count_standbys(entries, plan.calendar, plan.runs, rules).drop(
        "run_date"
    )


def next_day_availability(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the reserve pilots available for standby tomorrow, flagging potential rest rule violations."""
    return build_plan(spark, data_dir, run_date, rules).availability.drop("run_date")


def quota_remaining(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return tomorrow's available pilots with their seniority number and remaining standby quota."""
    return build_plan(spark, data_dir, run_date, rules).quota.drop("run_date")


def standby_preferences(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the available pilots' standby requests that overlap tomorrow."""
    return build_plan(spark, data_dir, run_date, rules).preferences.drop("run_date")


def open_slots(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the upcoming standby slots that are open or still assigned."""
    return build_plan(spark, data_dir, run_date, rules).slots


def availability_reasons(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the reason each person is included in or excluded from tomorrow's availability list."""
    return explain.get_availability_reasons(
        build_plan(spark, data_dir, run_date, rules)
    ).drop("run_date")


def repeated_listings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the pilots duplicated in the published list because of conflicting source rows."""
    return explain.repeated_listings(
        build_plan(spark, data_dir, run_date, rules).quota
    ).drop("run_date")


def availability_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the pilots added to, removed from or still on the availability list since the previous day's run."""
    previous_run_date = run_date - timedelta(days=1)
    plan = AvailabilityPlan(
        Tables(spark, data_dir),
        Runs.on(previous_run_date, run_date, rules=rules),
        rules,
    )
    return explain.diff_runs(plan.availability, previous_run_date, run_date)
