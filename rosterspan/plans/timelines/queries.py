"""Full-history queries over the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from rosterspan.operators.periods import UTC, gaps
from rosterspan.operators.sweeps import drop_contained_periods, count_overlaps
from rosterspan.plans.categories import (
    resolve_home_categories,
    with_home_category,
    with_known_category,
)
from rosterspan.plans.timelines import (
    calendars,
    collisions,
    fatigue,
    history,
    reserve,
    statistics,
)
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sources.tables import Tables
from rosterspan.storage import stage


def status_periods(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the full activity history as cleaned half-open periods."""
    return history.load_active_statuses(Tables(spark, data_dir), rules)


def worked_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's worked duties, with misdated overnight release times corrected."""
    return history.duties(Tables(spark, data_dir))


def period_coalesce(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge and count overlapping or adjacent activities per person and code."""
    return history.merge_by_code(status_periods(spark, data_dir, rules))


def period_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the gaps in each person's combined activity and duty history."""
    return gaps(_load_bookings(spark, data_dir, rules), ["person_id"]).withColumn(
        "seconds", UTC.seconds()
    )


def period_intersect(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the intersections of each person's duties and reserve blocks."""
    blocks = reserve.build_reserve_blocks(status_periods(spark, data_dir, rules), rules)
    return reserve.intersect_duties_with_reserve(worked_duties(spark, data_dir), blocks)


def period_subtract(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the unused reserve time that remains after subtracting all other activities and duties."""
    return reserve.find_unused_reserve(
        _load_bookings(spark, data_dir, rules), rules
    ).withColumn("seconds", UTC.seconds())


def standby_within_reserve(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each standby to the reserve block that fully contains it, if any."""
    return reserve.match_standbys_to_blocks(
        status_periods(spark, data_dir, rules), rules
    )


def reserve_coverage_hourly(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the people on unused reserve per category at the start of each hour."""
    return reserve.compute_hourly_coverage(
        period_subtract(spark, data_dir, rules), _load_home_categories(spark, data_dir)
    )


def quota_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the quota system's standby counts with the standbys in the schedule."""
    tables = Tables(spark, data_dir)
    return reserve.reconcile_quota(
        history.load_active_statuses(tables, rules), tables["monthly_quota"], rules
    )


def status_home_category(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each activity with the person's home category as of its start date."""
    statuses_with_category = with_home_category(
        status_periods(spark, data_dir, rules),
        "begin_utc",
        _load_home_categories(spark, data_dir),
    )
    return statuses_with_category.select(
        "status_id", "person_id", "category", "effective_date"
    )


def status_category_as_known(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each activity with its category as known to schedulers when the activity was created."""
    tables = Tables(spark, data_dir)
    statuses = history.load_active_statuses(tables, rules).select(
        "status_id", "person_id", "begin_utc", "created_utc"
    )
    statuses_with_category = with_known_category(
        statuses, "begin_utc", "created_utc", tables["person_category"]
    )
    return statuses_with_category.drop("begin_utc", "created_utc")


def period_localize(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert each activity to the local time of the person's home base."""
    return calendars.convert_to_local_times(
        _load_statuses_with_zone(spark, data_dir, rules)
    )


def local_time_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find active statuses with an incorrect ``begin_local``, which can make an assigned slot appear unassigned."""
    active_statuses = history.load_current_records(
        Tables(spark, data_dir), "activity_status"
    ).where("active = 'Y'")
    return calendars.find_invalid_local_begins(
        calendars.with_home_zone(
            active_statuses, _load_home_categories(spark, data_dir), rules
        )
    )


def period_split_days(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum activity time per person, activity code and local calendar day."""
    return calendars.sum_time_per_local_day(
        _load_statuses_with_zone(spark, data_dir, rules)
    )


def bid_period_allocation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate activity time to the bid periods it overlaps."""
    tables = Tables(spark, data_dir)
    return calendars.sum_time_per_bid_period(
        history.load_active_statuses(tables, rules), tables["bid_period"]
    )


def periods_not_contained(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the activities that are not contained in a different period for the same person."""
    statuses = status_periods(spark, data_dir, rules).select(
        "status_id", "person_id", "code", *UTC
    )
    return drop_contained_periods(stage(statuses, "statuses"), ["person_id"])


def period_overlap_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each activity, count the same person's other activities that overlap it."""
    statuses = status_periods(spark, data_dir, rules).select(
        "status_id", "person_id", *UTC
    )
    return count_overlaps(stage(statuses, "statuses"), ["person_id"], "status_id")


def timeline_latest_wins(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one timeline per person, giving precedence to the most recently created activity."""
    return collisions.resolve_overlaps_by_latest(status_periods(spark, data_dir, rules))


def duty_status_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each duty with its conflicting activities, if any."""
    return collisions.find_duty_conflicts(
        _stage_duties(spark, data_dir), status_periods(spark, data_dir, rules), rules
    )


def double_booked_spans(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the periods in which a person has two or more concurrent non-reserve bookings."""
    return collisions.find_double_bookings(
        _load_bookings(spark, data_dir, rules), rules
    )


def peak_concurrent_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent duties across all crew."""
    return collisions.compute_daily_peaks(worked_duties(spark, data_dir))


def rest_validity_spans(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the spans in which each person's recorded rest satisfies the rest rule."""
    return fatigue.build_validity_spans(status_periods(spark, data_dir, rules), rules)


def rest_rule_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check each worked duty against the rest rule."""
    duties = _stage_duties(spark, data_dir)
    bookings = history.build_bookings(status_periods(spark, data_dir, rules), duties)
    return fatigue.audit_rest_rule(duties.drop("end_utc"), bookings, rules)


def rolling_duty_time(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each duty, compute total duty time in the lookback period and the rest before the duty."""
    return fatigue.compute_rolling_duty_time(_stage_duties(spark, data_dir), rules)


def short_notice_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize advance notice per bid period and activity code."""
    return statistics.summarize_notice(status_periods(spark, data_dir, rules), rules)


def approx_people_by_code(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct people per activity code, by week and across all weeks."""
    return statistics.estimate_weekly_head_counts(
        status_periods(spark, data_dir, rules)
    )


def approx_duty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duty duration quantiles per bid period and number of legs."""
    return statistics.estimate_duty_length_quantiles(worked_duties(spark, data_dir))


def _load_bookings(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return history.build_bookings(
        status_periods(spark, data_dir, rules), worked_duties(spark, data_dir)
    )


def _load_home_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_home_categories(Tables(spark, data_dir)["person_category"])


def _load_statuses_with_zone(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    return calendars.with_home_zone(
        status_periods(spark, data_dir, rules),
        _load_home_categories(spark, data_dir),
        rules,
    )


def _stage_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        worked_duties(spark, data_dir).select(*history.PERSON_DUTY_KEYS, *UTC), "duties"
    )
