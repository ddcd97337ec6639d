"""Queries that audit past standby decisions using the source tables in ``data_dir``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterspan.operators.periods import UTC
from rosterspan.plans.audits import bypass, compliance, outcomes
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Runs, date_range
from rosterspan.plans.categories import resolve_home_categories
from rosterspan.plans.timelines import history, reserve
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sources.tables import Tables
from rosterspan.storage import stage

REVIEWED_DATES = tuple(date_range(date(2024, 1, 14), date(2024, 1, 20)))


def availability_outcomes(
    spark: SparkSession,
    data_dir: str,
    run_dates: Iterable[date] = REVIEWED_DATES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Break down each listed pilot's offered time by final outcome, such as flown, standby or unused."""
    tables = Tables(spark, data_dir)
    runs = Runs.on(*run_dates, rules=rules)
    offered_periods = stage(
        outcomes.build_offered_periods(
            AvailabilityPlan(tables, runs, rules).listed_windows
        ),
        "offered",
    )
    return outcomes.sum_seconds_by_outcome(
        offered_periods,
        _load_bookings(tables, rules).where(outcomes.is_near_target_days(runs)),
        rules,
    )


def standby_compliance_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check every historical standby against the notice, buffer, rest and monthly quota rules."""
    tables = Tables(spark, data_dir)
    duties = stage(
        history.duties(tables).select("person_id", "trip_id", *UTC), "duties"
    )
    return compliance.audit_standbys(
        history.load_active_statuses(tables, rules),
        duties,
        tables["monthly_quota"],
        rules,
    )


def seniority_bypass_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each awarded slot, count the more senior people who requested that time and were available."""
    tables = Tables(spark, data_dir)
    sources = tables.open("standby_slot", "standby_request", "seniority")
    unused_reserve = reserve.find_unused_reserve(_load_bookings(tables, rules), rules)
    return bypass.audit_awards(
        *sources,
        resolve_home_categories(tables["person_category"]),
        unused_reserve,
        rules
    )


def _load_bookings(tables: Tables, rules: Rules) -> DataFrame:
    return history.build_bookings(
        history.load_active_statuses(tables, rules), history.duties(tables)
    )
