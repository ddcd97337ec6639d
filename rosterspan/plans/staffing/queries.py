"""Staffing queries over the source tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterspan.operators.versions import is_current
from rosterspan.plans.availability.plan import AvailabilityPlan, build_plan
from rosterspan.plans.availability.queries import RUN_DATE
from rosterspan.plans.availability.slots import get_standby_starts
from rosterspan.plans.staffing import awards, horizon, linking, requests
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sources.tables import Tables
from rosterspan.storage import checkpoint, create_scratch_folder


def standby_supply_demand(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the next day's available pilots and slots per category, and report the shortfall."""
    plan = build_plan(spark, data_dir, run_date, rules)
    return awards.compare_supply_and_demand(plan.quota, plan.preferences, plan.slots)


def slot_candidates(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    places: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the eligible pilot count and the most senior candidates for each unassigned slot."""
    return awards.shortlist_candidates(
        *_checkpoint_slots_and_pilots(build_plan(spark, data_dir, run_date, rules)),
        places
    )


def standby_award_by_seniority(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Award unassigned slots to available pilots in seniority order, at most one per pilot."""
    return awards.award_by_seniority(
        *_checkpoint_slots_and_pilots(build_plan(spark, data_dir, run_date, rules))
    )


def standby_multi_day_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Award slots across the full horizon, subject to buffers, rest, quotas and preferences."""
    return horizon.plan_horizon(build_plan(spark, data_dir, run_date, rules))


def first_choice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that are both the earliest and the most preferred per person and bid period."""
    return requests.get_first_choices(Tables(spark, data_dir)["standby_request"])


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often pilots who requested standby were awarded a slot in the requested period."""
    return requests.summarize_fulfilment(
        *Tables(spark, data_dir).open("standby_request", "standby_slot")
    )


def slot_preference_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each awarded slot's request type by assignee and preference number."""
    return requests.get_awarded_request_types(
        *Tables(spark, data_dir).open("standby_slot", "standby_request")
    )


def slot_nearest_standby(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each historical slot to the standby activity with the nearest start time."""
    slots, statuses, codes = Tables(spark, data_dir).open(
        "standby_slot", "activity_status", "activity_code"
    )
    return linking.find_nearest_standby(
        slots, get_standby_starts(statuses.where(is_current()), codes, rules), rules
    )


def _checkpoint_slots_and_pilots(plan: AvailabilityPlan) -> tuple[DataFrame, DataFrame]:
    return checkpoint(awards.filter_unassigned_slots(plan.slots)), checkpoint(
        awards.get_usable_pilots(plan.quota)
    )
