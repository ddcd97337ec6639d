"""Explain why people are included in or excluded from the availability list, and how it changed between runs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions.columns import case_when
from rosterspan.functions.crew import CATEGORY, get_base_timezone
from rosterspan.plans.availability.listing import begins_on_target_day, is_long_enough
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import PERSON_KEYS
from rosterspan.storage import checkpoint

# Reason codes in eligibility check order. Each person is assigned the last one they reach.
REASONS = (
    "no_category",
    "no_reserve",
    "no_window",
    "unknown_base",
    "other_day",
    "too_short",
    "rest_rule",
    "available",
)


def get_availability_reasons(plan: AvailabilityPlan) -> DataFrame:
    """Return one row per run and known person, with their exclusion reason or ``available``."""
    rules = plan.rules
    ordered_reasons = F.lit(list(REASONS))
    windows = checkpoint(plan.windows)
    window_reason = case_when(
        {
            "unknown_base": get_base_timezone("base", rules).isNull(),
            "other_day": ~begins_on_target_day(rules),
            "too_short": ~is_long_enough(rules),
        },
        otherwise="rest_rule",
    )

    def select_reason_rank(df: DataFrame, reason: Column | str) -> DataFrame:
        return df.select(
            *PERSON_KEYS,
            F.array_position(ordered_reasons, reason).cast("int").alias("hurdle")
        )

    person_reasons = (
        select_reason_rank(plan.categories, "no_reserve")
        .union(
            select_reason_rank(
                plan.schedule.where(F.col("code") == rules.reserve_code), "no_window"
            )
        )
        .union(select_reason_rank(windows, window_reason))
        .union(
            select_reason_rank(
                plan.list_available(plan.activities, plan.schedule, windows),
                "available",
            )
        )
        .groupBy(*PERSON_KEYS)
        .agg(F.element_at(ordered_reasons, F.max("hurdle")).alias("reason"))
    )
    people = plan.runs.select(
        plan.tables["person"].select("person_id"), lambda run: F.lit(True)
    )
    return people.join(person_reasons, list(PERSON_KEYS), "left").fillna(
        REASONS[0], ["reason"]
    )


def diff_runs(availability: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Compare two runs' lists, labeling each person as added, removed or kept, with metrics from both runs."""
    is_old = F.col("run_date") == old_date
    is_new = F.col("run_date") == new_date
    days = F.col("availability_days")
    violation = F.col("violation_30_168")
    metrics = {
        "old_days": F.max(F.when(is_old, days)),
        "new_days": F.max(F.when(is_new, days)),
        "old_violation": F.min(F.when(is_old, violation)),
        "new_violation": F.min(F.when(is_new, violation)),
    }
    change_type = case_when(
        {"added": F.isnull("old_days"), "removed": F.isnull("new_days")},
        otherwise="kept",
    )
    return (
        availability.where(is_old | is_new)
        .groupBy("person_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("person_id", change_type.alias("change"), *metrics)
    )


def repeated_listings(quota: DataFrame) -> DataFrame:
    """Find pilots with multiple rows on the published list, with distinct counts showing which sources conflict."""
    columns_by_source = {
        "categories": CATEGORY,
        "seniority_numbers": ("seniority",),
        "quotas": (
            "standby_count",
            "standby_allowed",
            "pickup_limit_minutes",
            "guarantee_minutes",
        ),
    }
    distinct_counts = (
        F.count_distinct(F.struct(*columns)).alias(name)
        for name, columns in columns_by_source.items()
    )
    return (
        quota.groupBy(*PERSON_KEYS)
        .agg(F.count("*").alias("listed_rows"), *distinct_counts)
        .where("listed_rows > 1")
    )
