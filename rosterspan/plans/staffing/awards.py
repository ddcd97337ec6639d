"""Find eligible pilots for a run's unassigned slots and award the slots.

A pilot is eligible for a slot in their category that falls within their availability window, provided they
have quota remaining and the rest rule is not at risk. Category is a low-cardinality key whose groups grow
with the airline, so this module never materializes all eligible pilot-slot pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import CATEGORY
from rosterspan.operators.containment import enclosing
from rosterspan.operators.groups import join_groups
from rosterspan.operators.matching import (
    MatchSide,
    match_across_pools,
    match_by_priority,
)
from rosterspan.operators.periods import LOCAL
from rosterspan.operators.sweeps import WindowFrame, RunningAggregate, sweep_at

CATEGORY_DAY_KEYS = (*CATEGORY, "slot_date")


def is_usable() -> Column:
    """Return whether an availability row has no rest rule violation and has standby quota remaining."""
    return F.expr("violation_30_168 = 0 AND standby_remaining > 0")


def most_senior_first() -> Column:
    """Return the sort key for people: seniority number (nulls last), then id."""
    return F.struct(F.isnull("seniority").alias("unranked"), "seniority", "person_id")


def most_urgent_first() -> Column:
    """Return the sort key for slots: priority (nulls last), then start time."""
    return F.struct(F.isnull("priority").alias("unranked"), "priority", "begin_local")


def get_usable_pilots(quota: DataFrame) -> DataFrame:
    """Return the usable availability window per pilot and category, with the pilot's lowest seniority number.

    A pilot's availability rows share an end time, so the window with the earliest start contains all the others.
    """
    return (
        quota.groupBy("person_id", *CATEGORY)
        .agg(
            F.min("seniority").alias("seniority"),
            F.min(F.when(is_usable(), F.col("begin_local"))).alias("begin_local"),
            F.max("end_local").alias("end_local"),
        )
        .withColumn(
            "seniority", F.min("seniority").over(Window.partitionBy("person_id"))
        )
        .where(LOCAL.is_proper())
    )


def filter_unassigned_slots(slots: DataFrame) -> DataFrame:
    """Return the unassigned slots with their ``slot_date``."""
    return slots.where("still_assigned = 0").select(
        "slot_id",
        *CATEGORY,
        times.date_of("begin_local").alias("slot_date"),
        *LOCAL,
        "priority"
    )


def compare_supply_and_demand(
    quota: DataFrame, preferences: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return the target day's pilot counts, slot counts and shortfall per category."""
    volunteers = (
        preferences.select("person_id")
        .distinct()
        .withColumn("volunteered", F.lit(True))
    )
    supply = (
        quota.groupBy(*CATEGORY, "person_id")
        .agg(F.bool_or(is_usable()).alias("is_usable"))
        .join(volunteers, "person_id", "left")
    )
    demand = slots.where("CAST(begin_local AS DATE) = run_date + 1").select(
        *CATEGORY, "slot_id", "still_assigned"
    )
    return (
        supply.unionByName(demand.distinct(), allowMissingColumns=True)
        .groupBy(*CATEGORY)
        .agg(
            F.count("person_id").alias("available"),
            F.expr("count_if(is_usable) AS usable"),
            F.expr("count_if(is_usable AND volunteered) AS volunteers"),
            F.expr("count_if(still_assigned = 0) AS unassigned_slots"),
            F.expr("count_if(still_assigned = 1) AS assigned_slots"),
        )
        .withColumn("shortfall", F.expr("greatest(unassigned_slots - usable, 0)"))
    )


def shortlist_candidates(slots: DataFrame, pilots: DataFrame, top_n: int) -> DataFrame:
    """Rank each slot's ``top_n`` most senior eligible pilots. A slot with none gets one row with ``place`` 0."""
    eligible = enclosing(
        slots.where(LOCAL.is_proper()),
        pilots,
        CATEGORY,
        LOCAL,
        most_senior_first(),
        top_n,
    )
    return (
        join_groups(slots, eligible, [*CATEGORY, *LOCAL], "left")
        .select(
            "slot_id",
            "enclosing",
            F.posexplode_outer("best").alias("position", "pilot"),
        )
        .selectExpr(
            "slot_id",
            "coalesce(position + 1, 0) AS place",
            "pilot.person_id",
            "pilot.seniority",
            "coalesce(enclosing, 0) AS candidates",
        )
    )


def award_by_seniority(slots: DataFrame, pilots: DataFrame) -> DataFrame:
    """Award each pilot, in seniority order, the most urgent open slot that fits. Unfilled slots have a null pilot."""
    pilot_side = MatchSide(pilots, "person_id", most_senior_first())
    slot_side = MatchSide(slots, "slot_id", most_urgent_first())
    return slots.select("slot_id").join(
        match_across_pools(pilot_side, slot_side, CATEGORY, LOCAL), "slot_id", "left"
    )


def get_eligible_pilots_per_day(slots: DataFrame, pilots: DataFrame) -> DataFrame:
    """Return one row per pilot window and ``slot_date`` on which at least one slot fits the window."""
    pilot_days = join_groups(
        pilots, slots.select(*CATEGORY_DAY_KEYS).distinct(), CATEGORY
    )
    aggregates = {
        "begin_local": {
            "soonest_end": RunningAggregate(F.min, "end_local", WindowFrame.AT_OR_AFTER)
        }
    }
    with_min_end = sweep_at(
        pilot_days,
        slots.where(LOCAL.is_proper()),
        CATEGORY_DAY_KEYS,
        "begin_local",
        aggregates,
    )
    return with_min_end.where("soonest_end <= end_local").drop("soonest_end")


def compute_maximum_matching(slots: DataFrame, eligible_pilots: DataFrame) -> DataFrame:
    """Compute an assignment that covers as many slots as possible per category and day.

    Pilots are processed by ascending window end and matched to the earliest-starting slot that fits. This greedy
    choice is optimal: any slot that fits the current pilot ends early enough for all later pilots, so only its
    start time can rule it out, and the slot with the earliest start is the hardest to assign.
    """
    matches = match_by_priority(
        MatchSide(eligible_pilots, "person_id", F.col("end_local")),
        MatchSide(slots, "slot_id", F.col("begin_local")),
        pool=CATEGORY_DAY_KEYS,
        period=LOCAL,
    )
    return slots.join(matches, "slot_id").select(
        *CATEGORY_DAY_KEYS, "slot_id", "person_id"
    )


def summarize_coverage(
    slots: DataFrame, eligible_pilots: DataFrame, assignment: DataFrame
) -> DataFrame:
    """Count the slots, eligible pilots and covered slots per category and day."""
    dfs_by_kind = {"slots": slots, "people": eligible_pilots, "covered": assignment}
    tagged_dfs = (
        df.select(*CATEGORY_DAY_KEYS, F.lit(kind).alias("kind"))
        for kind, df in dfs_by_kind.items()
    )
    counts = (F.count_if(F.col("kind") == kind).alias(kind) for kind in dfs_by_kind)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*CATEGORY_DAY_KEYS).agg(*counts)
