"""Reserve utilization: time spent flying, spent on standby or left unused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import case_when
from rosterspan.operators.joins import overlap_join, point_join
from rosterspan.operators.periods import UTC, Period, cut, merge, subtract
from rosterspan.plans.categories import with_home_category
from rosterspan.plans.timelines.history import PERSON_DUTY_KEYS
from rosterspan.rules import Rules

RESERVE = Period("reserve_begin_utc", "reserve_end_utc")


def build_reserve_blocks(statuses: DataFrame, rules: Rules) -> DataFrame:
    """Merge each person's reserve statuses into contiguous blocks, with bounds in the ``RESERVE`` columns."""
    reserve_statuses = statuses.where(F.col("code") == rules.reserve_code)
    return merge(reserve_statuses, ["person_id"]).withColumnsRenamed(
        UTC.renamed_to(RESERVE)
    )


def intersect_duties_with_reserve(
    duties: DataFrame, reserve_blocks: DataFrame
) -> DataFrame:
    """Return the intersection of each duty with each reserve block it overlaps."""
    return (
        overlap_join(duties, reserve_blocks, ["person_id"], UTC, RESERVE)
        .withColumns(UTC.clipped_to(RESERVE))
        .select(*PERSON_DUTY_KEYS, RESERVE.begin, *UTC, UTC.seconds().alias("seconds"))
    )


def match_standbys_to_blocks(statuses: DataFrame, rules: Rules) -> DataFrame:
    """Return each standby with the reserve block that fully contains it, or nulls. Reads ``statuses`` twice."""
    standbys = statuses.where(F.col("code") == rules.standby_code).select(
        "status_id", "person_id", *UTC
    )
    # Blocks are disjoint, so only the one in which a standby begins can contain it.
    standbys_with_block = point_join(
        standbys,
        build_reserve_blocks(statuses, rules),
        ["person_id"],
        "begin_utc",
        RESERVE,
        "left",
    )
    is_contained = F.col(RESERVE.end) >= F.col("end_utc")
    return standbys_with_block.withColumns(
        {bound: F.when(is_contained, F.col(bound)) for bound in RESERVE}
    )


def find_unused_reserve(bookings: DataFrame, rules: Rules) -> DataFrame:
    """Subtract all other activities and duties from each person's reserve periods."""
    return subtract(
        bookings, ["person_id"], removes=~F.col("code").eqNullSafe(rules.reserve_code)
    )


def compute_hourly_coverage(
    periods: DataFrame, home_categories: DataFrame
) -> DataFrame:
    """Count the people covered by ``periods`` per category at the start of each hour.

    Each person's periods must be disjoint. Identical hour ranges are aggregated before exploding,
    which avoids generating a row per person and hour.
    """
    hour_ranges = (
        cut(periods, times.DAY, "day")
        .withColumn(
            "first_hour",
            times.grid_index(times.previous_timestamp("begin_utc"), times.HOUR) + 1,
        )
        .withColumn(
            "last_hour",
            times.grid_index(times.previous_timestamp("end_utc"), times.HOUR),
        )
        .where("first_hour <= last_hour")
    )
    return (
        with_home_category(hour_ranges, "day", home_categories)
        .groupBy("category", "first_hour", "last_hour")
        .count()
        .withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))
        .groupBy("category", times.grid_timestamp("hour", times.HOUR).alias("hour_utc"))
        .agg(F.sum("count").alias("people"))
    )


def reconcile_quota(
    statuses: DataFrame, monthly_quota: DataFrame, rules: Rules
) -> DataFrame:
    """Compare scheduled standby counts with the quota system's counts per person and bid period."""
    keys = ["person_id", "bid_period"]
    standbys = statuses.where(
        (F.col("code") == rules.standby_code) & F.col("bid_period").isNotNull()
    )
    scheduled_counts = (
        merge(standbys, keys).groupBy(*keys).agg(F.count("*").alias("scheduled"))
    )
    recorded_counts = monthly_quota.groupBy(*keys).agg(
        F.max("standby_count").alias("recorded")
    )
    comparison_result = case_when(
        {
            "unrecorded": F.isnull("recorded"),
            "equal": F.expr("recorded = scheduled"),
            "quota_higher": F.expr("recorded > scheduled"),
        },
        otherwise="quota_lower",
    )
    return (
        scheduled_counts.join(recorded_counts, keys, "full")
        .fillna(0, ["scheduled"])
        .withColumn("verdict", comparison_result)
    )
