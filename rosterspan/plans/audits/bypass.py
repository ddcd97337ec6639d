"""Detect seniority bypasses: slots awarded to a junior person when a more senior requester was available.

Slots and requests use the base's local time. Category and seniority are looked up as of ``day``, the midnight at the
start of the slot's begin date. All join inputs here grow with the history, so none is broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import extract_base, is_active_slot, get_base_timezone
from rosterspan.operators.containment import find_higher_priority_enclosing
from rosterspan.operators.groups import join_groups
from rosterspan.operators.joins import overlap_join, point_join
from rosterspan.operators.periods import LOCAL, UTC, Period
from rosterspan.plans.categories import (
    CATEGORY_GRID,
    EFFECTIVE_PERIOD,
    resolve_effective_periods,
)
from rosterspan.rules import Rules
from rosterspan.storage import stage

_POOL_KEYS = ("category", "day")
_DAYS = Period("first_day", "days_end")
_START_RANGE = Period("begin_local", "starts_until")
_FREE = Period("free_begin_local", "free_end_local")


def audit_awards(
    standby_slot: DataFrame,
    standby_request: DataFrame,
    seniority: DataFrame,
    home_categories: DataFrame,
    unused_reserve: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return each active award with its holder's ``seniority``, the ``passed_over`` count and the first person bypassed.

    A person was bypassed if they had a lower seniority number, belonged to the slot's category and were awarded no slot
    that day, and the slot fell within both one of their requests and one of their unused reserve periods.
    """
    seniority_periods = resolve_effective_periods(
        seniority, F.col("seniority_no")
    ).withColumnRenamed("winner", "seniority")
    seniority_periods, home_categories = stage(seniority_periods, "seniority"), stage(
        home_categories.select("person_id", "category", *EFFECTIVE_PERIOD), "homes"
    )

    def with_seniority(df: DataFrame, how: str) -> DataFrame:
        return point_join(
            df,
            seniority_periods,
            ["person_id"],
            "day",
            EFFECTIVE_PERIOD,
            how,
            CATEGORY_GRID,
        ).drop(*EFFECTIVE_PERIOD)

    awards = standby_slot.where(
        F.isnotnull("person_id") & LOCAL.is_proper() & is_active_slot()
    ).select(
        "slot_id",
        "person_id",
        "category",
        *LOCAL,
        times.start_of_day(times.date_of("begin_local")).alias("day")
    )
    awarded_days = awards.select("person_id", "day").distinct().hint("merge")
    unmet_requests = join_groups(
        _explode_requests_by_day(standby_request, home_categories, awards),
        awarded_days,
        awarded_days.columns,
        "left_anti",
    )
    eligible_requests = stage(
        with_seniority(
            _intersect_with_unused_reserve(
                unmet_requests, unused_reserve, home_categories, rules
            ),
            "inner",
        ),
        "claims",
    )
    awards = stage(with_seniority(awards, "left"), "awards")
    bypasses = find_higher_priority_enclosing(
        awards,
        eligible_requests,
        _POOL_KEYS,
        LOCAL,
        rank="seniority",
        owner="person_id",
    )
    return join_groups(
        awards, bypasses.hint("merge"), [*_POOL_KEYS, *LOCAL, "seniority"], "left"
    ).select(
        "slot_id",
        "person_id",
        "seniority",
        F.coalesce("ahead", F.lit(0)).alias("passed_over"),
        F.col("first").alias("first_person_id"),
    )


def _explode_requests_by_day(
    standby_request: DataFrame, home_categories: DataFrame, awards: DataFrame
) -> DataFrame:
    """Explode requests to each overlapped day with an award in the person's category, clipping the start to that day."""
    requests = (
        standby_request.where("request_type = 'T'")
        .select("person_id", *LOCAL)
        .distinct()
    )
    overlap_begin, overlap_end = LOCAL.common(EFFECTIVE_PERIOD)
    categorized_requests = overlap_join(
        requests, home_categories, ["person_id"], LOCAL, EFFECTIVE_PERIOD, CATEGORY_GRID
    ).withColumns(
        {
            _DAYS.begin: times.start_of_day(times.date_of(overlap_begin)),
            _DAYS.end: overlap_end,
        }
    )
    return (
        point_join(
            awards.select(*_POOL_KEYS).distinct(),
            categorized_requests,
            ["category"],
            "day",
            _DAYS,
        )
        .groupBy(
            "person_id",
            *_POOL_KEYS,
            F.greatest("begin_local", "day").alias("begin_local")
        )
        .agg(F.max("end_local").alias("end_local"))
    )


def _intersect_with_unused_reserve(
    requests: DataFrame,
    unused_reserve: DataFrame,
    home_categories: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Intersect each request with every unused reserve period that overlaps it on the request's day."""
    zone = get_base_timezone(extract_base("category"), rules).alias("zone")
    person_zones = home_categories.select("person_id", zone).distinct()
    free_periods = join_groups(
        unused_reserve, person_zones.hint("merge"), ["person_id"]
    ).select(
        "person_id",
        "zone",
        *(
            times.to_local(utc_col, "zone").alias(local_col)
            for utc_col, local_col in zip(UTC, _FREE)
        )
    )
    start_range_end = F.least(
        "end_local", F.col("day") + times.interval_lit(times.DAY)
    ).alias(_START_RANGE.end)
    return (
        overlap_join(
            requests.select("*", zone, start_range_end),
            free_periods,
            ["person_id", "zone"],
            _START_RANGE,
            _FREE,
        )
        .withColumns(LOCAL.clipped_to(_FREE))
        .select("person_id", *_POOL_KEYS, *LOCAL)
    )
