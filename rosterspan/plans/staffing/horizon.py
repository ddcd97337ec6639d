"""Multi-day standby plan covering the full slot horizon.

Days are processed in order, with at most one slot awarded per pilot per day. Pilots who requested the day
have priority, followed by those available if needed, then everyone else. Each group is ordered by seniority.
Every award satisfies the following constraints, taking all prior awards into account:

* the slot falls within a usable window of free reserve time in which the rest rule is satisfied;
* the slot begins no earlier than the end of the pilot's previous award plus the configured buffer;
* the pilot has remaining quota in the bid period containing the slot date.

Standby only replaces reserve time, which does not count as rest, so awards never reduce a pilot's rest.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import (
    CATEGORY,
    is_in_force,
    is_offer,
    preference_type,
    get_base_timezone,
)
from rosterspan.operators.joins import overlap_join
from rosterspan.operators.matching import MatchSide, match_across_pools
from rosterspan.operators.periods import LOCAL, UTC
from rosterspan.plans.availability.listing import is_long_enough, touches_day
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.rest import VALID, merge_valid_spans
from rosterspan.plans.availability.runs import PERSON_KEYS, explode_by_date
from rosterspan.plans.staffing.awards import (
    most_senior_first,
    most_urgent_first,
    filter_unassigned_slots,
)
from rosterspan.rules import Rules
from rosterspan.storage import checkpoint, stage

_PERSON_DAY_KEYS = ["person_id", "slot_date"]


def plan_horizon(plan: AvailabilityPlan) -> DataFrame:
    """Return each unassigned slot of a single run with its awarded pilot, preference type and remaining quota."""
    (run,) = plan.runs
    days = [
        run.run_date + timedelta(days=offset)
        for offset in range(plan.rules.slot_horizon_days)
    ]
    windows = _get_rest_compliant_windows(plan.on_reserve(days=len(days) - 1))
    slots = checkpoint(
        _with_utc_period(filter_unassigned_slots(plan.slots), plan.rules)
    )
    candidates = checkpoint(
        windows.join(_get_daily_pilot_state(plan, days), "person_id")
    )

    awards = None
    for day in days:
        daily_awards = _award_day(slots, candidates, awards, day)
        awards = stage(
            daily_awards if awards is None else awards.union(daily_awards), "awards"
        )
    return slots.join(awards, "slot_id", "left").select(
        "slot_id",
        *CATEGORY,
        "slot_date",
        *LOCAL,
        "person_id",
        F.when(is_offer(), preference_type()).alias("preference_type"),
        "standby_remaining",
    )


def _with_utc_period(slots: DataFrame, rules: Rules) -> DataFrame:
    """Add each slot's half-open UTC period and ``free_again``, the slot end plus the buffer."""
    zone = get_base_timezone("base", rules)
    begin = times.to_utc("begin_local", zone)
    end = F.when(
        LOCAL.is_proper(), times.to_utc(times.to_exclusive_end("end_local"), zone)
    )
    return slots.withColumns(
        {
            "begin_utc": begin,
            "end_utc": end,
            "free_again": end + times.interval_lit(rules.buffer),
        }
    )


def _get_rest_compliant_windows(plan: AvailabilityPlan) -> DataFrame:
    """Return usable windows for people in the person table, clipped to spans that satisfy the rest rule."""
    windows = plan.windows.where(is_long_enough(plan.rules)).join(
        plan.tables["person"], "person_id", "left_semi"
    )
    compliant_windows = overlap_join(
        windows, merge_valid_spans(plan.rests), PERSON_KEYS, UTC, VALID
    )
    return (
        compliant_windows.withColumns(UTC.clipped_to(VALID))
        .select("person_id", *CATEGORY, *UTC)
        .distinct()
    )


def _get_daily_pilot_state(plan: AvailabilityPlan, days: Sequence[date]) -> DataFrame:
    """Return the minimum remaining quota, seniority and highest-priority offer per person and day.

    As in the published list, a quota only applies if the person has a seniority number in effect.
    """

    def group_by_person_day(
        table_name: str, predicate: Callable[[date], Column]
    ) -> GroupedData:
        return explode_by_date(
            plan.tables[table_name], "slot_date", {day: predicate(day) for day in days}
        ).groupBy(*_PERSON_DAY_KEYS)

    quotas = group_by_person_day(
        "monthly_quota", lambda day: F.col("bid_period").isin(plan.calendar.names(day))
    )
    seniority = group_by_person_day("seniority", is_in_force)
    offers = group_by_person_day(
        "standby_request", lambda day: is_offer() & touches_day(day)
    )
    remaining_quota = F.expr(
        "min(coalesce(standby_allowed, 0L) - coalesce(standby_count, 0)) AS quota_left"
    )
    return (
        quotas.agg(F.min("bid_period").alias("bid_period"), remaining_quota)
        .join(seniority.agg(F.min("seniority_no").alias("seniority")), _PERSON_DAY_KEYS)
        .join(
            offers.agg(F.min("request_type").alias("request_type")),
            _PERSON_DAY_KEYS,
            "left",
        )
    )


def _award_day(
    slots: DataFrame, candidates: DataFrame, prior_awards: DataFrame | None, day: date
) -> DataFrame:
    slots, pilots = (df.where(F.col("slot_date") == day) for df in (slots, candidates))
    if prior_awards is not None:
        pilots = _apply_prior_awards(pilots, prior_awards)
    pilots = pilots.where("quota_left > 0")
    # An explicit request (T) sorts before an "if needed" offer (V).
    pilot_priority = F.struct(
        F.isnull("request_type").alias("silent"), "request_type", most_senior_first()
    )
    matches = match_across_pools(
        MatchSide(pilots, "person_id", pilot_priority),
        MatchSide(slots, "slot_id", most_urgent_first()),
        CATEGORY,
        UTC,
    )
    pilot_details = pilots.selectExpr(
        "person_id", "bid_period", "request_type", "quota_left - 1 AS standby_remaining"
    )
    return matches.join(pilot_details.distinct(), "person_id").join(
        slots.select("slot_id", "free_again"), "slot_id"
    )


def _apply_prior_awards(pilots: DataFrame, awards: DataFrame) -> DataFrame:
    """Reduce the pilots' quotas and clip their windows to account for prior awards (at most one per day)."""
    awards_by_pilot = awards.groupBy("person_id").agg(
        F.max("free_again").alias("free_again"),
        F.collect_list("bid_period").alias("charged"),
    )
    used_quota = F.expr(
        "coalesce(array_size(filter(charged, period -> period = bid_period)), 0)"
    )
    return pilots.join(awards_by_pilot, "person_id", "left").withColumns(
        {
            "begin_utc": F.greatest("begin_utc", "free_again"),
            "quota_left": F.col("quota_left") - used_quota,
        }
    )
