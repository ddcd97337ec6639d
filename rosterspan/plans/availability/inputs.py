"""Pushdown filters that limit database reads to the source rows a set of runs could use."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import any_of
from rosterspan.functions.crew import is_in_force, is_offer
from rosterspan.operators.versions import is_current
from rosterspan.plans.availability.listing import touches_day
from rosterspan.plans.availability.runs import BidCalendar, Runs
from rosterspan.plans.availability.trips import TRIP_TABLES
from rosterspan.rules import Rules


def build_source_filters(
    calendar: BidCalendar, runs: Runs, rules: Rules
) -> dict[str, Column | None]:
    """Build a predicate per table for ``Tables.fetched``, each matching a superset of the required rows."""
    target_days = [run.target_day for run in runs]
    is_visible = runs.is_visible_to_any()
    begin = F.col("begin_local")
    horizon = runs.dates[-1] + timedelta(days=rules.slot_horizon_days)
    return {
        **dict.fromkeys(("activity_code", "person")),
        **dict.fromkeys(
            ("activity_status", "person_category"), is_visible | is_current()
        ),
        **dict.fromkeys(TRIP_TABLES, is_visible),
        "monthly_quota": F.col("bid_period").isin(
            sorted({name for day in target_days for name in calendar.names(day)})
        ),
        "seniority": any_of(map(is_in_force, target_days)),
        "standby_request": is_offer() & any_of(map(touches_day, target_days)),
        "standby_slot": (begin >= times.start_of_day(runs.dates[0]))
        & (begin < times.start_of_day(horizon)),
    }
