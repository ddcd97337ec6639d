"""Tests for the shuffle behavior of multi-run availability plans."""

import re
from datetime import timedelta

import pytest

from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Runs
from tests.builders import RUN_DATE, RosterBuilder, at, to_multiset, get_physical_plan

NEXT_DATE = RUN_DATE + timedelta(days=1)


@pytest.fixture
def plan(spark, tmp_path):
    roster = RosterBuilder()
    roster.pilot("edited")
    roster.status("edited", "LC", -11, 85)
    roster.status("edited", "XX", 85, 99, valid_to=at(1))
    roster.status("edited", "TRNG", 85, 99, valid_from=at(1))
    return AvailabilityPlan(roster.write(spark, tmp_path), Runs.on(RUN_DATE, NEXT_DATE))


def test_statuses_are_not_exploded_per_run_before_join(plan):
    assert "Generate" not in get_physical_plan(plan.activities)
    expected = [
        (RUN_DATE, "LC"),
        (RUN_DATE, "XX"),
        (NEXT_DATE, "LC"),
        (NEXT_DATE, "TRNG"),
    ]
    assert to_multiset(plan.activities.select("run_date", "code")) == to_multiset(
        expected
    )


def test_activity_merge_shares_one_shuffle_across_runs(plan):
    code_exchanges = re.findall(
        r"Exchange hashpartitioning\(.*\bcode#.*", get_physical_plan(plan.entries)
    )
    assert code_exchanges
    assert not any("run_date" in exchange for exchange in code_exchanges)


def test_runs_sharing_stored_statuses_get_separate_schedules(plan):
    expected = [
        (RUN_DATE, "LC", at(-11), at(85)),
        (RUN_DATE, "XX", at(85), at(99)),
        (NEXT_DATE, "LC", at(-11), at(85)),
        (NEXT_DATE, "TRNG", at(85), at(99)),
    ]
    assert to_multiset(
        plan.on_reserve().schedule.select("run_date", "code", "begin_utc", "end_utc")
    ) == to_multiset(expected)
