"""Test boundary conditions of the daily availability rules, using one synthetic pilot per case.

Times are hour offsets from the snapshot. The target day begins at hour 13 in New York and hour 16 in Seattle.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from rosterspan.plans.availability import explain, schedule, trips
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Run, Runs
from rosterspan.rules import DEFAULT_RULES
from tests.builders import AS_OF, RUN_DATE, RosterBuilder, at, to_multiset, frame

SECOND, MINUTE = 1 / 3600, 1 / 60


def add_window_cases(roster: RosterBuilder) -> None:
    roster.reserve_pilot("plain")
    roster.reserve_pilot("pacific", category="SEAN10FO")
    roster.reserve_pilot("just long enough", until=18 + 64_799 * SECOND)
    roster.reserve_pilot("a second short", until=18 + 64_798 * SECOND)
    roster.reserve_pilot("unknown base", category="QQXN10CA")
    roster.reserve_pilot("trains tomorrow")
    roster.status("trains tomorrow", "TRNG", 15, 25)
    roster.reserve_pilot("trained later")
    roster.status("trained later", "TRNG", 15, 25, valid_from=at(1))
    roster.reserve_pilot("had standbys")
    roster.status("had standbys", "SC", -100, -94 - MINUTE)
    roster.status("had standbys", "sc  ", -94, -90 - MINUTE, created_utc=at(-200))
    roster.pilot("nothing afterward")
    roster.status("nothing afterward", "XX", -59, -11)
    roster.status("nothing afterward", "LC", -11, 85)
    roster.add("person", person_id="no category", hire_date=date(2020, 1, 1))
    for person_id, created_utc in (
        ("told in time", at(-59 - SECOND)),
        ("told too late", at(-59)),
    ):
        roster.pilot(person_id)
        roster.status(person_id, "XX", -59, -11, created_utc=created_utc)
        roster.status(person_id, "LC", -11, 85)
        roster.status(person_id, "TRNG", 85, 90)


def add_schedule_cases(roster: RosterBuilder) -> None:
    for person_id, begin, end in (
        ("rest ahead", -11, 13),
        ("rest ends soon", -12, 12),
        ("short rest", 0, 13),
    ):
        roster.pilot(person_id)
        roster.status(person_id, "XX", begin, end)
    roster.pilot("flies")
    roster.trip("flies", (0, 8, 600), (30, 14, 0), (80, 40, 0))
    roster.pilot("stood down")
    roster.trip("stood down", (0, 8, 600), leg_action="noop ")


def add_quota_and_slot_cases(roster: RosterBuilder) -> None:
    roster.quota("plain", seniority=7, allowed=2, count=3)
    roster.add("monthly_quota", person_id="pacific", standby_count=1, standby_allowed=6)
    roster.request("plain", 0, 13 + SECOND, "V")
    roster.request("plain", 0, 13)
    roster.request("plain", 37 - SECOND, 40)
    roster.request("plain", 20, 30, "t")
    roster.request("a second short", 20, 30)
    roster.status("holder", "SC", 30, 36)
    for slot_id, begin, end in ((1, 32, 38), (2, 22, 28), (3, 32 + MINUTE, 38)):
        roster.slot(slot_id, begin, end, state="A", person_id="holder")
    roster.slot(4, 85 - SECOND, 90)
    roster.slot(5, 85, 90)
    roster.slot(6, 20, 26, history_type="E")


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory) -> AvailabilityPlan:
    roster = RosterBuilder()
    for add_cases in (add_window_cases, add_schedule_cases, add_quota_and_slot_cases):
        add_cases(roster)
    return AvailabilityPlan(
        roster.write(spark, tmp_path_factory.mktemp("roster")), Runs.on(RUN_DATE)
    )


@pytest.fixture(scope="module")
def listed(plan) -> dict:
    return {row.person_id: row for row in plan.availability.collect()}


def test_window_begins_after_notice_period_and_reports_inclusive_end_minute(listed):
    row = listed["plain"]
    assert (row.begin_local, row.end_local) == (
        datetime(2024, 1, 16, 5),
        datetime(2024, 1, 18, 23, 59),
    )
    assert (
        row.availability_days,
        row.seniority,
        row.violation_30_168,
        row.data_as_of,
    ) == (3, 365, 0, AS_OF)
    assert listed["pacific"].begin_local == datetime(2024, 1, 16, 2)


def test_availability_reasons_explain_each_exclusion(plan, listed):
    reasons = {
        row.person_id: row.reason
        for row in explain.get_availability_reasons(plan).collect()
    }
    expected = {
        "just long enough": "available",
        "trained later": "available",
        "a second short": "too_short",
        "trains tomorrow": "other_day",
        "unknown base": "unknown_base",
        "nothing afterward": "no_window",
        "flies": "no_reserve",
        "no category": "no_category",
    }
    assert {person_id: reasons[person_id] for person_id in expected} == expected
    assert {
        person_id for person_id, reason in reasons.items() if reason == "available"
    } == listed.keys()


def test_rest_without_advance_notice_does_not_satisfy_rest_rule(listed):
    assert (
        listed["told in time"].violation_30_168,
        listed["told too late"].violation_30_168,
    ) == (0, 1)


def test_adjacent_standbys_count_once(listed):
    row = listed["had standbys"]
    assert row.standby_count == 1
    assert (row.last_standby_begin_local, row.last_standby_end_local) == (
        at(-105),
        at(-95 - MINUTE),
    )


def test_short_buffer_requires_full_day_of_rest_and_sufficient_lead_time(plan):
    buffers_df = schedule.build_blocked_periods(
        plan.schedule, plan.runs, plan.rules
    ).where("code = 'zPOST_XX'")
    buffer_ends = dict(buffers_df.select("person_id", "end_utc").collect())
    assert [
        buffer_ends[person_id]
        for person_id in ("rest ahead", "rest ends soon", "short rest")
    ] == [at(23), at(30), at(31)]
    assert buffer_ends["nothing afterward"] == at(18)


def test_overnight_release_is_corrected_and_unrecoverable_leg_is_dropped(plan):
    legs_df = trips.build_leg_periods(plan.trip_snapshot, plan.category_rows).where(
        "person_id = 'flies'"
    )
    assert to_multiset(legs_df.select("begin_utc", "end_utc")) == to_multiset(
        [(at(0), at(8 + MINUTE)), (at(30), at(38 + MINUTE))]
    )


def test_unflown_trip_blocks_time_without_layover(plan):
    assert to_multiset(
        plan.trip_entries.select("person_id", "code", "begin_utc", "end_utc")
    ) == to_multiset(
        [
            ("flies", trips.TRIP_CODE, at(0), at(38 + MINUTE)),
            ("flies", trips.LAYOVER_CODE, at(8), at(18)),
            ("stood down", trips.TRIP_CODE, at(0), at(8 + MINUTE)),
        ]
    )


def test_old_trips_are_filtered_before_joins_and_reissued_pairing_keeps_layovers(
    spark, tmp_path
):
    roster = RosterBuilder()
    roster.reserve_pilot("pilot")
    roster.trip("pilot", (100, 108, 600))
    reissued_index = roster.trip("pilot", (100, 109, 60))
    roster.rows["trip"][reissued_index] |= {"pairing_no": "P0", "bid_period": "2025-06"}

    def count_join_input_rows(subdir):
        full_plan = AvailabilityPlan(
            roster.write(spark, tmp_path / subdir), Runs.on(RUN_DATE, date(2024, 1, 14))
        )
        for plan in (full_plan, full_plan.on_reserve()):
            layovers_df = plan.trip_entries.where("rest = 1").select(
                "bid_period", "begin_utc", "end_utc"
            )
            assert to_multiset(layovers_df) == to_multiset(
                [("2024-01", at(108), at(118)), ("2024-01", at(109), at(110))] * 2
            )
            yield [df.count() for df in plan.trip_snapshot[:3]]

    baseline_counts = list(count_join_input_rows("recent"))
    for days_ago in range(100, 830):
        old_index = roster.trip("pilot", (-24 * days_ago, -24 * days_ago + 8, 600))
        trip_date = RUN_DATE - timedelta(days=days_ago)
        roster.rows["trip"][old_index] |= {
            "pairing_no": "P0",
            "bid_period": f"{trip_date:%Y-%m}",
            "trip_date": trip_date,
        }
    assert (
        list(count_join_input_rows("two years")) == baseline_counts == [[4, 4, 4]] * 2
    )


def test_remaining_quota_can_be_negative_and_is_zero_without_seniority(plan):
    quotas = {
        row.person_id: (row.seniority, row.standby_remaining)
        for row in plan.quota.collect()
    }
    assert (quotas["plain"], quotas["pacific"], quotas["had standbys"]) == (
        (7, -1),
        (None, 0),
        (None, 0),
    )


def test_preferences_include_only_available_pilots_offers_overlapping_target_day(plan):
    preferences_df = plan.preferences.select(
        "person_id", "availability_date", "preference_type"
    )
    assert to_multiset(preferences_df) == to_multiset(
        [("plain", RUN_DATE, "if_needed")]
    )


def test_slot_is_assigned_if_standby_begins_within_tolerance(plan):
    assert to_multiset(plan.slots.select("slot_id", "still_assigned")) == to_multiset(
        [(1, 1), (2, 1), (4, 0)]
    )


def test_diff_runs_uses_max_days_and_min_violation_per_person_and_run(spark):
    old_date, new_date, other_date = (date(2024, 1, day) for day in (14, 15, 16))
    rows = [
        (old_date, "a", 1, 1),
        (old_date, "a", 3, 0),
        (new_date, "a", 2, 1),
        (old_date, "b", 1, 0),
        (new_date, "", 4, 0),
        (other_date, "c", 1, 0),
    ]
    availability_df = frame(
        spark,
        rows,
        "run_date date, person_id string, availability_days int, violation_30_168 int",
    )
    expected = [
        ("a", "kept", 3, 2, 0, 1),
        ("b", "removed", 1, None, 0, None),
        ("", "added", None, 4, None, 0),
    ]
    assert to_multiset(
        explain.diff_runs(availability_df, old_date, new_date)
    ) == to_multiset(expected)


def test_custom_rules_override_defaults(plan):
    rules = replace(
        DEFAULT_RULES,
        notice=timedelta(hours=20),
        base_zones={"QQX": "UTC"},
        rest_patterns=(),
    )
    availability_df = AvailabilityPlan(plan.tables, plan.runs, rules).availability
    assert to_multiset(
        availability_df.select("person_id", "begin_local", "violation_30_168")
    ) == to_multiset([("unknown base", at(20), 1)])


def test_date_outside_all_bid_periods_has_no_availability(plan):
    assert AvailabilityPlan(plan.tables, Runs.on(date(2030, 1, 1))).quota.isEmpty()


def test_snapshot_and_date_filters_are_pushed_down_to_status_scan(plan, capsys):
    plan.activities.explain("formatted")
    [pushed_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PushedFilters" in line and "role" in line
    ]
    assert all(
        f"({column},20" in pushed_filters
        for column in ("valid_from", "valid_to", "begin_utc", "end_utc")
    )


def test_snapshot_time_adjusts_for_dst():
    assert [Run.on(date(2024, 3, day)).as_of.hour for day in (9, 10)] == [16, 15]


def test_runs_rejects_multiple_snapshots_for_same_run_date():
    with pytest.raises(ValueError, match="one snapshot instant"):
        Runs([Run(RUN_DATE, at(0)), Run(RUN_DATE, at(1))])
