"""Test audits of past decisions against hand-computed results and individual runs.

Times are hour offsets from the snapshot (2024-01-15 16:00 UTC), so the target day in New York spans hours 13 to 37.
"""

from datetime import date, timedelta

import pyarrow as pa

from rosterspan.plans.audits import queries
from rosterspan.plans.audits.compliance import FLAGS
from rosterspan.rules import Rules
from rosterspan.storage import stage
from tests.builders import RUN_DATE, RosterBuilder, at, to_multiset, get_physical_plan
from tests.datasets import assert_same_table

SECOND, MINUTE = 1 / 3600, 1 / 60


def test_offered_time_is_attributed_only_to_first_matching_outcome(spark, tmp_path):
    roster = RosterBuilder()
    after_snapshot = {"valid_from": at(1)}
    roster.reserve_pilot("busy")
    roster.add("person_category", person_id="busy", category="LAXN10CA")
    roster.trip("busy", (17, 19 - MINUTE, 0))
    roster.rows["trip_leg"][-1].update(after_snapshot)
    for code, begin, end in (
        ("SC", 18, 21),
        ("sc  ", 20, 21),
        ("XX", 20, 24),
        ("TRNG", 23, 28),
        ("SC", 37, 38),
    ):
        roster.status("busy", code, begin, end, **after_snapshot)
    roster.reserve_pilot("sent home")
    reserve_status = roster.rows["activity_status"][-2]
    roster.add(
        "activity_status", **reserve_status | after_snapshot | {"end_utc": at(30)}
    )
    reserve_status["valid_to"] = at(1)

    expected_hours = {
        ("busy", "NYC"): (19, 1, 2, 3, 4, 9, 0),
        ("busy", "LAX"): (22, 1, 3, 3, 4, 11, 0),
        ("sent home", "NYC"): (19, 0, 0, 0, 0, 12, 7),
    }
    result_df = queries.availability_outcomes(
        spark, roster.write(spark, tmp_path).location, [RUN_DATE]
    )
    assert to_multiset(result_df) == to_multiset(
        (RUN_DATE, *key, *(hours * 3600 for hours in durations))
        for key, durations in expected_hours.items()
    )


def test_outcomes_match_individual_runs_across_dst_transition(
    spark, messy_dir, messy_specs
):
    run_dates = [date(2024, 3, day) for day in (8, 9, 10)]
    expected = [
        messy_specs.table("outcomes_of_one_run", run_date=run_date)
        for run_date in run_dates
    ]
    assert all(table.num_rows for table in expected)
    assert_same_table(
        queries.availability_outcomes(spark, messy_dir, run_dates),
        pa.concat_tables(expected),
    )


def test_compliance_audit_flags_violations_at_exact_rule_boundaries(spark, tmp_path):
    roster, expected = RosterBuilder(), {}

    def add_standby(
        person_id: str,
        *violations: str,
        begin: float = 100,
        allowed: int | None = 9,
        **overrides,
    ) -> None:
        roster.status(person_id, "SC", begin, begin + 6, **overrides)
        roster.add("monthly_quota", person_id=person_id, standby_allowed=allowed)
        expected[person_id, at(begin)] = set(violations)

    add_standby("warned", created_utc=at(82))
    roster.status("warned", "SC", 106, 108, created_utc=at(99))
    add_standby("surprised", "short_notice", created_utc=at(82 + SECOND))

    prior_statuses = {
        "trained": ("TRNG", 80, 82, ()),
        "trained late": ("TRNG", 80, 82 + SECOND, ("in_buffer",)),
        "trained alongside": ("TRNG", 100, 101, ()),
        "rested": ("XX", 66 + SECOND, 90, ()),
        "napped": ("XX", 66 + 2 * SECOND, 90, ("in_buffer",)),
        "rested late": ("XX", 60, 90 + SECOND, ("in_buffer",)),
        "fresh": ("LC", -38, 100, ()),
        "tired": ("LC", -38 - SECOND, 100, ("violation_30_168",)),
    }
    for person_id, (code, begin, end, violations) in prior_statuses.items():
        roster.status(person_id, code, begin, end)
        add_standby(person_id, *violations)
    for person_id, created_hour, violations in (
        ("decided early", 78 - SECOND, ()),
        ("decided late", 78, ("in_buffer",)),
    ):
        roster.status(person_id, "XX", 60, 90)
        add_standby(person_id, *violations, created_utc=at(created_hour))
    # The later rest qualifies for the short buffer, but the earlier one ends too soon after the standby was created.
    roster.status("two rests", "XX", 60, 90)
    roster.status("two rests", "XX", 50, 85, bid_period="2023-12")
    add_standby("two rests", "in_buffer", created_utc=at(75))
    roster.trip("on a layover", (40, 45, 6000), (145, 150, 0))
    add_standby("on a layover", "in_buffer")

    add_standby("eager", allowed=1)
    add_standby("eager", begin=200, allowed=2)
    add_standby("eager", "over_quota", begin=300, allowed=None)
    add_standby("eager", "over_quota", begin=0, allowed=None, bid_period=None)

    rows = queries.standby_compliance_audit(
        spark, roster.write(spark, tmp_path).location
    ).collect()
    assert len(rows) == len(expected)
    assert {
        (row.person_id, row.begin_utc): {flag for flag in FLAGS if row[flag]}
        for row in rows
    } == expected


def test_compliance_audit_merges_and_sweeps_only_standby_lookback_window(
    spark, tmp_path, monkeypatch
):
    roster, staged_dfs = RosterBuilder(), {}
    for _ in range(2):
        roster.status("regular", "SC", 100, 106)
    roster.status("regular", "LC", -900, 100, bid_period=None)
    roster.status("regular", "TRNG", 90, 95)
    roster.status(None, "SC", 300, 306)
    for begin in (*range(-2000, -100, 50), *range(200, 2000, 50)):
        roster.status("regular", "TRNG", begin, begin + 5)
    roster.trip("regular", (-500, -495, 0))
    roster.trip("away", (-500, -495, 6000), (500, 505, 0))
    roster.status("away", "SC", 100, 106)

    def stage_spy(df, label):
        staged_dfs[label] = stage(df, label)
        return staged_dfs[label]

    for module in ("plans.audits.compliance", "operators.sweeps"):
        monkeypatch.setattr(f"rosterspan.{module}.stage", stage_spy)
    result_df = queries.standby_compliance_audit(
        spark, roster.write(spark, tmp_path).location
    )
    assert to_multiset(
        result_df.select("person_id", "in_buffer", "violation_30_168")
    ) == to_multiset([("regular", 1, 1), ("away", 1, 0)])
    assert staged_dfs["activities"].count() == 4
    assert staged_dfs["sweep"].count() < 10


def test_consecutive_rest_statuses_count_as_long_rest_despite_shorter_lookback(
    spark, tmp_path
):
    roster = RosterBuilder()
    rules = Rules(rest_lookback=timedelta(hours=12), required_rest=timedelta(hours=2))
    for person_id, rest_begin in (("rested", 0), ("napped", 66)):
        roster.status(person_id, "SC", 100, 106)
        for begin in range(rest_begin, 84, 6):
            roster.status(person_id, "XX", begin, begin + 6)
    result_df = queries.standby_compliance_audit(
        spark, roster.write(spark, tmp_path).location, rules
    )
    assert to_multiset(result_df.select("person_id", "in_buffer")) == to_multiset(
        [("rested", 0), ("napped", 1)]
    )


def test_bypass_audit_counts_only_candidates_meeting_all_conditions(spark, tmp_path):
    roster = RosterBuilder()

    def add_candidate(
        person_id: str,
        seniority: int = 1,
        requests=((20, 26),),
        reserve=(20, 26),
        category: str = "NYCN10CA",
    ) -> None:
        roster.pilot(person_id, category)
        roster.quota(person_id, seniority)
        roster.status(person_id, "LC", *reserve)
        for request in requests:
            roster.request(person_id, *request)

    add_candidate("exact", 7)
    add_candidate(
        "asked often",
        7,
        requests=[(18, 26), (20, 30), (20, 30), (-500, 9000)],
        reserve=(-50, 90),
    )
    add_candidate("renumbered", 90)
    roster.add(
        "seniority",
        person_id="renumbered",
        seniority_no=8,
        expiry_date=date(2024, 1, 16),
    )
    add_candidate("equal", 50)
    add_candidate("number lapsed", 90)
    roster.add(
        "seniority",
        person_id="number lapsed",
        seniority_no=1,
        expiry_date=date(2024, 1, 15),
    )
    add_candidate("asked in halves", requests=[(20, 24), (22, 26)])
    add_candidate("only if needed", requests=[(20, 26, "V")])
    add_candidate("free too late", reserve=(20 + SECOND, 26))
    add_candidate("interrupted")
    roster.status("interrupted", "TRNG", 22, 23)
    add_candidate("moved")
    roster.add(
        "person_category",
        person_id="moved",
        category="NYCN10FO",
        effective_date=date(2024, 1, 16),
    )
    add_candidate("served")
    add_candidate("zoneless", category="QQXN10CA", reserve=(0, 50))

    roster.quota("holder", 50)
    roster.slot(1, 20, 26, person_id="holder")
    roster.slot(2, 30, 36, person_id="served")
    roster.slot(3, 20, 26, person_id="unnumbered")
    roster.slot(4, 20, 26, person_id="holder", category="QQXN10CA")
    roster.slot(5, 20, 26, person_id="holder", category=None)
    roster.slot(6, 20, 26, person_id="exact", history_type="D")
    roster.slot(7, 26, 20, person_id="exact")
    roster.slot(8, 20, 26)

    assert to_multiset(
        queries.seniority_bypass_audit(spark, roster.write(spark, tmp_path).location)
    ) == to_multiset(
        [
            (1, "holder", 50, 3, "asked often"),
            (2, "served", 1, 0, None),
            (3, "unnumbered", None, 0, None),
            (4, "holder", 50, 0, None),
            (5, "holder", 50, 0, None),
        ]
    )


def test_bypass_audit_broadcasts_only_activity_codes(spark, tmp_path, monkeypatch):
    roster, physical_plans = RosterBuilder(), []
    roster.reserve_pilot("holder")
    roster.slot(1, 20, 26, person_id="holder")

    def stage_spy(df, label):
        physical_plans.append(get_physical_plan(df))
        return stage(df, label)

    for module in ("plans.audits.bypass", "operators.containment"):
        monkeypatch.setattr(f"rosterspan.{module}.stage", stage_spy)
    physical_plans.append(
        get_physical_plan(
            queries.seniority_bypass_audit(
                spark, roster.write(spark, tmp_path).location
            )
        )
    )
    broadcast_joins = [
        line
        for plan in physical_plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert all("[code_id#" in line for line in broadcast_joins)
