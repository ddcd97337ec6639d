"""Tests that compare slot awards with reference implementations that enumerate every eligible pair."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from rosterspan.functions.crew import CATEGORY
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Runs, local_to_utc
from rosterspan.plans.staffing import awards, horizon, linking, queries
from rosterspan.rules import BASE_ZONES, DEFAULT_RULES
from tests.builders import RUN_DATE, RosterBuilder, at, to_multiset, frame

WINDOW_SCHEMA = "base string, fleet string, seat string, begin_local timestamp_ntz, end_local timestamp_ntz"


def nulls_last(value):
    return (value is None, value)


def match_by_seniority(pairs, slots):
    """Greedily assign slots to pilots in seniority order.

    ``pairs`` contains (slot ID, person, seniority) tuples; ``slots`` maps a slot ID to its priority and start time.
    """
    person_by_slot = dict.fromkeys(slots)
    for _, person in sorted(
        {(nulls_last(seniority), person) for _, person, seniority in pairs}
    ):
        open_slots = [
            slot
            for slot, candidate, _ in pairs
            if candidate == person and person_by_slot[slot] is None
        ]
        if open_slots:
            person_by_slot[
                min(
                    open_slots,
                    key=lambda slot: (nulls_last(slots[slot][0]), slots[slot][1], slot),
                )
            ] = person
    return person_by_slot


def compute_max_matching_size(pairs) -> int:
    """Return the size of a maximum bipartite matching of (slot, person) pairs, using augmenting paths."""
    candidates_by_slot = defaultdict(list)
    slot_by_person = {}
    for slot, person in pairs:
        candidates_by_slot[slot].append(person)

    def try_augment(slot, visited):
        for person in candidates_by_slot[slot]:
            if person not in visited:
                visited.add(person)
                if person not in slot_by_person or try_augment(
                    slot_by_person[person], visited
                ):
                    slot_by_person[person] = slot
                    return True
        return False

    return sum(try_augment(slot, set()) for slot in list(candidates_by_slot))


@pytest.fixture(scope="module")
def contest(spark):
    """Generate slots, pilots and their eligible pairs, with fewer pilots than slots.

    Pilots have narrow availability windows, and some belong to two categories. Some slots are invalid.
    """
    rng, pilots, slots = random.Random(1), [], []
    for i in range(120):
        begin = rng.randrange(16)
        seniority = rng.choice([None, *range(30)])
        window = (at(begin), at(begin + rng.randint(4, 30)))
        for base in rng.choice([["ATL"], ["ATL"], ["NYC"], ["SEA"], ["ATL", "NYC"]]):
            pilots.append((f"pilot {i}", base, "N10", "CA", *window, seniority))
    for i in range(200):
        begin = rng.randrange(40)
        base = rng.choice(["ATL", "ATL", "NYC", "SEA", None])
        slots.append(
            (
                i,
                base,
                "N10",
                "CA",
                at(begin),
                at(begin + rng.randint(-1, 14)),
                rng.choice([None, 1, 2]),
            )
        )
    pairs = [
        (slot[0], pilot[0], pilot[6])
        for slot in slots
        for pilot in pilots
        if slot[1] == pilot[1] and pilot[4] <= slot[4] < slot[5] <= pilot[5]
    ]
    slots_df = frame(
        spark, slots, f"slot_id long, {WINDOW_SCHEMA}, priority int"
    ).selectExpr("*", "0 AS still_assigned")
    return (
        awards.filter_unassigned_slots(slots_df),
        frame(spark, pilots, f"person_id string, {WINDOW_SCHEMA}, seniority int"),
        pairs,
    )


def test_awards_slots_in_seniority_order(contest):
    slots_df, pilots_df, pairs = contest
    expected = match_by_seniority(
        pairs,
        {row.slot_id: (row.priority, row.begin_local) for row in slots_df.collect()},
    )
    assert to_multiset(awards.award_by_seniority(slots_df, pilots_df)) == to_multiset(
        expected.items()
    )


def test_maximum_matching_is_valid_and_matches_reference_size(contest):
    slots_df, pilots_df, pairs = contest
    group_by_slot = {
        row.slot_id: (row.base, row.slot_date) for row in slots_df.collect()
    }
    allowed_pairs = {(slot, (group_by_slot[slot], person)) for slot, person, _ in pairs}
    eligible_df = awards.get_eligible_pilots_per_day(slots_df, pilots_df)
    person_days = {(*base_day, person) for _, (base_day, person) in allowed_pairs}
    assert to_multiset(
        eligible_df.select("base", "slot_date", "person_id")
    ) == to_multiset(person_days)

    rows = awards.compute_maximum_matching(slots_df, eligible_df).collect()
    assignment = {
        row.slot_id: (group_by_slot[row.slot_id], row.person_id) for row in rows
    }
    assert assignment.items() <= allowed_pairs
    assert (
        len(rows)
        == len(set(assignment.values()))
        == compute_max_matching_size(allowed_pairs)
    )


def test_horizon_plan_rechecks_quota_buffers_rest_and_requests(spark, tmp_path):
    roster = RosterBuilder()
    for person, base, seniority, standby_allowed in (
        ("one left", "NYC", 1, 1),
        ("junior", "NYC", 2, 6),
        ("needs a break", "ATL", 1, 6),
        ("silent", "BOS", 1, 6),
        ("volunteer", "BOS", 9, 6),
    ):
        roster.reserve_pilot(person, category=f"{base}N10CA")
        roster.quota(person, seniority, standby_allowed)
    roster.request("volunteer", 13, 37)
    roster.reserve_pilot("unranked", category="SEAN10CA")
    roster.add(
        "monthly_quota", person_id="unranked", standby_count=0, standby_allowed=6
    )
    # This rest period satisfies the rest rule until hour 38.
    roster.pilot("tiring", "DTWN10CA")
    roster.quota("tiring", seniority=1)
    for code, begin, end in (("XX", -140, -100), ("LC", -100, 85), ("TRNG", 85, 90)):
        roster.status("tiring", code, begin, end)
    expected = {
        ("NYC", 5): (None, None, None),
        ("NYC", 20): ("one left", None, 0),
        ("NYC", 50): ("junior", None, 5),
        ("ATL", 30): ("needs a break", None, 5),
        ("ATL", 53): (None, None, None),
        ("ATL", 54): ("needs a break", None, 4),
        ("BOS", 20): ("volunteer", "yellow_slip", 5),
        ("BOS", 50): ("silent", None, 5),
        ("DTW", 20): ("tiring", None, 5),
        ("DTW", 70): (None, None, None),
        ("SEA", 20): (None, None, None),
    }
    for slot_id, (base, begin) in enumerate(expected):
        roster.slot(slot_id, begin, begin + 6, category=f"{base}N10CA")

    planned_df = horizon.plan_horizon(
        AvailabilityPlan(roster.write(spark, tmp_path), Runs.on(RUN_DATE))
    )
    outcomes = (
        planned_df.orderBy("slot_id")
        .select("person_id", "preference_type", "standby_remaining")
        .collect()
    )
    assert dict(zip(expected, map(tuple, outcomes), strict=True)) == expected


def test_horizon_plan_awards_satisfy_rules_on_messy_dataset(
    spark, messy_dir, messy_specs
):
    planned_rows = (
        queries.standby_multi_day_plan(spark, messy_dir)
        .orderBy("begin_local")
        .collect()
    )
    unassigned_slot_ids = [
        row["slot_id"]
        for row in messy_specs.rows("open_slots")
        if not row["still_assigned"]
    ]
    assert sorted(row.slot_id for row in planned_rows) == sorted(unassigned_slot_ids)

    windows = messy_specs.rows("reserve_windows")
    unrested_periods = messy_specs.rows("unrested_reserve")
    awarded_rows = [row for row in planned_rows if row.person_id]
    last_award_by_person = {}
    for award in awarded_rows:
        begin, end = (
            local_to_utc(bound, BASE_ZONES[award.base])
            for bound in (award.begin_local, award.end_local)
        )
        pilot_windows = [
            row
            for row in windows
            if all(row[column] == award[column] for column in ("person_id", *CATEGORY))
        ]
        assert any(
            row["begin_utc"] <= begin and end <= row["end_utc"] for row in pilot_windows
        )
        pilot_unrested_periods = [
            row for row in unrested_periods if row["person_id"] == award.person_id
        ]
        assert not any(
            row["begin_utc"] < end and begin < row["end_utc"]
            for row in pilot_unrested_periods
        )
        assert award.standby_remaining >= 0
        if award.person_id in last_award_by_person:
            last_end, remaining_quota = last_award_by_person[award.person_id]
            assert (
                begin >= last_end + DEFAULT_RULES.buffer
                and award.standby_remaining == remaining_quota - 1
            )
        last_award_by_person[award.person_id] = (end, award.standby_remaining)
    assert len(awarded_rows) > len(last_award_by_person) > 0


def test_find_nearest_standby_handles_inverted_slots_and_multiple_status_starts(spark):
    rng = random.Random(2)
    status_starts = [
        (rng.choice("ab"), rng.randrange(25), at(rng.randrange(60))) for _ in range(70)
    ]
    slots, expected = [], []
    for slot_id in range(200):
        person, begin = rng.choice(["a", "b", "c", None]), rng.randrange(60)
        end = begin + rng.randint(-6, 12)
        slots.append((slot_id, person, at(begin), at(end)))
        candidates = [
            row
            for row in status_starts
            if row[0] == person and at(begin - 2) <= row[2] <= at(end + 2)
        ]
        sort_keys = (
            (abs(start - at(begin)), start, status_id)
            for _, status_id, start in candidates
        )
        _, start, status_id = min(sort_keys, default=(timedelta(), None, None))
        expected.append(
            (slot_id, len({row[1] for row in candidates}), status_id, start)
        )
    linked_df = linking.find_nearest_standby(
        frame(
            spark,
            slots,
            "slot_id long, person_id string, begin_local timestamp_ntz, end_local timestamp_ntz",
        ),
        frame(
            spark,
            status_starts,
            "person_id string, status_id long, status_begin_local timestamp_ntz",
        ),
        DEFAULT_RULES,
    )
    assert to_multiset(linked_df) == to_multiset(expected)
