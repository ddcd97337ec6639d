"""Boundary-case tests for reports, using small tables and manually calculated expected rows.

Times are hour offsets from the snapshot, 2024-01-15 16:00 UTC, so UTC days begin at hours 8, 32 and so on.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from rosterspan.catalog import QUERIES
from rosterspan.rules import DEFAULT_RULES
from tests.builders import RosterBuilder, at, to_multiset

SECOND = 1 / 3600
MINUTE = 1 / 60
HOUR_SECONDS = 3600


@pytest.fixture
def roster() -> RosterBuilder:
    return RosterBuilder()


@pytest.fixture
def result(spark, tmp_path, roster):
    def run_query(query_name: str, **parameters):
        return to_multiset(
            QUERIES[query_name](
                spark, roster.write(spark, tmp_path).location, **parameters
            )
        )

    return run_query


def add_trip_with_duties(
    roster: RosterBuilder, person: str, *periods: tuple[float, float]
) -> int:
    """Add a trip whose duties cover exactly ``periods``, given that duty time ends one minute after release."""
    return roster.trip(person, *((begin, end - MINUTE, 0) for begin, end in periods))


def test_reserve_is_unrested_once_last_qualifying_rest_leaves_lookback_window(
    roster, result
):
    cases = (
        ("tiring", -130, -200),
        ("short rest", -130 + SECOND, -200),
        ("late", -130, -130),
    )
    for person, rest_begin, created in cases:
        roster.pilot(person)
        roster.status(person, "XX", rest_begin, -100, created_utc=at(created))
        roster.status(person, "LC", -100, 85)
        roster.status(person, "TRNG", 85, 90)
    roster.reserve_pilot("rested")
    unrested_starts = {"tiring": 38, "short rest": 18, "late": 18}
    expected = [
        (person, at(begin), at(85), (85 - begin) * HOUR_SECONDS)
        for person, begin in unrested_starts.items()
    ]
    assert result("unrested_reserve") == to_multiset(expected)


def test_only_conflicting_source_rows_produce_duplicate_listings(roster, result):
    for person in ("copied rows", "tied", "disputed"):
        roster.reserve_pilot(person)
        roster.quota(person, seniority=1)
    roster.quota("copied rows", seniority=1)
    roster.add("person_category", person_id="tied", category="ATLN10CA")
    roster.quota("disputed", seniority=2, count=3)
    assert result("repeated_listings") == to_multiset(
        [("tied", 2, 2, 1, 1), ("disputed", 4, 1, 2, 2)]
    )


def test_local_time_audit_has_second_precision_and_handles_dst(roster, result):
    roster.pilot("east")
    roster.pilot("nowhere", "QQXN10CA")
    dst_start = {
        "begin_utc": datetime(2024, 3, 10, 7),
        "begin_local": datetime(2024, 3, 10, 2),
    }
    for overrides in (
        {},
        {"begin_local": at(-5 + SECOND)},
        {"begin_local": None},
        dst_start,
        {**dst_start, "active": "N"},
    ):
        roster.status("east", "SC", 0, 6, **overrides)
    roster.status("nowhere", "SC", 0, 6, **dst_start)
    assert result("local_time_audit") == to_multiset(
        [
            (1, "east", "America/New_York", at(-5 + SECOND), at(-5), 1),
            (2, "east", "America/New_York", None, at(-5), None),
            (
                3,
                "east",
                "America/New_York",
                datetime(2024, 3, 10, 2),
                datetime(2024, 3, 10, 3),
                -HOUR_SECONDS,
            ),
        ]
    )


def test_pilot_is_excluded_when_only_first_window_violates_rest_rule(roster, result):
    # Two windows fit in one day only with short buffers. The first (hours 18 to 20) has no preceding rest.
    # The second (22 to 30) lies in a free gap that becomes valid in its last second due to a rest starting at hour 30.
    for person, rest_end in (("rested later", 60 + SECOND), ("never rested", 60)):
        roster.pilot(person)
        for code, begin, end in (
            ("TRNG", -10, -5),
            ("LC", -5, 20),
            ("TRNG", 20, 21),
            ("LC", 21, 30),
        ):
            roster.status(person, code, begin, end)
        roster.status(person, "TRNG", rest_end, 80)
    rules = replace(
        DEFAULT_RULES, buffer=timedelta(hours=1), shortest_window=timedelta(hours=2)
    )
    expected = [("rested later", "rest_rule"), ("never rested", "available")]
    assert result("availability_reasons", rules=rules) == to_multiset(expected)


def test_rest_audit_requires_thirty_free_hours_in_lookback_window(roster, result):
    for person, free_until in (
        ("enough", -138),
        ("a second short", -138 - SECOND),
        ("none", -168),
    ):
        roster.status(person, "LC", free_until, 0)
        roster.status(person, "XX", -100, -50)
        add_trip_with_duties(roster, person, (0, 8))
    add_trip_with_duties(roster, "first duty", (0, 8))
    assert result("rest_rule_audit") == to_multiset(
        [
            ("enough", 0, 1, at(0), 108_000, 0),
            ("a second short", 1, 1, at(0), 107_999, 1),
            ("none", 2, 1, at(0), 0, 1),
            ("first duty", 3, 1, at(0), 604_800, 0),
        ]
    )


def test_rolling_duty_time_counts_overlaps_once_and_clips_to_lookback_window(
    roster, result
):
    add_trip_with_duties(roster, "pilot", (0, 10), (0, 4), (8, 12), (170, 173))
    expected = [(1, 10, None), (2, 4, None), (3, 12, 0), (4, 7 + 3, 158 * HOUR_SECONDS)]
    assert result("rolling_duty_time") == to_multiset(
        ("pilot", 0, duty_seq, duty_hours * HOUR_SECONDS, rest_seconds)
        for duty_seq, duty_hours, rest_seconds in expected
    )


def test_thirty_hour_rests_produce_validity_spans_that_merge_when_adjacent(
    roster, result
):
    for begin, end in ((0, 10), (10, 30), (138, 168), (500 + SECOND, 530), (700, 731)):
        roster.status("pilot", "XX", begin, end)
    assert result("rest_validity_spans") == to_multiset(
        [("pilot", at(30), at(306), 2), ("pilot", at(730), at(869), 1)]
    )


def test_standby_must_be_contained_in_one_reserve_block_of_same_person(roster, result):
    for code, begin, end in (
        ("LC", 0, 10),
        ("LC", 10, 20),
        ("SC", 0, 20),
        ("SC", 15, 20 + SECOND),
    ):
        roster.status("pilot", code, begin, end)
    roster.status("other", "SC", 1, 2)
    assert result("standby_within_reserve") == to_multiset(
        [
            (2, "pilot", at(0), at(20), at(0), at(20)),
            (3, "pilot", at(15), at(20 + SECOND), None, None),
            (4, "other", at(1), at(2), None, None),
        ]
    )


def test_coverage_counts_distinct_people_on_unused_reserve_at_hour_boundaries(
    roster, result
):
    roster.pilot("twice booked")
    roster.pilot("trains")
    for person, code, begin, end in (
        ("twice booked", "LC", 0, 2),
        ("twice booked", "LC", 1, 2),
        ("trains", "LC", -0.5, 2.5),
        ("trains", "TRNG", 1, 2),
        ("no category", "LC", 1, 1.5),
        ("between hours", "LC", 0.25, 0.75),
    ):
        roster.status(person, code, begin, end)
    expected = [
        ("NYCN10CA", at(0), 2),
        ("NYCN10CA", at(1), 1),
        ("NYCN10CA", at(2), 1),
        (None, at(1), 1),
    ]
    assert result("reserve_coverage_hourly") == to_multiset(expected)


def test_merged_standbys_are_reconciled_with_max_recorded_count(roster, result):
    for person, counts in (("agrees", [1, 2]), ("behind", [1]), ("blank", [None])):
        for begin, end in ((0, 5), (5, 9), (20, 25)):
            roster.status(person, "SC", begin, end)
        for count in counts:
            roster.add("monthly_quota", person_id=person, standby_count=count)
    roster.add("monthly_quota", person_id="ahead", standby_count=1)
    roster.status("ahead", "SC", 0, 5, bid_period=None)
    assert result("quota_reconciliation") == to_multiset(
        [
            ("agrees", "2024-01", 2, 2, "equal"),
            ("behind", "2024-01", 2, 1, "quota_lower"),
            ("blank", "2024-01", 2, None, "unrecorded"),
            ("ahead", "2024-01", 0, 1, "quota_higher"),
        ]
    )


def test_allocation_splits_time_at_bid_period_boundaries(roster, result):
    roster.add(
        "bid_period",
        bid_period="2024-02",
        role="P",
        start_date=date(2024, 1, 31),
        end_date=date(2024, 1, 31),
    )
    boundary = 8 + 15 * 24
    for begin, end, role in (
        (boundary - 2, boundary + 30, "P"),
        (boundary - 1, boundary, "P"),
        (0, 5, "F"),
        (0, 5, None),
    ):
        roster.status("pilot", "XX", begin, end, role=role)
    expected = [
        ("pilot", "P", "2024-01", "XX", 2, 3 * HOUR_SECONDS),
        ("pilot", "P", "2024-02", "XX", 1, 86_400),
    ]
    assert result("bid_period_allocation") == to_multiset(expected)


def test_double_booking_spans_adjacent_activities_and_midnight_and_ignores_reserve(
    roster, result
):
    for code, begin, end in (
        ("XX", 0, 20),
        ("TRNG", 5, 7),
        ("SC", 9, 10),
        ("TRNG", 20, 22),
        ("LC", 0, 40),
    ):
        roster.status("pilot", code, begin, end)
    add_trip_with_duties(roster, "pilot", (7, 12), (30, 31), (30, 31))
    assert result("double_booked_spans") == to_multiset(
        [("pilot", at(5), at(12), 3), ("pilot", at(30), at(31), 2)]
    )


def test_daily_peak_carries_over_midnight_and_does_not_double_count_adjacent_duties(
    roster, result
):
    add_trip_with_duties(roster, "one", (0, 4), (6, 10))
    add_trip_with_duties(roster, "other", (4, 6), (7, 32))
    assert result("peak_concurrent_duties") == to_multiset(
        [(date(2024, 1, 15), 2, at(7)), (date(2024, 1, 16), 2, at(8))]
    )


def test_notice_report_applies_late_and_short_thresholds_and_uses_lower_median(
    roster, result
):
    for notice_hours in (-1, 0, SECOND, 18 - SECOND, 18, 18):
        roster.status("pilot", "SC", 0, 5, created_utc=at(-notice_hours))
    roster.status("pilot", "sc  ", 0, 5, created_utc=at(2), bid_period=None)
    assert result("short_notice_report") == to_multiset(
        [("2024-01", "SC", 6, 2, 2, 1), (None, "SC", 1, 1, 0, -7200)]
    )


def test_snapshot_treats_valid_from_as_inclusive_and_counts_each_status_once(
    roster, result
):
    for status_id, valid_from, valid_to in (
        (1, 0, 24),
        (1, 0, 24 + SECOND),
        (2, SECOND, 48),
        (3, 1, 23),
    ):
        roster.status(
            "pilot",
            "SC",
            5,
            0,
            status_id=status_id,
            valid_from=at(valid_from),
            valid_to=at(valid_to),
        )
    roster.status("pilot", "SC", 0, 5, active="y")
    assert result("status_snapshot_series") == to_multiset(
        [(date(2024, 1, 15), 2, 1), (date(2024, 1, 16), 2, 2)]
    )


def test_integrity_report_counts_orphan_rows_and_keys_and_ignores_null_keys(
    roster, result
):
    roster.pilot("known")
    roster.add("person_category", person_id="known", category="ATLN10CA")
    for person, code_id in (("known", 1), ("known ", 1), ("known ", 99)):
        roster.status(person, "LC", 0, 1, code_id=code_id)
    add_trip_with_duties(roster, "known", (0, 1))
    roster.add("trip_leg", trip_id=0, duty_seq=2, leg_seq=1)
    roster.add("monthly_quota", person_id="known")
    roster.slot(1, 0, 1)
    assert result("source_integrity_report") == to_multiset(
        [
            ("status_code", 3, 1, 1),
            ("status_person", 3, 2, 1),
            ("status_category", 3, 2, 1),
            ("duty_trip", 1, 0, 0),
            ("leg_duty", 2, 1, 1),
            ("leg_person", 1, 0, 0),
            ("quota_seniority", 1, 1, 1),
            ("request_category", 0, 0, 0),
            ("slot_person", 0, 0, 0),
        ]
    )


def test_supply_for_next_day_unassigned_slots_counts_only_pilots_with_remaining_quota(
    roster, result
):
    for person, count in (("volunteer", 5), ("used up", 6)):
        roster.reserve_pilot(person)
        roster.quota(person, seniority=1, count=count)
        roster.request(person, 20, 30)
    for slot_id, begin in enumerate((13 - SECOND, 13, 20, 37 - SECOND, 37)):
        roster.slot(slot_id, begin, begin + 6)
    roster.slot(9, 20, 26, category=None, state="A", person_id="holder")
    for begin in (20, 21):
        roster.status("holder", "SC", begin, 26)
    expected = [
        ("NYC", "N10", "CA", 2, 1, 1, 3, 0, 2),
        (None, None, None, 0, 0, 0, 0, 1, 0),
    ]
    assert result("standby_supply_demand") == to_multiset(expected)


def test_request_is_fulfilled_by_active_slot_starting_on_either_boundary(
    roster, result
):
    for begin, end, request_type in (
        (0, 10, "T"),
        (0, 10, "T"),
        (10, 20, "T"),
        (10 + SECOND, 20, "T"),
        (10, 10, "T"),
    ):
        roster.request("pilot", begin, end, request_type)
    roster.request("other", 0, 20)
    roster.request("pilot", 30, 40, "V")
    for slot_id, begin, history_type in ((1, 10, None), (2, 10, "A"), (3, 35, "E")):
        roster.slot(
            slot_id, begin, begin + 6, person_id="pilot", history_type=history_type
        )
    expected = [
        ("2024-01", "yellow_slip", 4, 2, 2, 0.5),
        ("2024-01", "if_needed", 1, 1, 0, 0.0),
    ]
    assert result("request_fulfilment") == to_multiset(expected)


def test_preference_lookup_returns_latest_request_with_matching_number(roster, result):
    for preference_no, begin, request_type in (
        (1, 0, "T"),
        (1, 5, "X"),
        (1, 5, "V"),
        (1, 5, None),
        (2, 5, None),
        (2, None, "T"),
    ):
        request = {
            "preference_no": preference_no,
            "begin_local": None if begin is None else at(begin),
            "request_type": request_type,
        }
        roster.add("standby_request", person_id="pilot", **request)
    roster.request("pilot", 0, 1)
    for slot_id, (person, preference_no) in enumerate(
        [("pilot", 1), ("pilot", 2), ("pilot", None), ("other", 1), (None, 1)]
    ):
        roster.slot(slot_id, 0, 6, person_id=person, preference_no=preference_no)
    assert result("slot_preference_lookup") == to_multiset(
        [
            (0, "pilot", 1, "V"),
            (1, "pilot", 2, None),
            (2, "pilot", None, "not found"),
            (3, "other", 1, "not found"),
        ]
    )


def test_duplicates_are_grouped_by_exact_text_and_missing_labels_do_not_conflict(
    roster, result
):
    documents = [
        ("a", "en"),
        ("a", None),
        ("a ", "en"),
        ("", "en"),
        ("", "de"),
        ("b", "en"),
        ("b", "en"),
        (None, "en"),
    ]
    for doc_id, (text, lang) in enumerate(documents):
        roster.add("documents", doc_id=doc_id, text=text, lang=lang, source="web")
    for doc_id, quality in ((0, 1), (5, 0), (6, 1)):
        roster.add("labels", doc_id=doc_id, quality=quality)
    assert result("corpus_duplicate_labels") == to_multiset(
        [
            (0, 2, 1, 1, 1, False),
            (2, 1, 1, 1, 0, False),
            (3, 2, 1, 2, 0, True),
            (5, 2, 1, 1, 2, True),
        ]
    )
