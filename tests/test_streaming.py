"""Tests for streaming jobs with late data, duplicates, restarts and replayed batches."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Run, Runs
from rosterspan.sources.tables import Tables, read_stream
from rosterspan.streaming.job import StreamJob
from rosterspan.streaming.requests import OfferedSpans, RequestIntake
from rosterspan.streaming.slots import SlotBoard, SlotConfirmations
from rosterspan.streaming.statuses import ChangeRates, LiveAvailability, StandbyCounts
from tests.builders import RUN_DATE, RosterBuilder, at, to_multiset, make_source_table
from tests.datasets import assert_same_table


class StreamingJobHarness:
    """Writes batches of input files to a job's inbox and restarts the job after each batch."""

    def __init__(self, job: StreamJob, inbox: Path):
        self.job = job
        self._inbox = inbox
        self._deliveries = 0

    def deliver(self, **rows_by_stream: list[dict]):
        """Run the job on a new input batch, simulating a crash just before the previous batch was committed."""
        for commit_file in Path(self.job.location, "checkpoint/commits").glob(
            f"*{self._deliveries - 1}*"
        ):
            commit_file.unlink()
        for name in self.job.streams:
            (self._inbox / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_source_table(name, rows_by_stream.get(name, [])),
                self._inbox / name / f"{self._deliveries}.parquet",
            )
        self._deliveries += 1
        streams = (
            read_stream(self.job.tables.spark, name, str(self._inbox / name))
            for name in self.job.streams
        )
        self.job.start(*streams, state_partitions=2).awaitTermination()
        return self.job.result()


@pytest.fixture
def courier_for(spark, tmp_path):
    def make_harness(
        job_type: type[StreamJob], tables: Tables | None = None, **job_kwargs
    ) -> StreamingJobHarness:
        tables = tables or RosterBuilder().write(spark, tmp_path / "fixed")
        return StreamingJobHarness(
            job_type(tables, str(tmp_path / "job"), **job_kwargs), tmp_path / "inbox"
        )

    return make_harness


def make_standby_record(
    status_id: int,
    valid_from_hour: float,
    begin_hour: float,
    person_id: str = "pilot",
    **overrides,
) -> dict:
    roster = RosterBuilder()
    roster.status(
        person_id,
        "SC",
        begin_hour,
        begin_hour + 6,
        status_id=status_id,
        valid_from=at(valid_from_hour),
        **overrides,
    )
    return roster.rows["activity_status"][0]


def request(begin_hour: float, end_hour: float, request_type: str = "T") -> dict:
    return {
        "person_id": "pilot",
        "request_type": request_type,
        "begin_local": at(begin_hour),
        "end_local": at(end_hour),
    }


def test_live_availability_adds_and_removes_people(spark, tmp_path, courier_for):
    roster = RosterBuilder()
    for person_id in ("stays", "leaves", "joins"):
        roster.reserve_pilot(person_id)
    roster.status("leaves", "TRNG", 15, 25)
    roster.trip("stays", (60, 68, 0))
    tables = roster.write(spark, tmp_path / "source")
    statuses = roster.rows["activity_status"]
    harness = courier_for(LiveAvailability, tables, run=Run.on(RUN_DATE))

    assert to_multiset(
        harness.deliver(activity_status=statuses[:-2]).select("person_id")
    ) == to_multiset([("stays",), ("leaves",)])
    final_df = harness.deliver(activity_status=statuses[-3:])
    assert to_multiset(final_df.select("person_id")) == to_multiset(
        [("stays",), ("joins",)]
    )
    assert_same_table(
        final_df,
        AvailabilityPlan(tables, Runs.on(RUN_DATE)).availability.drop("run_date"),
    )


def test_standby_counts_decrease_on_reassignment_cancellation_or_deletion(courier_for):
    harness = courier_for(StandbyCounts)
    initial_records = [
        make_standby_record(1, 1, 10),
        make_standby_record(2, 1, 20),
        make_standby_record(3, 1, 30),
        make_standby_record(4, 1, 40, bid_period=None),
    ]
    counts_df = harness.deliver(activity_status=initial_records)
    assert to_multiset(counts_df) == to_multiset(
        [("pilot", "2024-01", 3, at(30)), ("pilot", None, 1, at(40))]
    )
    updates = [
        make_standby_record(2, 2, 20, active="N"),
        make_standby_record(3, 2, 30, "other"),
        make_standby_record(4, 2, 40, valid_to=at(3)),
    ]
    expected = to_multiset(
        [("pilot", "2024-01", 1, at(10)), ("other", "2024-01", 1, at(30))]
    )
    assert to_multiset(harness.deliver(activity_status=updates)) == expected
    assert (
        to_multiset(
            harness.deliver(
                activity_status=[*initial_records, make_standby_record(4, 0, 99)]
            )
        )
        == expected
    )


def test_very_late_change_is_counted_in_its_event_time_hour(courier_for):
    harness = courier_for(ChangeRates)
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    harness.deliver(
        activity_status=[
            make_standby_record(1, 0, 0),
            make_standby_record(2, 0, 0, code_id=99)
            | {"valid_from": dst_gap_timestamp},
        ]
    )
    rates_df = harness.deliver(
        activity_status=[make_standby_record(1, 0.99, 0, active="N")] * 2
    )
    assert to_multiset(rates_df) == to_multiset(
        [(at(0), "SC", 3, 2), (dst_gap_timestamp.replace(minute=0), None, 1, 0)]
    )


def test_slot_board_ignores_stale_records(courier_for):
    def make_slot_records(*rows):
        return [
            dict(
                zip(
                    ("source_seq", "slot_id", "recorded_utc", "state", "history_type"),
                    row,
                )
            )
            for row in rows
        ]

    harness = courier_for(SlotBoard)
    harness.deliver(
        standby_slot=make_slot_records(
            (1, 10, at(5), "A"), (2, 20, at(5), "O"), (3, 30, at(5), "O")
        )
    )
    board_df = harness.deliver(
        standby_slot=make_slot_records(
            (1, 11, at(1), "O"), (2, 21, at(6), "O", "D"), (3, 31, at(5), "O")
        )
    )
    assert to_multiset(board_df.select("source_seq", "slot_id")) == to_multiset(
        [(3, 31)]
    )


def test_confirmation_is_appended_once_regardless_of_arrival_order(courier_for):
    roster = RosterBuilder()
    harness = courier_for(SlotConfirmations)
    roster.slot(1, 10, 16, person_id="pilot")
    roster.slot(2, 50, 56, person_id="pilot")
    slots = roster.rows["standby_slot"]
    assert harness.deliver(
        standby_slot=slots[:1], activity_status=[make_standby_record(8, 0, 58)]
    ).isEmpty()
    statuses = [
        make_standby_record(7, 0, 8),
        make_standby_record(7, 0, 8),
        make_standby_record(8, 0, 58),
        make_standby_record(9, 0, 7.9),
    ]
    confirmed_df = harness.deliver(standby_slot=slots, activity_status=statuses)
    assert to_multiset(confirmed_df.select("slot_id", "status_id")) == to_multiset(
        [(1, 7), (2, 8)]
    )


def test_request_intake_drops_duplicates_and_quarantines_invalid_requests(courier_for):
    harness = courier_for(RequestIntake)
    null_end_request = request(0, 1) | {"end_local": None}
    assert harness.deliver().isEmpty()
    harness.deliver(standby_request=[request(0, 5), null_end_request])
    accepted_df = harness.deliver(
        standby_request=[
            request(0, 5),
            null_end_request,
            request(0, 5, "V"),
            request(5, 0),
        ]
    )
    assert to_multiset(accepted_df.select("preference_type")) == to_multiset(
        [("yellow_slip",), ("if_needed",)]
    )
    assert harness.job.quarantine().count() == 2


def test_late_request_merges_two_spans(courier_for):
    harness = courier_for(OfferedSpans)
    assert (
        harness.deliver(
            standby_request=[request(0, 2), request(5, 7), request(2, 5, "V")]
        ).count()
        == 3
    )
    spans_df = harness.deliver(standby_request=[request(2, 5 - 1 / 60)])
    assert to_multiset(spans_df) == to_multiset(
        [("pilot", "T", at(0), at(7)), ("pilot", "V", at(2), at(5))]
    )
