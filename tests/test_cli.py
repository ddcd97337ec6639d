"""End-to-end tests for the command-line interface."""

import json
from datetime import time, timedelta

import pyarrow.parquet as pq
import pytest

from rosterspan.catalog import QUERIES
from rosterspan.cli import main
from rosterspan.plans.maintenance.incremental import CurrentStatuses
from rosterspan.rules import load_rules
from rosterspan.sources.tables import Tables
from rosterspan.streaming.slots import SlotBoard
from tests.builders import RosterBuilder, make_source_table


@pytest.fixture
def source(spark, tmp_path) -> str:
    roster = RosterBuilder()
    roster.reserve_pilot("pilot")
    roster.slot(1, 20, 26)
    return roster.write(spark, tmp_path / "source").location


def test_daily_command_can_write_only_dated_feeds(source, tmp_path):
    output = tmp_path / "output"
    main(
        f"daily --source {source} --output {output} --run-date 2024-01-15 --feeds-only --dated-feeds".split()
    )
    assert [path.name for path in output.iterdir()] == ["feeds"]
    [feed] = output.glob("feeds/2024-01-16/availability/*.csv")
    assert (
        feed.read_text()
        .splitlines()[1]
        .startswith("2024-01-15 16:00:00,2024-01,pilot,P,A,NYC,N10,,2024-01-16,")
    )


def test_daily_command_accepts_table_label_and_timestamp_overrides(
    spark, source, tmp_path
):
    override_roster = RosterBuilder()
    override_roster.slot(77, 20, 26)
    slots_path = f"{override_roster.write(spark, tmp_path / 'other').location}/standby_slot.parquet"
    overrides = f"--table standby_slot={slots_path} --label slot_id=Record --stamp-now"
    main(
        f"daily --source {source} --output {tmp_path}/output --run-date 2024-01-15 {overrides}".split()
    )
    [page] = (
        json.loads(file.read_text())
        for file in tmp_path.glob("output/reports/slots/*.json")
    )
    assert (
        page["columns"][1] == "Record"
        and page["values"][0]["slot_id"] == 77
        and page["lastModified"] > "2025"
    )


def test_backfill_command_accepts_dates_and_ranges(source, tmp_path):
    main(
        f"backfill 2024-01-14..2024-01-15 2024-01-20 --source {source} --output {tmp_path}/output".split()
    )
    partitions = sorted(
        path.name for path in (tmp_path / "output/history/slots").glob("run_date=*")
    )
    assert partitions == [f"run_date=2024-01-{day}" for day in (14, 15, 20)]


def test_stream_and_upsert_commands_write_output_tables(spark, source, tmp_path):
    (tmp_path / "standby_slot").mkdir()
    pq.write_table(
        make_source_table("standby_slot", [{"source_seq": 1, "state": "O"}]),
        tmp_path / "standby_slot/1.parquet",
    )
    main(
        f"stream slot_board --source {source} --inbox {tmp_path} --output {tmp_path}/board".split()
    )
    main(f"upsert --source {source} --output {tmp_path}/current".split())
    assert SlotBoard(Tables(spark, source), f"{tmp_path}/board").result().count() == 1
    assert CurrentStatuses(spark, f"{tmp_path}/current").read().count() == 3


def test_scan_command_saves_directory_as_table(spark, tmp_path):
    (tmp_path / "profile-1.json").write_text("{}")
    main(f"scan profiles {tmp_path} --output {tmp_path}/_table".split())
    assert pq.read_table(tmp_path / "_table")["person_id"].to_pylist() == ["1"]


def test_query_command_accepts_only_known_parameters(source, tmp_path):
    main(
        f"query open_slots --source {source} --set run_date=2024-01-13 --save {tmp_path}/slots".split()
    )
    assert [str(day) for day in pq.read_table(tmp_path / "slots")["run_date"]] == [
        "2024-01-13"
    ]
    with pytest.raises(SystemExit, match="it has: run_date"):
        main(f"query open_slots --source {source} --set day=2024-01-13".split())


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(QUERIES)


def test_load_rules_parses_file_and_rejects_unknown_keys(tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        'notice = {hours = 12}\nrest_patterns = ["OFF%"]\nsnapshot_time = 09:30:00\n'
    )
    rules = load_rules(str(rules_path))
    assert (rules.notice, rules.rest_patterns, rules.snapshot_time) == (
        timedelta(hours=12),
        ("OFF%",),
        time(9, 30),
    )
    rules_path.write_text("notcie = {hours = 12}")
    with pytest.raises(ValueError, match="notcie"):
        load_rules(str(rules_path))
