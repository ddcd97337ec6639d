"""Tests for keeping materialized tables in sync with their sources."""

import pytest

from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Run, Runs
from rosterspan.plans.maintenance import queries
from rosterspan.plans.maintenance.incremental import (
    CurrentStatuses,
    StoredSchedule,
    find_affected_people,
)
from rosterspan.sources.tables import Tables
from tests.builders import RUN_DATE, RosterBuilder, at, to_multiset, make_source_df
from tests.datasets import assert_same_table


def test_clean_and_quarantine_tables_contain_each_distinct_row_once_after_rerun(
    spark, tiny_dir, tmp_path
):
    for _ in range(2):
        queries.status_validation(spark, tiny_dir, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    statuses_df = Tables(spark, tiny_dir)["activity_status"]
    assert_same_table(
        clean_df.union(quarantine_df.drop("reason", "copies")), statuses_df.distinct()
    )


def test_late_arriving_stale_version_does_not_restore_or_overwrite_status(
    spark, tmp_path
):
    def make_batch(*versions):
        columns = ("status_id", "active", "valid_from", "valid_to")
        return make_source_df(
            spark,
            "activity_status",
            (dict(zip(columns, version)) for version in versions),
        )

    current_statuses = CurrentStatuses(spark, str(tmp_path))
    late_df = make_batch(
        (1, "revived", at(1), None), (2, "stale", at(1), None), (3, "late", at(1), None)
    )
    for changes_df in (
        make_batch((1, "deleted", at(5), at(6)), (2, "fresh", at(5), None)),
        late_df,
        late_df,
    ):
        current_statuses.apply(changes_df)
    assert to_multiset(
        current_statuses.read().select("status_id", "active")
    ) == to_multiset([(2, "fresh"), (3, "late")])


def test_incremental_refresh_recomputes_only_affected_people(spark, tmp_path):
    roster = RosterBuilder()
    affected_people = [
        "lost everything",
        "handed over",
        "took over",
        "trip deleted",
        "duty moved",
        "transferred",
    ]
    for person in ["untouched", *affected_people]:
        roster.pilot(person)

    def supersede_last_row(table, **changes):
        previous_row = roster.rows[table][-1]
        roster.rows[table].append(previous_row | changes | {"valid_from": at(3)})
        previous_row["valid_to"] = at(3)

    supersede_last_row("person_category", category="SEAN10CA")
    roster.status("transferred", "LC", 0, 24)
    roster.status("lost everything", "LC", 0, 24, valid_to=at(3))
    roster.trip("untouched", (0, 8, 600))
    for person, table, changes in (
        ("handed over", "trip_leg", {"person_id": "took over"}),
        ("trip deleted", "trip", {"action": "DELETE"}),
        ("duty moved", "trip_duty", {"actual_release_utc": at(9)}),
    ):
        roster.trip(person, (0, 8, 600))
        supersede_last_row(table, **changes)
    tables = roster.write(spark, tmp_path / "source")
    assert to_multiset(find_affected_people(tables, at(0), at(7))) == to_multiset(
        zip(affected_people)
    )

    schedule = StoredSchedule(tables, str(tmp_path / "stored"), RUN_DATE)
    for as_of in (at(0), at(7), at(7)):
        schedule.refresh(as_of)
    assert schedule.as_of == at(7)
    assert_same_table(
        schedule.read(),
        AvailabilityPlan(tables, Runs([Run(RUN_DATE, at(7))])).entries.drop("run_date"),
    )
    with pytest.raises(ValueError, match="cannot go back"):
        schedule.refresh(at(1))
