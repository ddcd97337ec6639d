"""Tests for JDBC reads and writes against a Derby database embedded in the test JVM."""

import json
import uuid
from dataclasses import replace
from datetime import date

import pytest
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Runs
from rosterspan.sources import tables as sources
from rosterspan.sources.database import Database
from rosterspan.sources.schemas import SCHEDULING_TABLES
from rosterspan.sources.tables import Tables
from rosterspan.storage import stage
from tests.builders import RUN_DATE, at, to_multiset, frame
from tests.datasets import assert_same_table


@pytest.fixture
def fetches(monkeypatch) -> list[tuple[str, int]]:
    """Record the name and row count of each fetched table, and print its query plan."""
    fetched = []

    def stage_spy(df, name):
        df.explain("formatted")
        staged_df = stage(df, name)
        fetched.append((name, staged_df.count()))
        return staged_df

    monkeypatch.setattr(sources, "stage", stage_spy)
    return fetched


@pytest.fixture
def database(spark) -> Database:
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    return Database(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=4
    )


def test_partitioned_read_does_not_drop_or_duplicate_rows(spark, database):
    rows = [(number, "padded ") for number in (None, None, -7, 0, 0, 25, 50, 51, 100)]
    database.write(frame(spark, rows, "number int, text string"), "numbers")
    partitioned_df = replace(database, split_on={"numbers": "number"}).read(
        spark, "numbers"
    )
    assert partitioned_df.rdd.getNumPartitions() == 4
    assert (
        to_multiset(partitioned_df)
        == to_multiset(database.read(spark, "numbers"))
        == to_multiset(rows)
    )
    assert partitioned_df.where("text = 'padded'").isEmpty()


def test_string_key_partitions_read_evenly(spark, database):
    rows = [(f"O'{number**3:06d}",) for number in range(80)]
    database.write(
        frame(spark, rows, "person_id string"), "requests", text_keys=["person_id"]
    )
    partitioned_df = database.read(spark, "standby_request", stored_as="requests")
    assert to_multiset(partitioned_df) == to_multiset(rows)
    assert partitioned_df.rdd.glom().map(len).collect() == [19, 20, 20, 21]


def test_daily_plan_returns_same_results_from_jdbc_source(
    spark, database, tiny_dir, tiny_specs
):
    for name in SCHEDULING_TABLES:
        database.write(Tables(spark, tiny_dir)[name], name)
    plan = AvailabilityPlan(Tables(spark, database), Runs.on(RUN_DATE))
    assert_same_table(plan.quota.drop("run_date"), tiny_specs.table("quota_remaining"))
    assert_same_table(plan.slots, tiny_specs.table("open_slots"))
