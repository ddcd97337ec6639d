"""Materialized tables that are updated incrementally from their sources."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterspan.operators.groups import join_groups
from rosterspan.operators.versions import (
    filter_changed_versions,
    is_current,
    latest,
    visible_at,
)
from rosterspan.plans.availability.plan import AvailabilityPlan
from rosterspan.plans.availability.runs import Run, Runs
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sinks.keyed import KeyedTable
from rosterspan.sources.tables import Tables
from rosterspan.storage import checkpoint_lookup


class CurrentStatuses:
    """The current version of each status, maintained from change batches that may arrive out of order."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, ["status_id"])

    def apply(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, keeping the latest version of each status so that replays are idempotent.

        A deleted status keeps its closed version as a tombstone, so a late-arriving older version cannot restore it.
        """
        version = (self._table.version or 0) + 1
        self._table.upsert(version, changes, partial(latest, keys=["status_id"]))

    def read(self) -> DataFrame:
        """Return the statuses that have not been deleted."""
        return self._table.read().where(is_current()).drop("valid_to")


class StoredSchedule:
    """The schedule for one run date, stored with its snapshot timestamp to support incremental refreshes."""

    def __init__(
        self,
        tables: Tables,
        location: str,
        run_date: date,
        rules: Rules = DEFAULT_RULES,
    ):
        self._tables = tables
        self._run_date = run_date
        self._rules = rules
        self._table = KeyedTable(tables.spark, f"{location}/{run_date}", ["person_id"])

    @property
    def as_of(self) -> datetime | None:
        """The stored snapshot's timestamp. It is encoded as the table version, so both change together."""
        version = self._table.version
        return (
            None if version is None else datetime.min + version * timedelta.resolution
        )

    def refresh(self, as_of: datetime) -> None:
        """Refresh the schedule to ``as_of``: a full load the first time, then only for affected people."""
        version = (as_of - datetime.min) // timedelta.resolution
        plan = AvailabilityPlan(
            self._tables, Runs([Run(self._run_date, as_of)]), self._rules
        )
        stored_as_of = self.as_of
        if stored_as_of is None:
            self._table.overwrite(version, plan.entries)
        elif not self._table.has_applied(version):
            affected_people = checkpoint_lookup(
                find_affected_people(self._tables, stored_as_of, as_of)
            )
            self._table.replace(
                version, affected_people, plan.for_people(affected_people).entries
            )

    def read(self) -> DataFrame:
        """Return the stored schedule."""
        return self._table.read().drop("run_date")


def find_affected_people(tables: Tables, old: datetime, new: datetime) -> DataFrame:
    """Return the people whose schedule may differ between two snapshots.

    A change to a trip or duty affects the trip's whole crew. People removed from a trip between the
    snapshots are detected through their expired leg version.
    """

    def select_changed_keys(table_name: str, key_column: str) -> DataFrame:
        return filter_changed_versions(tables[table_name], old, new).select(key_column)

    trips = (
        select_changed_keys("trip", "trip_id")
        .union(select_changed_keys("trip_duty", "trip_id"))
        .distinct()
    )
    crews = join_groups(
        tables["trip_leg"].where(visible_at(new)), trips, ["trip_id"], "left_semi"
    )
    return (
        crews.select("person_id")
        .union(select_changed_keys("trip_leg", "person_id"))
        .union(select_changed_keys("activity_status", "person_id"))
        .union(select_changed_keys("person_category", "person_id"))
        .dropna()
        .distinct()
    )
