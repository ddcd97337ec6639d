"""Validation and maintenance jobs for the source tables in ``data_dir``.

Jobs that write a table read it back and return it. Without an ``output`` location they write to a scratch folder.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterspan.operators.versions import compact
from rosterspan.plans.availability.queries import RUN_DATE
from rosterspan.plans.categories import (
    build_category_dimension,
    resolve_home_categories,
)
from rosterspan.plans.maintenance import snapshots, validation
from rosterspan.plans.maintenance.incremental import StoredSchedule
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sources.tables import Tables
from rosterspan.storage import create_scratch_folder


def status_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the activity extract into clean and quarantine tables, and return the quarantined rows."""
    quarantine = validation.load_statuses(
        Tables(spark, data_dir), output or create_scratch_folder(spark, "validation")
    )
    return quarantine.select("status_id", "valid_from", "person_id", "reason", "copies")


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting the foreign keys missing from their parent tables."""
    return validation.count_orphans(Tables(spark, data_dir))


def version_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that overlap the next version or leave a gap before it."""
    return validation.audit_version_chains(Tables(spark, data_dir))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each duty and its trip for each validity period."""
    return snapshots.build_duty_history(
        *Tables(spark, data_dir).open("trip", "trip_duty")
    )


def status_snapshot_series(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 10, 1),
    last: date = date(2024, 3, 31),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the active statuses per code in each daily run's snapshot."""
    return snapshots.count_active_statuses_per_run(
        Tables(spark, data_dir)["activity_status"], first, last, rules
    )


def status_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2024, 1, 14, 16),
    new: datetime = datetime(2024, 1, 15, 16),
) -> DataFrame:
    """Return the changes to the activity table between two snapshots."""
    return snapshots.diff_statuses(Tables(spark, data_dir)["activity_status"], old, new)


def schedule_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    instants: Sequence[datetime] = (
        datetime(2024, 1, 15, 16),
        datetime(2024, 1, 15, 23),
    ),
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh a stored schedule to each snapshot in order, recomputing only the affected people."""
    schedule = StoredSchedule(
        Tables(spark, data_dir),
        output or create_scratch_folder(spark, "schedules"),
        run_date,
        rules,
    )
    for as_of in instants:
        schedule.refresh(as_of)
    return schedule.read()
