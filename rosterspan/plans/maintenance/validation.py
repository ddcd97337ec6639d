"""Data quality checks for rows that would otherwise be silently dropped from the results."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions.columns import case_when
from rosterspan.operators.groups import join_groups
from rosterspan.operators.versions import VALIDITY, find_version_chain_errors
from rosterspan.session import run_concurrently
from rosterspan.sinks.folders import write_replacing
from rosterspan.sources.schemas import RECORD_KEYS
from rosterspan.sources.tables import Tables


class ForeignKey(NamedTuple):
    """A key in a child table that references a parent table."""

    child: str
    parent: str
    key: tuple[str, ...] = ("person_id",)


FOREIGN_KEYS = {
    "status_code": ForeignKey("activity_status", "activity_code", ("code_id",)),
    "duty_trip": ForeignKey("trip_duty", "trip", ("trip_id",)),
    "leg_duty": ForeignKey("trip_leg", "trip_duty", ("trip_id", "duty_seq")),
    "status_person": ForeignKey("activity_status", "person"),
    "status_category": ForeignKey("activity_status", "person_category"),
    "leg_person": ForeignKey("trip_leg", "person"),
    "quota_seniority": ForeignKey("monthly_quota", "seniority"),
    "request_category": ForeignKey("standby_request", "person_category"),
    "slot_person": ForeignKey("standby_slot", "person"),
}


def with_rejection_reason(tables: Tables) -> DataFrame:
    """Return each activity status row with its first rejection ``reason``, which is null for valid rows."""
    statuses = tables["activity_status"]
    reason = case_when(
        {
            "missing_time": F.expr("begin_utc IS NULL OR end_utc IS NULL"),
            "inverted": F.expr("end_utc < begin_utc"),
            "empty": F.expr("end_utc = begin_utc"),
            "unknown_code": F.isnull("has_code"),
            "unknown_person": F.isnull("has_person"),
        }
    )
    codes = tables["activity_code"].selectExpr("code_id", "true AS has_code")
    people = tables["person"].selectExpr("person_id", "true AS has_person")
    joined = join_groups(
        statuses.join(codes, "code_id", "left"), people, ["person_id"], "left"
    )
    return joined.select(*statuses.columns, reason.alias("reason"))


def load_statuses(tables: Tables, output: str) -> DataFrame:
    """Overwrite the ``clean`` and ``quarantine`` tables under ``output``, then read back and return the quarantine.

    Together they contain each distinct status row exactly once. The quarantine keeps all columns of the
    rejected rows, plus the rejection ``reason`` and the occurrence count in ``copies``.
    """
    validated = with_rejection_reason(tables)
    accepted = validated.where("reason IS NULL").drop("reason").distinct()
    rejected = (
        validated.where("reason IS NOT NULL")
        .groupBy(*validated.columns)
        .agg(F.count("*").alias("copies"))
    )
    writes = {"clean": accepted, "quarantine": rejected}
    run_concurrently(
        tables.spark,
        [
            partial(write_replacing, df, f"{output}/{name}")
            for name, df in writes.items()
        ],
    )
    return tables.spark.read.schema(rejected.schema).parquet(f"{output}/quarantine")


def count_orphans(tables: Tables) -> DataFrame:
    """Count the checked child rows, orphan rows and distinct orphan keys for each foreign key."""
    tables.open(
        *{name for fk in FOREIGN_KEYS.values() for name in (fk.child, fk.parent)}
    )
    return reduce(
        DataFrame.union,
        (_count_orphans(tables, name, fk) for name, fk in FOREIGN_KEYS.items()),
    )


def audit_version_chains(tables: Tables) -> DataFrame:
    """Return the versions that overlap the next version or leave a gap, across all versioned record tables."""
    audits = (
        find_version_chain_errors(tables[name], keys)
        .withColumnRenamed(keys[0], "record_id")
        .withColumn("table_name", F.lit(name))
        for name, keys in RECORD_KEYS.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), audits
    ).select(
        "table_name",
        "record_id",
        "duty_seq",
        "leg_seq",
        *VALIDITY,
        "next_valid_from",
        "flaw",
    )


def _count_orphans(tables: Tables, check_name: str, fk: ForeignKey) -> DataFrame:
    # Reduce both sides to one row per key before the join to avoid skew from hot keys.
    child_counts = tables[fk.child].dropna(subset=fk.key).groupBy(*fk.key).count()
    parent_keys = (
        tables[fk.parent].select(*fk.key).distinct().withColumn("found", F.lit(True))
    )
    return child_counts.join(parent_keys, list(fk.key), "left").select(
        F.lit(check_name).alias("check_name"),
        F.expr("coalesce(sum(count), 0) AS checked_rows"),
        F.expr("coalesce(sum(IF(found, 0, count)), 0) AS orphan_rows"),
        F.expr("count_if(found IS NULL) AS orphan_keys"),
    )
