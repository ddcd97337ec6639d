"""Load the full history as cleaned periods, the input to the rest of this package."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions.crew import is_not_deleted
from rosterspan.operators.periods import UTC, merge
from rosterspan.operators.versions import get_current_records
from rosterspan.plans.activities import (
    build_activity_periods,
    classify_codes,
    with_duty_period,
)
from rosterspan.rules import Rules
from rosterspan.sources.schemas import RECORD_KEYS
from rosterspan.sources.tables import Tables

PERSON_DUTY_KEYS = ["person_id", "trip_id", "duty_seq"]


def load_current_records(tables: Tables, table_name: str) -> DataFrame:
    """Load the current version of each record in a versioned table."""
    return get_current_records(tables[table_name], RECORD_KEYS[table_name])


def load_active_statuses(tables: Tables, rules: Rules) -> DataFrame:
    """Load current, active statuses with a known code as periods, with their duration in ``seconds``."""
    codes = classify_codes(tables["activity_code"], rules)
    return (
        build_activity_periods(load_current_records(tables, "activity_status"), codes)
        .select(
            "status_id",
            "person_id",
            "role",
            "bid_period",
            "code",
            "rest",
            "created_utc",
            *UTC
        )
        .withColumn("seconds", UTC.seconds())
    )


def merge_by_code(statuses_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent periods per person and code, counting the ``statuses`` in each."""
    return merge(
        statuses_df.withColumn("statuses", F.lit(1)),
        ["person_id", "code"],
        totals={"statuses": F.sum},
    )


def load_worked_legs(tables: Tables) -> DataFrame:
    """Load current, non-deleted legs assigned to a person, with their duty times and the trip's bid period."""
    tables.open("trip", "trip_duty", "trip_leg")
    trips = (
        load_current_records(tables, "trip")
        .where(is_not_deleted())
        .select("trip_id", "bid_period")
    )
    legs = (
        load_current_records(tables, "trip_leg")
        .where(is_not_deleted())
        .where("person_id IS NOT NULL")
    )
    # Force sort-merge joins: all three tables grow with history but compress so well that Spark would broadcast them.
    trip_duties = load_current_records(tables, "trip_duty").join(
        trips.hint("merge"), "trip_id"
    )
    return legs.join(trip_duties.hint("merge"), ["trip_id", "duty_seq"])


def duties(tables: Tables) -> DataFrame:
    """Return one period per person and worked duty, with its number of ``legs``."""
    # Each duty has one bid period, report time and release time, so grouping by them does not change the grain.
    duty_leg_counts = (
        load_worked_legs(tables)
        .groupBy(
            *PERSON_DUTY_KEYS, "bid_period", "sched_report_utc", "actual_release_utc"
        )
        .agg(F.count("*").alias("legs"))
    )
    return with_duty_period(duty_leg_counts).select(
        *PERSON_DUTY_KEYS,
        "bid_period",
        "legs",
        *UTC,
        UTC.seconds().alias("seconds"),
        "repaired"
    )


def build_bookings(statuses_df: DataFrame, duties_df: DataFrame) -> DataFrame:
    """Union statuses and duties into one timeline. Duty rows have a null ``code`` and ``rest`` set to 0."""
    duty_bookings = duties_df.select("person_id", *UTC, F.lit(0).alias("rest"))
    return statuses_df.select("person_id", *UTC, "rest", "code").unionByName(
        duty_bookings, allowMissingColumns=True
    )
