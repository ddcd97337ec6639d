"""Flight queries over the source tables in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterspan.plans.flights import crews, lists
from rosterspan.plans.timelines.history import load_current_records, load_worked_legs
from rosterspan.sources.tables import Tables


def crew_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people connected through shared flights to show how far a disruption could spread."""
    return crews.find_connected_crews(load_worked_legs(Tables(spark, data_dir)))


def flight_list_difference(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2024, 1, 8, 16),
    new: datetime = datetime(2024, 1, 15, 16),
) -> DataFrame:
    """Return each person's flights that appear in exactly one of two snapshots."""
    return lists.diff_flight_lists(Tables(spark, data_dir)["trip_leg"], old, new)


def trip_flight_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's flights, both nested by duty and flattened into one ordered list."""
    return lists.collect_trip_flights(
        load_current_records(Tables(spark, data_dir), "trip_leg")
    )
