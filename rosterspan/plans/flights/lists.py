"""Build and compare flight lists."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions.arrays import (
    bracketed,
    collect_in_order,
    comma_separated,
    symmetric_difference,
)
from rosterspan.functions.crew import is_not_deleted
from rosterspan.operators.versions import visible_at

# Compare each person's flights in buckets of 2^16 ids to bound the size of the arrays held in memory.
_RANGE_BITS = 16


def diff_flight_lists(trip_leg: DataFrame, old: datetime, new: datetime) -> DataFrame:
    """Return the symmetric difference of each person's flight lists between two snapshots.

    Full lists are never materialized; only the differing flights are collected per person.
    """

    def collect_flights(as_of: datetime) -> Column:
        return F.collect_set(F.when(visible_at(as_of), F.col("flight_leg_id")))

    visible_legs = trip_leg.where(
        "person_id IS NOT NULL AND flight_leg_id IS NOT NULL"
    ).where(is_not_deleted() & (visible_at(old) | visible_at(new)))
    return (
        visible_legs.groupBy(
            "person_id", F.shiftright("flight_leg_id", _RANGE_BITS).alias("id_range")
        )
        .agg(
            symmetric_difference(collect_flights(old), collect_flights(new)).alias(
                "flights"
            )
        )
        .groupBy("person_id")
        .agg(F.flatten(collect_in_order("flights", "id_range")).alias("flights"))
        .select(
            "person_id",
            comma_separated("flights").alias("difference"),
            F.size("flights").cast("long").alias("differing"),
            F.array_max("flights").alias("largest"),
        )
    )


def collect_trip_flights(legs: DataFrame) -> DataFrame:
    """Collect each trip's flights in order, both nested by duty and as a flat list."""
    return (
        legs.groupBy("trip_id", "duty_seq")
        .agg(
            F.array_compact(collect_in_order("flight_leg_id", "leg_seq")).alias(
                "flights"
            )
        )
        .groupBy("trip_id")
        .agg(collect_in_order("flights", "duty_seq").alias("duties"))
        .select(
            "trip_id",
            bracketed("duties", show=bracketed).alias("nested"),
            bracketed(F.flatten("duties")).alias("flat"),
            F.size(F.flatten("duties")).cast("long").alias("flights"),
        )
    )
