"""Historical standby requests and their fulfilment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import (
    is_active_slot,
    is_offer,
    is_valid_offer,
    preference_type,
)
from rosterspan.operators.groups import join_groups, filter_group_extremes
from rosterspan.operators.sweeps import RunningAggregate, sweep_at

NOT_FOUND = "not found"


def get_first_choices(standby_request: DataFrame) -> DataFrame:
    """Return the distinct offers that are both the earliest and the most preferred per person and bid period."""
    min_exprs = {column: F.min(column) for column in ("begin_local", "preference_no")}
    return filter_group_extremes(
        standby_request.where(is_offer()), ["person_id", "bid_period"], min_exprs
    ).distinct()


def summarize_fulfilment(
    standby_request: DataFrame, standby_slot: DataFrame
) -> DataFrame:
    """Summarize offer fulfilment per bid period and preference type.

    An offer is fulfilled if one of the person's slots starts within it, so only the latest slot
    starting at or before the end of the offer needs to be checked.
    """
    offers = standby_request.where(is_valid_offer()).distinct()
    awards = standby_slot.where(is_active_slot() & F.isnotnull("person_id")).selectExpr(
        "person_id", "begin_local AS at", "begin_local AS slot_begin"
    )
    last_slot_probe = {
        "end_local": {"last_slot_begin": RunningAggregate(F.max, "slot_begin")}
    }
    return (
        sweep_at(offers, awards, ["person_id"], "at", last_slot_probe)
        .groupBy("bid_period", preference_type().alias("preference_type"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("person_id").alias("people"),
            F.expr("count_if(last_slot_begin >= begin_local) AS fulfilled"),
        )
        .withColumn("fulfilled_share", F.expr("fulfilled / requests"))
    )


def get_awarded_request_types(
    standby_slot: DataFrame, standby_request: DataFrame
) -> DataFrame:
    """For each awarded slot, return the type of the assignee's latest request with the same preference number.

    Taking the minimum sort key per join key finds the first match without collecting a sorted list.
    """
    join_keys = ["person_id", "preference_no"]
    sort_key = F.struct(
        F.isnull("begin_local").alias("undated"),
        times.descending_time_key("begin_local").alias("age"),
        F.isnull("request_type").alias("untyped"),
        "request_type",
    )
    latest_requests = (
        standby_request.where("preference_no IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.min(sort_key).alias("match"))
    )
    request_type = F.when(F.isnull("match"), NOT_FOUND).otherwise(
        F.col("match.request_type")
    )
    return join_groups(
        standby_slot.where("person_id IS NOT NULL"), latest_requests, join_keys, "left"
    ).select("slot_id", *join_keys, request_type.alias("request_type"))
