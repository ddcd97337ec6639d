"""Forecast the daily demand for standby slots at each base."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.crew import extract_base, is_active_slot


def forecast_demand(
    standby_slot: DataFrame, bases: Sequence[str], cutoff: date, days: int
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` slot counts per base for ``days`` days starting at ``cutoff``.

    Demand has weekly seasonality, and storms cause outliers with no predictive value. The forecast is therefore
    the median for the same base and weekday from the first slot up to the cutoff, or 0 if there is no history.
    """
    demand = _count_daily_demand(
        standby_slot, bases, cutoff, cutoff + timedelta(days=days)
    )
    historical_demand = F.when(F.col("slot_date") < cutoff, F.col("actual"))
    median = F.percentile(historical_demand, 0.5).over(
        Window.partitionBy("base", F.weekday("slot_date"))
    )
    return demand.withColumn("forecast", F.coalesce(median, F.lit(0.0))).where(
        F.col("slot_date") >= cutoff
    )


def _count_daily_demand(
    standby_slot: DataFrame, bases: Sequence[str], cutoff: date, end_exclusive: date
) -> DataFrame:
    """Count slots per base and date from the earlier of the first slot and the cutoff, zero-filling empty days."""
    begin = F.col("begin_local")
    base = extract_base("category")
    daily_counts = (
        standby_slot.where(
            is_active_slot()
            & base.isin(*bases)
            & (begin < times.start_of_day(end_exclusive))
        )
        .groupBy(base.alias("base"), times.date_of(begin).alias("slot_date"))
        .agg(F.count("*").alias("actual"))
    )
    date_spine = (
        daily_counts.agg(
            F.sequence(
                F.least(F.min("slot_date"), F.lit(cutoff)), F.lit(end_exclusive)
            ).alias("dates")
        )
        .select(F.explode("dates").alias("slot_date"))
        .where(F.col("slot_date") < end_exclusive)
        .withColumn("base", F.explode(F.lit(list(bases))))
    )
    return date_spine.join(daily_counts, ["base", "slot_date"], "left").fillna(
        0, ["actual"]
    )
