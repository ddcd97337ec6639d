"""Train and apply models on the source tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterspan.plans.models import demand, duty_overrun, patterns, slot_fill
from rosterspan.plans.timelines import history
from rosterspan.rules import DEFAULT_RULES, Rules
from rosterspan.sources.tables import Tables

CUTOFF = date(2024, 3, 1)


def slot_fill_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the fill probability of each slot on or after the cutoff, training on earlier slots."""
    return slot_fill.predict_fill_probabilities(
        Tables(spark, data_dir)["standby_slot"], cutoff
    )


def duty_overrun_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the overrun of each duty on or after the cutoff, training on earlier duties."""
    tables = Tables(spark, data_dir)
    duties, legs = (
        history.load_current_records(tables, name) for name in ("trip_duty", "trip_leg")
    )
    return duty_overrun.predict_overruns(duties, legs, cutoff)


def standby_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    days: int = 28,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the forecast and actual daily slot counts per base, starting at the cutoff."""
    return demand.forecast_demand(
        Tables(spark, data_dir)["standby_slot"], sorted(rules.base_zones), cutoff, days
    )


def schedule_pattern_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster people by their shares of time spent on reserve, standby, rest, other activities and flight duty."""
    tables = Tables(spark, data_dir)
    bookings = history.build_bookings(
        history.load_active_statuses(tables, rules), history.duties(tables)
    )
    return patterns.segment(patterns.compute_time_shares(bookings, rules), clusters)
