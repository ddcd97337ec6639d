"""Clean raw activity statuses and duties into periods, for both daily runs and full-history jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import flag
from rosterspan.functions.crew import canonical, rest_flag
from rosterspan.operators.periods import UTC
from rosterspan.rules import Rules


def classify_codes(activity_code: DataFrame, rules: Rules) -> DataFrame:
    """Return each ``code_id`` with its normalized ``code`` and a ``rest`` flag."""
    return activity_code.withColumn("code", canonical("code")).withColumn(
        "rest", rest_flag("code", rules.rest_patterns)
    )


def count_code_usage(activity_status: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the classified codes with the number of status rows that reference each."""
    usage_counts = activity_status.groupBy("code_id").agg(
        F.count("*").alias("status_rows")
    )
    return codes.join(usage_counts, "code_id", "left").fillna(0, ["status_rows"])


def build_activity_periods(statuses: DataFrame, codes: DataFrame) -> DataFrame:
    """Convert active statuses with a known code to half-open periods truncated to whole seconds."""
    begin = times.truncate_to_second("begin_utc")
    end = times.truncate_to_second(times.to_exclusive_end("end_utc"))
    # Only sub-second periods can become empty when truncated; checking the duration first short-circuits for the rest.
    is_valid_after_truncation = (UTC.seconds() > 0) | (begin < end)
    return (
        statuses.where(
            F.expr("active = 'Y'") & UTC.is_proper() & is_valid_after_truncation
        )
        .join(codes, "code_id")
        .withColumns(
            {
                "begin_utc": begin,
                "end_utc": end,
                "created_utc": times.truncate_to_second("created_utc"),
            }
        )
    )


def with_duty_period(duties: DataFrame) -> DataFrame:
    """Add the period from the scheduled report time until one minute after the actual release.

    An overnight release is sometimes recorded with the report date. It is shifted forward one day
    and flagged as ``repaired``; duties whose period is still invalid are dropped.
    """
    begin = times.truncate_to_second("sched_report_utc")
    end = times.truncate_to_second("actual_release_utc") + times.interval_lit(
        times.MINUTE
    )
    return (
        duties.withColumns({"begin_utc": begin, "end_utc": end})
        .withColumn("repaired", flag(F.expr("begin_utc > end_utc")))
        .withColumn("end_utc", F.expr("end_utc + make_dt_interval(repaired)"))
        .where(UTC.is_proper())
    )
