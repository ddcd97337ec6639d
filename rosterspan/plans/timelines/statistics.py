"""Summary statistics for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.groups import join_groups
from rosterspan.operators.sweeps import RunningAggregate, sweep
from rosterspan.rules import Rules
from rosterspan.storage import stage

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DUTY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def summarize_notice(statuses: DataFrame, rules: Rules) -> DataFrame:
    """Return late-recorded and short-notice activity counts and the median notice per bid period and code.

    The median is exact: it is the first value at which the cumulative count reaches half the group size.
    This avoids sorting the entire group or collecting its values in a single partition.
    """
    keys = ["bid_period", "code"]
    notice_seconds = times.seconds_between("created_utc", "begin_utc").alias("notice")
    frequencies = stage(statuses.groupBy(*keys, notice_seconds).count(), "notices")
    totals = frequencies.groupBy(*keys).agg(
        F.sum("count").alias("statuses"),
        F.expr("sum(IF(notice <= 0, count, 0))").alias("recorded_late"),
        F.expr(
            f"sum(IF(notice > 0 AND notice < {rules.notice // times.SECOND}, count, 0))"
        ).alias("short_notice"),
    )
    cumulative_counts = sweep(
        frequencies,
        keys,
        "notice",
        {"rank": RunningAggregate(F.sum, "count")},
        times.DAY // times.SECOND,
    )
    return (
        join_groups(cumulative_counts, totals, keys)
        .where("2 * rank >= statuses")
        .groupBy(*totals.columns)
        .agg(F.min("notice").alias("median_notice_seconds"))
    )


def estimate_weekly_head_counts(statuses: DataFrame) -> DataFrame:
    """Count statuses and estimate distinct people per code and week. A null week marks the all-weeks rollup."""
    week_start = F.next_day(F.date_sub(times.date_of("begin_utc"), 7), "Mon")
    # Hash IDs first so that empty strings, which the sketch would otherwise skip, are counted.
    weekly_sketches = statuses.groupBy("code", week_start.alias("week_start")).agg(
        F.count("*").alias("statuses"),
        F.hll_sketch_agg(F.xxhash64("person_id"), SKETCH_PRECISION).alias("sketch"),
    )
    return weekly_sketches.groupingSets(
        [["code", "week_start"], ["code"]], "code", "week_start"
    ).agg(
        F.sum("statuses").alias("statuses"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
    )


def estimate_duty_length_quantiles(duties: DataFrame) -> DataFrame:
    """Estimate duty duration quantiles per bid period and number of legs."""
    quantiles = F.percentile_approx(
        "seconds", list(DUTY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return duties.groupBy("bid_period", "legs").agg(
        F.count("*").alias("duties"),
        *(quantiles[index].alias(name) for index, name in enumerate(DUTY_QUANTILES)),
    )
