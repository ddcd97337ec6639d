"""Flatten overlapping periods into a non-overlapping timeline by precedence."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.periods import UTC, Period, cut, merge_bounded


def flatten(
    periods: DataFrame,
    keys: Sequence[str],
    precedence: Column,
    period: Period = UTC,
    slice_width: timedelta = times.WEEK,
) -> DataFrame:
    """Compute each key's maximal segments over which the minimum ``precedence`` of the active periods is constant.

    Returns the keys, the segment and that minimum as ``winner``. Use a struct for ``precedence`` to break
    ties and to pass other columns through. It must not be null.

    Splitting every period at every other period's bounds would be quadratic on a dense timeline, so
    overlaps are first resolved within each pivot. At any timestamp, this leaves at most a few candidates
    per power of two of period length, regardless of overlap depth. The candidates are then resolved per
    time slice so that no task holds an entire key. A period is replicated into every slice it overlaps,
    so ``slice_width`` should not be far below the typical period length; it only affects performance.
    """
    candidates = _resolve_overlaps_by_pivot(
        periods.select(*keys, *period, precedence.alias("winner")), keys, period
    )
    segments = _resolve_overlaps_by_key(
        cut(candidates, slice_width, "_slice", period), [*keys, "_slice"], period
    )
    # Only segments on a slice boundary can merge with another, and each key has at most two of those per slice.
    slice_begin = F.col("_slice")
    slice_end = F.col("_slice") + times.interval_lit(slice_width)
    interior_begin = F.when(
        (F.col(period.begin) > slice_begin) & (F.col(period.end) < slice_end),
        F.col(period.begin),
    )
    merge_keys = [*keys, "winner", "_inner"]
    merged = merge_bounded(
        _repartition_by_keys(segments.withColumn("_inner", interior_begin), merge_keys),
        merge_keys,
        period,
    )
    return merged.select(*keys, *period, "winner")


def _repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions.

    Otherwise Spark would coalesce partitions by compressed size, and the downstream sorts need many times that space.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _resolve_overlaps_by_pivot(
    periods: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Resolve overlaps with a running minimum on each side of a pivot, as the active set only grows toward it."""
    boundaries = (
        periods.withColumn("_pivot", period.pivot())
        .withColumn("_edge", F.explode(F.array(*period)))
        .where("_edge != _pivot")
        .groupBy(*keys, "_pivot", "_edge")
        .agg(F.min("winner").alias("winner"))
        .withColumns(
            {
                "_early": F.expr("_edge < _pivot"),
                "_distance": F.expr("abs(_edge - _pivot)"),
            }
        )
    )
    distance_window = Window.partitionBy(*keys, "_pivot", "_early").orderBy(
        F.desc("_distance")
    )
    change_points = (
        _repartition_by_keys(boundaries, [*keys, "_pivot"])
        .withColumn(
            "_outer",
            F.min("winner").over(
                distance_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("_outer IS NULL OR winner < _outer")
        .withColumn(
            "_inner", F.coalesce(F.lead("_edge").over(distance_window), "_pivot")
        )
    )
    # Most periods do not share their pivot, so recombine their two halves into a single row.
    return (
        change_points.groupBy(*keys, "_pivot", "_inner", "winner")
        .agg(
            F.min(F.least("_edge", "_inner")).alias(period.begin),
            F.max(F.greatest("_edge", "_inner")).alias(period.end),
        )
        .drop("_pivot", "_inner")
    )


def _resolve_overlaps_by_key(
    periods: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Rank each key's distinct bounds, take the minimum active ``winner`` at each one, and keep the change points."""
    indexed_periods = (
        _repartition_by_keys(periods, keys)
        .withColumn("_at", F.explode(F.array(*period)))
        .withColumn(
            "_bound", F.dense_rank().over(Window.partitionBy(*keys).orderBy("_at"))
        )
        .groupBy(*keys, *period, "winner")
        .agg(F.min("_bound").alias("_first"), F.max("_bound").alias("_last"))
    )
    bound_timestamp = F.expr(
        f"CASE _bound WHEN _first THEN `{period.begin}` WHEN _last THEN `{period.end}` END"
    )
    window = Window.partitionBy(*keys).orderBy("_bound")
    return (
        indexed_periods.withColumn("_bound", F.explode(F.sequence("_first", "_last")))
        .groupBy(*keys, "_bound")
        .agg(
            F.max(bound_timestamp).alias(period.begin),
            F.min(F.expr("IF(_bound < _last, winner, NULL)")).alias("winner"),
        )
        .withColumn("_previous", F.lag("winner").over(window))
        .where("NOT winner <=> _previous")
        .withColumn(period.end, F.lead(period.begin).over(window))
        .where("winner IS NOT NULL")
        .select(*keys, *period, "winner")
    )
