"""Scalable running aggregates over a timeline.

A window partitioned only by key would send a hot key to one task. A sweep pre-aggregates events by
timestamp before any shuffle, splits the timeline into slices and runs one window per slice, seeded with
the aggregate of the preceding slices. For any key, a window partition holds only one slice's distinct timestamps.
If the caller knows that timestamps rarely repeat, aggregation is deferred until events are partitioned by slice.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.groups import repartition_by_keys, join_groups
from rosterspan.operators.periods import UTC, Period, cut, to_boundary_events
from rosterspan.storage import stage


class WindowFrame(Enum):
    """The events included in a running aggregate, relative to the current position."""

    BEFORE = auto()
    AT_OR_BEFORE = auto()
    AT_OR_AFTER = auto()


class RunningAggregate(NamedTuple):
    """A running ``F.sum``, ``F.min`` or ``F.max`` over one event column."""

    aggregate: Callable[[str], Column]
    column: str
    reach: WindowFrame = WindowFrame.AT_OR_BEFORE


def sweep(
    events: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Mapping[str, RunningAggregate],
    slice_width: timedelta | int = times.WEEK,
    sparse: bool = False,
    only_where: str | None = None,
) -> DataFrame:
    """Compute the running ``measures``, returning one row per key and distinct non-null ``order_col`` value.

    ``order_col`` is a timestamp column, or numeric if ``slice_width`` is numeric. A measure over no events is null.
    ``only_where`` names a boolean column and limits the output to positions where it is true for at least one event.

    ``sparse`` only affects performance. Set it when a key's events rarely share a position, so pre-aggregation
    would not reduce the data. Events are then partitioned directly by slice, using one shuffle instead of two.
    """
    if isinstance(slice_width, timedelta):
        slice_index = times.grid_index(order_col, slice_width)
    else:
        slice_index = F.floor(F.col(order_col) / slice_width)
    filter_aggs = [F.bool_or(only_where).alias(only_where)] if only_where else []
    agg_exprs = [
        *(
            measure.aggregate(measure.column).alias(name)
            for name, measure in measures.items()
        ),
        *filter_aggs,
    ]
    events = events.dropna(subset=[order_col])
    slice_keys = [*keys, "_slice"]
    if sparse:
        points = (
            repartition_by_keys(events.withColumn("_slice", slice_index), slice_keys)
            .groupBy(*slice_keys, order_col)
            .agg(*agg_exprs)
        )
    else:
        points = (
            events.groupBy(*keys, order_col)
            .agg(*agg_exprs)
            .withColumn("_slice", slice_index)
        )
    seeds = (
        points.groupBy(*slice_keys)
        .agg(
            *(
                measure.aggregate(name).alias(name)
                for name, measure in measures.items()
            ),
            *filter_aggs,
        )
        .withColumns(
            _build_running_aggregates(measures, keys, "_slice", exclusive=True)
        )
    )
    if only_where:
        seeds = seeds.where(F.col(only_where))
    if sparse:
        # Co-partition the seeds with the points to avoid reshuffling both after the union.
        seeds = repartition_by_keys(
            seeds.dropna("all", subset=list(measures)), slice_keys
        )
    # Seed rows have a null position, so they sort first in either direction.
    result = (
        points.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            _build_running_aggregates(measures, slice_keys, order_col, exclusive=False)
        )
        .dropna(subset=[order_col])
        .drop("_slice")
    )
    return result.where(F.col(only_where)).drop(only_where) if only_where else result


def sweep_at(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_col: str,
    probes: Mapping[str, Mapping[str, RunningAggregate]],
    slice_width: timedelta | int = times.WEEK,
    sparse: bool = False,
) -> DataFrame:
    """Add running aggregates of ``events`` to ``df``, evaluated as of the positions in each row.

    ``probes`` maps a column of ``df`` to the measures to evaluate at that value of ``order_col``. This is an
    as-of join that also supports counts and sums, without pairing rows with individual events. Reads ``df`` twice.

    See ``sweep`` for ``sparse``. In that mode most positions match no row, so they are filtered out before the join.
    """
    probe_points = df.select(
        *keys,
        F.explode(F.array(*probes)).alias(order_col),
        F.lit(True).alias("_is_stop"),
    )
    measures = {
        name: measure
        for probe_measures in probes.values()
        for name, measure in probe_measures.items()
    }
    combined = events.unionByName(probe_points, allowMissingColumns=True)
    aggregates_df = sweep(
        combined,
        keys,
        order_col,
        measures,
        slice_width,
        sparse,
        only_where="_is_stop" if sparse else None,
    )
    if len(probes) > 1:
        aggregates_df = stage(aggregates_df, "sweep")
    for probe_col, probe_measures in probes.items():
        lookup_df = aggregates_df.select(
            *keys, F.col(order_col).alias(probe_col), *probe_measures
        )
        # Force a sort-merge join: the lookup has a row for every probe point, however small Spark's size estimate is.
        df = join_groups(df, lookup_df.hint("merge"), [*keys, probe_col], "left")
    return df


def compute_daily_concurrency(
    periods: DataFrame, keys: Sequence[str], period: Period = UTC
) -> DataFrame:
    """Count concurrent periods, returning segments of constant, positive ``depth`` within each ``day``.

    Periods are split at midnight so that days can be processed independently, and deltas at the
    same timestamp are summed before the shuffle. This therefore scales even when ``keys`` is empty.
    """
    window = Window.partitionBy(*keys, "day").orderBy("_at")
    return (
        to_boundary_events(
            cut(periods.select(*keys, *period), times.DAY, "day", period),
            period,
            "_at",
            "_step",
        )
        .groupBy(*keys, "day", "_at")
        .agg(F.sum("_step").alias("_step"))
        .select(
            *keys,
            "day",
            F.col("_at").alias(period.begin),
            F.lead("_at").over(window).alias(period.end),
            F.sum("_step").over(window).alias("depth"),
        )
        .where("depth > 0")
    )


def drop_contained_periods(
    periods: DataFrame, keys: Sequence[str], period: Period = UTC
) -> DataFrame:
    """Drop rows whose period is contained in a longer period with the same key. Equal periods are not deduplicated.

    Reads ``periods`` twice.
    """
    max_ends = sweep(
        periods,
        keys,
        period.begin,
        {
            "_earlier": RunningAggregate(F.max, period.end, WindowFrame.BEFORE),
            period.end: RunningAggregate(F.max, period.end),
        },
    )
    maximal_periods = max_ends.where(
        ~F.col("_earlier").eqNullSafe(F.col(period.end))
    ).drop("_earlier")
    return join_groups(periods, maximal_periods, [*keys, *period], "left_semi")


def count_overlaps(
    periods: DataFrame, keys: Sequence[str], id_col: str, period: Period = UTC
) -> DataFrame:
    """For each row, uniquely identified by ``id_col``, count the other periods that overlap it as ``overlapping``.

    The count is the number of periods that begin before it ends, minus those that end at or before its begin,
    minus one for the row itself. Reads ``periods`` twice.
    """
    boundary_events = to_boundary_events(
        periods.select(id_col, *keys, *period), period, "_at", "_step"
    ).withColumns(
        {
            "_begins": F.expr("IF(_step > 0, 1, 0)"),
            "_ends": F.expr("IF(_step < 0, 1, 0)"),
        }
    )
    running_counts = sweep(
        boundary_events,
        keys,
        "_at",
        {
            "_begun": RunningAggregate(F.sum, "_begins", WindowFrame.BEFORE),
            "_ended": RunningAggregate(F.sum, "_ends"),
        },
    )
    return (
        join_groups(boundary_events, running_counts, [*keys, "_at"])
        .groupBy(id_col, *keys)
        .agg(F.expr("sum(IF(_step < 0, _begun, -_ended)) - 1").alias("overlapping"))
    )


def _build_running_aggregates(
    measures: Mapping[str, RunningAggregate],
    partition_cols: Sequence[str],
    order_col: str,
    exclusive: bool,
) -> dict[str, Column]:
    """Build a running aggregate over the column named after each measure. ``exclusive`` excludes the current row."""
    running_cols = {}
    for name, measure in measures.items():
        sort_order = (
            F.desc_nulls_first
            if measure.reach is WindowFrame.AT_OR_AFTER
            else F.asc_nulls_first
        )
        frame_end = (
            -1
            if exclusive or measure.reach is WindowFrame.BEFORE
            else Window.currentRow
        )
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        running_cols[name] = measure.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
    return running_cols
