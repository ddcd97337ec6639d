"""Set operations on half-open periods: merging, gap detection, subtraction and splitting.

A period is two timestamp columns with ``begin < end``; the begin is inclusive and the end is exclusive.
Callers must filter out null, empty and inverted periods. Null keys are grouped together.

Merging requires sorting each key's periods, which would send all rows of a hot key to one task. To avoid
this, periods are pre-aggregated by *pivot*: a timestamp within the period, on a grid whose spacing is
close to the period's length. Periods with the same pivot overlap, so their union is simply
``[min(begin), max(end))``, which each map task computes before the shuffle. The remaining rows per key
are bounded by the time range rather than the input size: periods of an hour or more reduce to under 16,000
rows per year, even from billions of input rows.

Snapshots of the same timeline share most of their pivots. When passed as ``Variants``, they are
pre-aggregated into one row per pivot with a pair of bounds per snapshot, so they share one shuffle and sort.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.operators.groups import repartition_by_keys, with_hash_prefix

Aggregations = Mapping[str, Callable[[str], Column]]

# Above this many variants, a shared row would be too wide for whole-stage code generation.
MAX_SHARED_VARIANTS = 16


class Period(NamedTuple):
    """The names of a period's begin and end columns."""

    begin: str
    end: str

    def is_proper(self) -> Column:
        """Return whether the period has a positive duration, or null if either bound is null."""
        return F.expr(f"`{self.begin}` < `{self.end}`")

    def seconds(self) -> Column:
        """Return the duration in whole seconds."""
        return times.seconds_between(self.begin, self.end)

    def overlaps(self, other: "Period") -> Column:
        """Return whether the two periods overlap. Adjacent periods do not count as overlapping."""
        return F.expr(
            f"`{self.begin}` < `{other.end}` AND `{other.begin}` < `{self.end}`"
        )

    def common(self, other: "Period") -> tuple[Column, Column]:
        """Return the bounds of the intersection of two overlapping periods."""
        return F.greatest(self.begin, other.begin), F.least(self.end, other.end)

    def clipped_to(self, other: "Period") -> dict[str, Column]:
        """Return a ``withColumns`` mapping that clips this period to ``other``."""
        return dict(zip(self, self.common(other)))

    def renamed_to(self, other: "Period") -> dict[str, str]:
        """Return a ``withColumnsRenamed`` mapping from this period's column names to those of ``other``."""
        return dict(zip(self, other))

    def pivot(self) -> Column:
        """Return a timestamp in ``[begin, end]`` that is shared by nearby periods of similar length.

        The pivot is the last multiple of the largest power of two seconds that fits into the period.
        """
        shift = f"CAST(log2(greatest(CAST(`{self.end}` - `{self.begin}` AS LONG), 1)) AS INT)"
        seconds = f"shiftleft(shiftright(CAST(`{self.end}` - {times.ORIGIN_SQL} AS LONG), {shift}), {shift})"
        return F.expr(
            f"greatest(`{self.begin}`, {times.ORIGIN_SQL} + CAST({seconds} AS INTERVAL SECOND))"
        )


UTC = Period("begin_utc", "end_utc")
LOCAL = Period("begin_local", "end_local")


class Variants(NamedTuple):
    """A key column and all its distinct, non-null ``values``, across which the periods are mostly identical."""

    key: str
    values: Sequence

    def can_share_rows(self) -> bool:
        """Return whether there are multiple variants and few enough to fit in one wide row."""
        return 1 < len(self.values) <= MAX_SHARED_VARIANTS


def merge(
    periods: DataFrame,
    keys: Sequence[str],
    period: Period = UTC,
    totals: Aggregations | None = None,
    variants: Variants | None = None,
) -> DataFrame:
    """Transitively merge overlapping or adjacent periods for each key.

    Returns the keys, the merged period and the columns in ``totals``, which maps input columns to their
    aggregate functions (``F.sum``, ``F.min`` or ``F.max``). ``variants`` only affects performance.
    """
    if variants and variants.can_share_rows() and not totals:
        return _merge_variants(periods, keys, period, variants)
    return merge_bounded(
        _preaggregate_by_pivot(periods, keys, period, totals), keys, period, totals
    )


def merge_bounded(
    periods: DataFrame,
    keys: Sequence[str],
    period: Period = UTC,
    totals: Aggregations | None = None,
) -> DataFrame:
    """Merge periods like ``merge``, but in a single shuffle. Requires a bounded number of rows per key."""
    if not totals:
        return _merge_with_window(periods, keys, period)
    with_group_ids = assign_merge_group_ids(periods, keys, "_chain", period)
    return (
        with_group_ids.groupBy(*keys, "_chain")
        .agg(*_build_merge_aggregates(period, totals))
        .drop("_chain")
    )


def assign_merge_group_ids(
    periods: DataFrame, keys: Sequence[str], group_col: str, period: Period = UTC
) -> DataFrame:
    """Add ``group_col``, an ID shared by rows that would merge. Requires a bounded number of rows per key."""
    window = Window.partitionBy(*keys).orderBy(*period)
    new_group_flag = F.when(
        F.col(period.begin) <= _max_preceding_end(window, period), 0
    ).otherwise(1)
    return periods.withColumn(group_col, new_group_flag).withColumn(
        group_col, F.sum(group_col).over(window)
    )


def gaps(
    periods: DataFrame,
    keys: Sequence[str],
    period: Period = UTC,
    variants: Variants | None = None,
) -> DataFrame:
    """Return the gaps between each key's periods, excluding time before the first or after the last."""
    if variants and variants.can_share_rows():
        return _find_variant_gaps(periods, keys, period, variants)
    window = Window.partitionBy(*keys).orderBy(*period)
    gap_begin = _max_preceding_end(window, period)
    return (
        _preaggregate_by_pivot(periods, keys, period)
        .withColumns({period.begin: gap_begin, period.end: F.col(period.begin)})
        .where(period.is_proper())
    )


def subtract(
    periods: DataFrame, keys: Sequence[str], removes: Column, period: Period = UTC
) -> DataFrame:
    """Subtract the periods where ``removes`` is true from each key's other periods and return the merged remainder."""
    flagged = periods.withColumn("_removes", F.coalesce(removes, F.lit(False)))
    window = Window.partitionBy(*keys).orderBy("_at")
    removal_count = F.sum(F.expr("IF(_removes, _step, 0)")).over(window)
    active_count = F.sum("_step").over(window)
    # Shuffle each period as one row, and expand it into two boundary events only in the task that sorts them.
    preaggregated = repartition_by_keys(
        _preaggregate_by_pivot(flagged, [*keys, "_removes"], period), keys
    )
    return (
        to_boundary_events(preaggregated, period, at="_at", step="_step")
        .withColumn("_kept", (active_count > 0) & (removal_count == 0))
        .withColumn("_was_kept", F.lag("_kept", default=False).over(window))
        .where("_kept != _was_kept")
        .withColumns(
            {period.begin: F.col("_at"), period.end: F.lead("_at").over(window)}
        )
        .where("_kept")
        .select(*keys, *period)
    )


def to_boundary_events(
    periods: DataFrame, period: Period = UTC, at: str = "at", step: str = "step"
) -> DataFrame:
    """Expand each period into two events: its begin with a ``step`` of 1 and its end with a ``step`` of -1."""
    event_cols = F.expr(f"stack(2, `{period.begin}`, 1, `{period.end}`, -1)").alias(
        at, step
    )
    return periods.select("*", event_cols).drop(*period)


def cut(
    periods: DataFrame, step: timedelta, cell_col: str, period: Period = UTC
) -> DataFrame:
    """Split periods at every multiple of ``step`` and store the start of each segment's grid cell in ``cell_col``."""
    first_cell = times.grid_index(period.begin, step)
    last_cell = times.grid_index(times.previous_timestamp(period.end), step)
    return (
        periods.withColumn(cell_col, F.explode(F.sequence(first_cell, last_cell)))
        .withColumn(cell_col, times.grid_timestamp(cell_col, step))
        .withColumn("_cell_end", F.col(cell_col) + times.interval_lit(step))
        .withColumns(period.clipped_to(Period(cell_col, "_cell_end")))
        .drop("_cell_end")
    )


def _merge_with_window(
    periods: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Merge periods into each group's last row. A ``groupBy`` would hold all of a task's groups in two hash tables."""
    window = Window.partitionBy(*keys).orderBy(*period)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_begin = F.when(
        F.isnull("_earlier") | (F.col("_earlier") < F.col(period.begin)),
        F.col(period.begin),
    )
    return (
        periods.select(*keys, *period)
        .withColumns(
            {
                "_earlier": _max_preceding_end(window, period),
                "_next": F.lead(period.begin).over(window),
            }
        )
        .withColumns(
            {
                period.begin: F.max(group_begin).over(running_window),
                period.end: F.greatest(period.end, "_earlier"),
            }
        )
        .where(F.isnull("_next") | (F.col(period.end) < F.col("_next")))
        .select(*keys, *period)
    )


def _preaggregate_by_pivot(
    periods: DataFrame,
    keys: Sequence[str],
    period: Period,
    totals: Aggregations | None = None,
) -> DataFrame:
    return (
        periods.groupBy(*keys, period.pivot().alias("_pivot"))
        .agg(*_build_merge_aggregates(period, totals))
        .drop("_pivot")
    )


def _merge_variants(
    periods: DataFrame, keys: Sequence[str], period: Period, variants: Variants
) -> DataFrame:
    """Merge each variant's periods by forward-filling a group's begin to its last pivot, which provides the end."""
    pivots, window = _build_shared_pivots(periods, keys, period, variants)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_begin_cols, merged_bounds = {}, []
    for n in range(len(variants.values)):
        begin = F.least(f"_begin_{n}", f"_later_{n}")
        end = F.greatest(f"_end_{n}", f"_earlier_{n}")
        is_group_start = F.isnull(f"_earlier_{n}") | (F.col(f"_earlier_{n}") < begin)
        is_group_end = F.isnull(f"_later_{n}") | (end < F.col(f"_later_{n}"))
        group_begin_cols[f"_opened_{n}"] = F.max(F.when(is_group_start, begin)).over(
            running_window
        )
        merged_bounds.append(
            (
                F.col(f"_opened_{n}"),
                F.when(F.isnotnull(f"_end_{n}") & is_group_end, end),
            )
        )
    return _explode_variants(
        pivots.withColumns(group_begin_cols), keys, period, variants, merged_bounds
    )


def _find_variant_gaps(
    periods: DataFrame, keys: Sequence[str], period: Period, variants: Variants
) -> DataFrame:
    """Find each variant's gaps, emitting each gap from the first pivot that follows it."""
    pivots, _ = _build_shared_pivots(periods, keys, period, variants)
    gap_bounds = []
    for n in range(len(variants.values)):
        begin = F.col(f"_earlier_{n}")
        end = F.least(f"_begin_{n}", f"_later_{n}")
        gap_bounds.append(
            (begin, F.when(F.isnotnull(f"_begin_{n}") & (begin < end), end))
        )
    return _explode_variants(pivots, keys, period, variants, gap_bounds)


def _build_shared_pivots(
    periods: DataFrame, keys: Sequence[str], period: Period, variants: Variants
) -> tuple[DataFrame, WindowSpec]:
    """Return one wide row per pivot for all variants, and the window that orders these rows.

    For variant ``n``, ``_begin_n`` and ``_end_n`` hold the pre-aggregated period (if any), ``_earlier_n`` the maximum
    end over preceding pivots, and ``_later_n`` the minimum begin over following pivots. Every period contains its
    pivot, so periods that merge are consecutive in this order.
    """
    shared_keys = [key for key in keys if key != variants.key]
    variant_indices = range(len(variants.values))
    variant_filters = [F.col(variants.key) == F.lit(value) for value in variants.values]
    preaggregated = periods.groupBy(*shared_keys, period.pivot().alias("_pivot")).agg(
        *(
            F.min(F.when(variant_filters[n], F.col(period.begin))).alias(f"_begin_{n}")
            for n in variant_indices
        ),
        *(
            F.max(F.when(variant_filters[n], F.col(period.end))).alias(f"_end_{n}")
            for n in variant_indices
        ),
    )
    hashed_df, hashed_keys = with_hash_prefix(preaggregated, shared_keys)
    key_window = Window.partitionBy(*hashed_keys)
    pivot_window = key_window.orderBy("_pivot")
    following_window = key_window.orderBy(F.desc("_pivot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_begin_cols = {
        f"_later_{n}": F.min(f"_begin_{n}").over(following_window)
        for n in variant_indices
    }
    preceding_end_cols = {
        f"_earlier_{n}": _max_preceding_end(
            pivot_window, Period(f"_begin_{n}", f"_end_{n}")
        )
        for n in variant_indices
    }
    return (
        hashed_df.withColumns(following_begin_cols).withColumns(preceding_end_cols),
        pivot_window,
    )


def _explode_variants(
    pivots: DataFrame,
    keys: Sequence[str],
    period: Period,
    variants: Variants,
    bounds: Sequence[tuple[Column, Column]],
) -> DataFrame:
    """Unpivot ``bounds`` into one row per variant with its keys, dropping rows whose end is null."""
    stack_args = [
        col
        for value, pair in zip(variants.values, bounds)
        for col in (F.lit(value), *pair)
    ]
    stacked = F.stack(F.lit(len(bounds)), *stack_args).alias(variants.key, *period)
    return (
        pivots.select("*", stacked)
        .where(F.isnotnull(period.end))
        .select(*keys, *period)
    )


def _build_merge_aggregates(
    period: Period, totals: Aggregations | None
) -> list[Column]:
    aggregates = {period.begin: F.min, period.end: F.max, **(totals or {})}
    return [aggregate(name).alias(name) for name, aggregate in aggregates.items()]


def _max_preceding_end(window: WindowSpec, period: Period) -> Column:
    return F.max(period.end).over(window.rowsBetween(Window.unboundedPreceding, -1))
