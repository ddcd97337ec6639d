"""Temporal range joins.

An equi-join with a residual time predicate compares every pair of rows for a key. These joins
add a time grid cell to the join key, so only rows that are close in time are compared and
a hot key is distributed across many tasks. Null keys and null timestamps never match.

Spark's size estimates ignore the rows added by exploding periods into cells, so it could broadcast
a side that is hundreds of times larger than estimated. These joins therefore use a sort-merge join,
which can spill to disk, unless the caller adds a broadcast hint to the right side.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import ColumnOrName
from rosterspan.operators.groups import join_groups
from rosterspan.operators.periods import Period


class TimeGrid(NamedTuple):
    """A grid of time cells of a fixed ``width``, indexed modulo ``cells``.

    The modulo limits a period to ``cells`` copies even if it lasts until the year 9999. The choice of
    grid only affects performance; a width near the typical period length works best.
    """

    width: timedelta
    cells: int = 512

    def cell_of(self, timestamp: ColumnOrName) -> Column:
        """Return the index of the cell that contains ``timestamp``."""
        return times.grid_index(timestamp, self.width) % self.cells

    def spread(self, periods: DataFrame, period: Period) -> DataFrame:
        """Explode each valid period into one row per ``_cell`` that it overlaps."""
        first_cell = times.grid_index(period.begin, self.width)
        last_cell = F.least(
            times.grid_index(times.previous_timestamp(period.end), self.width),
            first_cell + (self.cells - 1),
        )
        return (
            periods.where(period.is_proper())
            .withColumn("_cell", F.explode(F.sequence(first_cell, last_cell)))
            .withColumn("_cell", F.col("_cell") % self.cells)
        )


DAILY_GRID = TimeGrid(times.DAY)
WEEKLY_GRID = TimeGrid(times.WEEK)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_period: Period,
    right_period: Period,
    grid: TimeGrid = WEEKLY_GRID,
) -> DataFrame:
    """Inner join rows that have equal ``keys`` and overlapping periods.

    The two sides must not share any column names other than the keys. To avoid duplicates, a pair that
    matches in several cells is kept only in the cell where its overlap begins.
    """
    overlap_begin, _ = left_period.common(right_period)
    condition = left_period.overlaps(right_period) & (
        grid.cell_of(overlap_begin) == F.col("_cell")
    )
    return _join_on_grid_cells(
        grid.spread(left, left_period),
        grid.spread(right, right_period),
        keys,
        condition,
        "inner",
    )


def overlap_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_period: Period,
    right_period: Period,
    grid: TimeGrid = WEEKLY_GRID,
) -> DataFrame:
    """Return the result of ``overlap_join`` plus each unmatched left row once, padded with nulls.

    Matched pairs may far outnumber the input rows, so unmatched rows are computed separately
    to avoid shuffling the pairs. This requires reading both inputs again.
    """
    join_keys = [*keys, *left_period]
    distinct_periods = grid.spread(left.select(*join_keys).distinct(), left_period)
    overlaps = left_period.overlaps(right_period)
    matched_periods = _join_on_grid_cells(
        distinct_periods, grid.spread(right, right_period), keys, overlaps, "left_semi"
    )
    matched_pairs = overlap_join(left, right, keys, left_period, right_period, grid)
    return matched_pairs.unionByName(
        join_groups(left, matched_periods, join_keys, "left_anti"),
        allowMissingColumns=True,
    )


def point_join(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: Period,
    how: str = "inner",
    grid: TimeGrid = WEEKLY_GRID,
) -> DataFrame:
    """Join each point to every period with the same key that contains the timestamp in ``time_col``.

    Points are never replicated across cells, so ``how`` may be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    The two sides must not share any column names other than the keys.
    """
    condition = F.expr(
        f"`{period.begin}` <= `{time_col}` AND `{time_col}` < `{period.end}`"
    )
    return _join_on_grid_cells(
        points.withColumn("_cell", grid.cell_of(time_col)),
        grid.spread(periods, period),
        keys,
        condition,
        how,
    )


def _join_on_grid_cells(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in (*keys, "_cell")}
    key_condition = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    joined = left.hint("merge").join(
        right.withColumnsRenamed(key_aliases), key_condition & condition, how
    )
    return joined.drop("_cell", *key_aliases.values())
