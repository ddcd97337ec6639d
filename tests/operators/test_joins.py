"""Test temporal joins against a nested-loop reference, using grids that are too fine, too coarse and too short."""

from datetime import datetime, timedelta

import pytest

from rosterspan.operators.joins import (
    WEEKLY_GRID,
    TimeGrid,
    overlap_join,
    overlap_left_join,
    point_join,
)
from rosterspan.operators.periods import UTC, Period
from tests.builders import (
    PERIODS,
    at,
    to_multiset,
    frame,
    get_physical_plan,
    make_random_periods,
    hours_to_timestamps,
)

OTHER_PERIOD = Period("other_begin", "other_end")
OTHER_SCHEMA = "key int, other_begin timestamp_ntz, other_end timestamp_ntz"
EDGE_CASE_ROWS = [
    (1, at(3), at(3)),
    (1, at(9), at(2)),
    (2, at(-40), datetime(9999, 12, 31)),
]
LEFT_ROWS = hours_to_timestamps(make_random_periods(seed=1)) + EDGE_CASE_ROWS
RIGHT_ROWS = hours_to_timestamps(make_random_periods(seed=2, keys=30)) + EDGE_CASE_ROWS

parametrize_grids = pytest.mark.parametrize(
    "grid",
    [WEEKLY_GRID, TimeGrid(timedelta(hours=5), cells=3)],
    ids=["weekly", "wrapping"],
)


def find_overlapping_periods(key, begin, end):
    return [
        row[1:]
        for row in RIGHT_ROWS
        if key is not None and row[0] == key and max(begin, row[1]) < min(end, row[2])
    ]


@parametrize_grids
def test_overlap_join_returns_each_overlapping_pair_once(spark, grid):
    joined_df = overlap_join(
        frame(spark, LEFT_ROWS, PERIODS),
        frame(spark, RIGHT_ROWS, OTHER_SCHEMA),
        ["key"],
        UTC,
        OTHER_PERIOD,
        grid,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, *match) for row in LEFT_ROWS for match in find_overlapping_periods(*row)
    )


@parametrize_grids
def test_overlap_left_join_returns_each_unmatched_row_once(spark, grid):
    left_df = frame(spark, [*LEFT_ROWS, (1, None, at(4))], PERIODS)
    joined_df = overlap_left_join(
        left_df,
        frame(spark, RIGHT_ROWS, OTHER_SCHEMA),
        ["key"],
        UTC,
        OTHER_PERIOD,
        grid,
    )
    expected = [
        (*row, *match)
        for row in LEFT_ROWS
        for match in find_overlapping_periods(*row) or [(None, None)]
    ]
    assert to_multiset(joined_df) == to_multiset(
        [*expected, (1, None, at(4), None, None)]
    )


@parametrize_grids
def test_point_join_includes_period_begin_and_excludes_end(spark, grid):
    points_df = frame(spark, LEFT_ROWS, PERIODS).drop("end_utc")
    joined_df = point_join(
        points_df,
        frame(spark, RIGHT_ROWS, OTHER_SCHEMA),
        ["key"],
        "begin_utc",
        OTHER_PERIOD,
        "left",
        grid,
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, point, *match)
        for key, point, _ in LEFT_ROWS
        for match in find_overlapping_periods(key, point, point + timedelta.resolution)
        or [(None, None)]
    )


def test_open_ended_period_is_replicated_once_per_cell(spark):
    open_ended_df = frame(spark, [(1, at(0), datetime(9999, 12, 31))], PERIODS)
    assert WEEKLY_GRID.spread(open_ended_df, UTC).count() == WEEKLY_GRID.cells


def test_replicated_periods_are_broadcast_only_with_hint(spark):
    left_df = frame(spark, LEFT_ROWS, PERIODS)
    right_df = frame(spark, RIGHT_ROWS, OTHER_SCHEMA)
    assert "Broadcast" not in get_physical_plan(
        overlap_join(left_df, right_df, ["key"], UTC, OTHER_PERIOD)
    )
    assert "Broadcast" not in get_physical_plan(
        point_join(left_df, right_df, ["key"], "begin_utc", OTHER_PERIOD, "left")
    )
    assert "Broadcast" in get_physical_plan(
        overlap_join(left_df, right_df.hint("broadcast"), ["key"], UTC, OTHER_PERIOD)
    )
