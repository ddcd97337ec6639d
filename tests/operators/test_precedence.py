"""Test flattening against a reference that selects the highest-priority period for each hour."""

import random
import re
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rosterspan.operators.precedence import flatten
from tests.builders import (
    PERIODS,
    to_multiset,
    frame,
    get_physical_plan,
    make_random_periods,
    hours_to_timestamps,
    merge_consecutive_hours,
)

RANKINGS = {
    "random with ties": lambda rng, begin, end: rng.randrange(12),
    "later begin wins": lambda rng, begin, end: -begin,
    "shorter wins": lambda rng, begin, end: end - begin,
}


@pytest.mark.parametrize("slice_days", [7, 16_384])
@pytest.mark.parametrize("ranking", RANKINGS)
def test_flatten_selects_minimum_rank_for_each_hour(spark, ranking, slice_days):
    rng = random.Random(0)
    rows = [
        (key, begin, end, RANKINGS[ranking](rng, begin, end))
        for key, begin, end in make_random_periods(seed=1)
    ]
    min_ranks = {}
    for key, begin, end, rank in rows:
        for hour in range(begin, end):
            min_ranks[key, hour] = min(rank, min_ranks.get((key, hour), rank))
    hours_by_key_rank = defaultdict(set)
    for (key, hour), rank in min_ranks.items():
        hours_by_key_rank[key, rank].add(hour)
    expected = [
        (key, *period, rank)
        for (key, rank), hours in hours_by_key_rank.items()
        for period in merge_consecutive_hours(hours)
    ]

    periods_df = frame(spark, hours_to_timestamps(rows), f"{PERIODS}, rank int")
    flattened_df = flatten(
        periods_df, ["key"], F.col("rank"), slice_width=timedelta(days=slice_days)
    )
    assert to_multiset(flattened_df) == to_multiset(hours_to_timestamps(expected))


def test_flatten_merges_across_weeks_without_partitioning_by_key_alone(spark, capsys):
    monday = 152
    rows = [
        (1, 0, 1000, 5),
        (1, monday - 2, monday + 2, 1),
        (1, monday + 160, monday + 168, 1),
    ]
    expected = [
        *rows[1:],
        (1, 0, monday - 2, 5),
        (1, monday + 2, monday + 160, 5),
        (1, monday + 168, 1000, 5),
    ]
    flattened_df = flatten(
        frame(spark, hours_to_timestamps(rows), f"{PERIODS}, rank int"),
        ["key"],
        F.col("rank"),
    )
    flattened_df.explain()
    assert not re.search(r"hashpartitioning\(key#\d+, \d+\)", capsys.readouterr().out)
    assert to_multiset(flattened_df) == to_multiset(hours_to_timestamps(expected))


def test_sort_stages_do_not_coalesce_partitions(spark):
    periods_df = frame(
        spark, hours_to_timestamps([(1, 0, 9, 5), (1, 2, 4, 1)]), f"{PERIODS}, rank int"
    )
    flattened_df = flatten(periods_df, ["key"], F.col("rank"))
    assert re.search(
        r"_slice#\d+, \d+\), REPARTITION_BY_NUM", get_physical_plan(flattened_df)
    )
    assert flattened_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
