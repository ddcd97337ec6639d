"""Tests that lookup queries never load all home categories into a single task."""

import re

import pytest

from rosterspan.plans.timelines import queries
from tests.builders import RosterBuilder, get_physical_plan

LOOKUP_QUERIES = [
    "period_split_days",
    "status_home_category",
    "local_time_audit",
    "period_localize",
]


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_home_category_lookup_uses_sort_merge_join_instead_of_broadcast(
    spark, tmp_path, name
):
    roster = RosterBuilder()
    roster.reserve_pilot("settled")
    plan = get_physical_plan(
        getattr(queries, name)(spark, roster.write(spark, tmp_path).location)
    )
    assert re.findall(r"(\w+Join) \[person_id#\d+, _cell", plan) == ["SortMergeJoin"]
