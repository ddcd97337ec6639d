"""Test queries against their reference SQL, where available, on data with nulls, duplicates and a skewed person key."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from rosterspan.catalog import QUERIES
from rosterspan.specs import load_specs
from tests.builders import to_multiset
from tests.datasets import assert_same_table

QUERIES_WITH_SPECS = sorted(QUERIES.keys() & load_specs().keys())
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def built(request, spark, messy_dir) -> dict[str, Future]:
    """Build the selected queries concurrently, since each leaves most cores idle at this data size."""
    selected_tests = {item.name for item in request.session.items}
    query_names = [
        name
        for name in QUERIES_WITH_SPECS
        if f"test_query_equals_its_statement[{name}]" in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(QUERIES[name], spark, messy_dir) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_equals_its_statement(built, messy_specs, capsys, name):
    result_df = built[name].result()
    expected = messy_specs.table(name)
    assert expected.num_rows > 0
    assert_same_table(result_df, expected)
    result_df.explain()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(capsys.readouterr().out)


def test_availability_changes_match_diff_of_individual_runs(
    spark, messy_dir, messy_specs
):
    def get_metrics_by_person(run_date):
        rows = messy_specs.rows("next_day_availability", run_date=run_date)
        return {
            person_id: (
                max(
                    row["availability_days"]
                    for row in rows
                    if row["person_id"] == person_id
                ),
                min(
                    row["violation_30_168"]
                    for row in rows
                    if row["person_id"] == person_id
                ),
            )
            for person_id in {row["person_id"] for row in rows}
        }

    old = get_metrics_by_person(date(2024, 1, 14))
    new = get_metrics_by_person(date(2024, 1, 15))
    expected = []
    for person_id in old.keys() | new.keys():
        change = (
            "added"
            if person_id not in old
            else "removed" if person_id not in new else "kept"
        )
        days, violations = zip(
            old.get(person_id, (None, None)), new.get(person_id, (None, None))
        )
        expected.append((person_id, change, *days, *violations))
    assert {row[1] for row in expected} == {"added", "removed", "kept"}
    assert to_multiset(
        QUERIES["availability_changes"](spark, messy_dir)
    ) == to_multiset(expected)


def test_incremental_schedule_refresh_matches_full_recompute(
    spark, messy_dir, messy_specs
):
    expected = messy_specs.table("full_schedule", as_of=datetime(2024, 1, 15, 23))
    assert_same_table(
        QUERIES["schedule_incremental_refresh"](spark, messy_dir), expected
    )
