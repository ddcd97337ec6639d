"""Test versioned (SCD Type 2) tables with overlaps, gaps, duplicates and open-ended versions."""

import random

from rosterspan.operators import versions
from rosterspan.operators.periods import Period
from tests.builders import at, to_multiset, frame

VERSIONS_SCHEMA = (
    "id int, value string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def to_timestamp_rows(rows):
    return [
        (key, value, at(begin), None if end is None else at(end), *rest)
        for key, value, begin, end, *rest in rows
    ]


def table(spark, *rows):
    return frame(spark, to_timestamp_rows(rows), VERSIONS_SCHEMA)


def test_snapshot_includes_valid_from_and_excludes_valid_to(spark):
    df = table(
        spark,
        (1, "closed", -5, 0),
        (1, "opened", 0, None),
        (2, "future", 1, None),
        (3, "empty", 0, 0),
    )
    assert to_multiset(
        df.where(versions.visible_at(at(0))).select("value")
    ) == to_multiset([("opened",)])


def test_closed_latest_version_deletes_record_despite_older_open_version(spark):
    updated_rows = [(1, "old", 0, 1), (1, "new", 1, None), (1, "new", 1, None)]
    df = table(spark, *updated_rows, (2, "open", 0, None), (2, "end", 1, 2))
    assert to_multiset(versions.get_current_records(df, ["id"])) == to_multiset(
        [(1, "new")]
    )


def test_compact_merges_only_contiguous_versions_with_equal_values(spark):
    df = table(
        spark,
        (1, None, 0, 1),
        (1, None, 0, 1),
        (1, None, 1, 3),
        (1, "other", 3, 4),
        (1, None, 4, 9),
    )
    df = df.union(table(spark, (1, None, 5, None), (2, "inverted", 5, 4)))
    expected = [(1, None, 0, 3, 2), (1, "other", 3, 4, 1), (1, None, 4, None, 2)]
    assert to_multiset(versions.compact(df)) == to_multiset(to_timestamp_rows(expected))


def test_detects_chain_errors_between_consecutive_versions_within_and_across_days(
    spark,
):
    rng, rows, expected = random.Random(1), [], []
    for record_id in range(30):
        begins = sorted(rng.sample(range(120), rng.randint(1, 25)))
        for begin, next_begin in zip(begins, [*begins[1:], None]):
            error_type, offset = rng.choice(
                [(None, 0), ("overlap", 1), ("gap", -1), ("unclosed", None)]
            )
            end = None if offset is None else (next_begin or 200) + offset
            rows += [(record_id, "", begin, end)] * rng.randint(1, 2)
            if error_type and next_begin:
                expected.append(
                    (
                        record_id,
                        at(begin),
                        None if end is None else at(end),
                        at(next_begin),
                        error_type,
                    )
                )
    assert to_multiset(
        versions.find_version_chain_errors(table(spark, *rows), ["id"])
    ) == to_multiset(expected)


def test_snapshot_diff_ignores_new_versions_with_unchanged_values(spark):
    unchanged = [(1, "a", -9, 1), (1, "a", 1, None)]
    updated_to_null = [(2, "a", -9, None), (2, None, 1, None)]
    df = table(
        spark,
        *unchanged,
        *updated_to_null,
        (3, "a", 2, None),
        (4, "a", 0, 2),
        (5, "fleeting", 0.5, 1)
    )
    diff_df = versions.snapshot_diff(df, ["id"], ["value"], at(0), at(2)).select(
        "id", "change", "changed_columns"
    )
    assert to_multiset(diff_df) == to_multiset(
        [(2, "changed", "value"), (3, "added", None), (4, "removed", None)]
    )


def test_join_histories_matches_versions_with_overlapping_validity(spark):
    rng = random.Random(2)

    def make_random_history():
        begins = [rng.randrange(0, 4000, 100) for _ in range(120)]
        ends = [rng.choice([None, begin, begin + 100, begin + 900]) for begin in begins]
        return to_timestamp_rows(
            (rng.randrange(12), "", *validity) for validity in zip(begins, ends)
        )

    left = make_random_history()
    right = make_random_history()
    expected = []
    for left_key, _, *left_period in left:
        for right_key, _, *right_period in right:
            begin, end = max(left_period[0], right_period[0]), min(
                filter(None, (left_period[1], right_period[1])), default=None
            )
            if left_key == right_key and (end is None or begin < end):
                expected.append((left_key, *left_period, *right_period, begin, end))
    validity_cols = Period("left_from", "left_to"), Period("right_from", "right_to")
    history_dfs = (
        frame(spark, rows, VERSIONS_SCHEMA).drop("value") for rows in (left, right)
    )
    join_inputs = (
        df.toDF("id", *validity) for df, validity in zip(history_dfs, validity_cols)
    )
    assert to_multiset(
        versions.join_histories(*join_inputs, ["id"], *validity_cols)
    ) == to_multiset(expected)
