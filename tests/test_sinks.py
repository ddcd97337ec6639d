"""Tests for sink output, read back with standard library parsers and the project's readers."""

import csv
import json
import re
from datetime import date
from functools import partial

import pytest

from rosterspan.sinks import keyed
from tests.builders import to_multiset, frame

# Synthetic values designed to expose serialization and parsing bugs.
EDGE_CASE_STRINGS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#é雲",
    "x" * 5000,
]
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (15, 16, 17))


def test_keyed_table_replaces_and_deletes_keys_across_compactions(spark, tmp_path):
    table, expected_by_key = (
        keyed.KeyedTable(
            spark, str(tmp_path), ["key"], max_partial_updates=2, n_buckets=1
        ),
        {},
    )
    updates = [
        {1: "aa", 2: "b", None: "c"},
        {1: "d", 3: "e"},
        {2: "", None: "ff"},
        {3: ""},
        {2: "g"},
    ]
    expected_snapshots = []
    for version, update in enumerate(updates):
        rows = [(key, value) for key, values in update.items() for value in values]
        table.replace(
            version,
            frame(spark, zip(update), "key int"),
            frame(spark, rows, "key int, value string"),
        )
        expected_by_key |= update
        expected_snapshots.append(
            to_multiset(
                (key, value)
                for key, values in expected_by_key.items()
                for value in values
            )
        )
        assert to_multiset(table.read()) == expected_snapshots[-1]
    assert to_multiset(table.read(before=3)) == expected_snapshots[2]
    assert get_scanned_bucket_versions(table.read()) == {(3, 0), (4, 0)}


def get_scanned_bucket_versions(df) -> set[tuple[int, int]]:
    """Return the (version, bucket) pairs of the keyed table files that ``df`` reads."""
    return {
        tuple(map(int, re.search(r"/(\d{20})-\w+/_bucket=(\d+)/", file).groups()))
        for file in df.inputFiles()
    }


def test_single_key_upsert_reads_writes_and_compacts_only_its_bucket(spark, tmp_path):
    table = keyed.KeyedTable(
        spark, str(tmp_path), ["key"], max_partial_updates=2, n_buckets=4
    )
    scans = []

    def sum_by_key(df):
        scans.append(get_scanned_bucket_versions(df))
        return df.groupBy("key").sum("total").toDF("key", "total")

    table.overwrite(
        0, frame(spark, [(key, 0) for key in range(40)], "key int, total long")
    )
    for version in range(1, 5):
        table.upsert(version, frame(spark, [(7, 1)], "key int, total long"), sum_by_key)

    [(_, target_bucket)] = scans[0]
    assert scans == [
        {(version, target_bucket) for version in versions}
        for versions in ([0], [0, 1], [0, 1, 2], [3])
    ]
    assert get_scanned_bucket_versions(table.read()) == {
        (3, target_bucket),
        (4, target_bucket),
    } | {(0, bucket) for bucket in range(4) if bucket != target_bucket}
    assert to_multiset(table.read()) == to_multiset(
        (key, 4 * (key == 7)) for key in range(40)
    )


def test_append_preserves_existing_rows_for_key_in_initially_empty_table(
    spark, tmp_path
):
    table = keyed.KeyedTable(spark, str(tmp_path), ["key"])
    make_df = partial(frame, spark, schema="key int, value string")
    table.overwrite(999, make_df([]))
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()
    table.append(1000, make_df([(1, "old"), (None, "kept")]))
    table.replace(1001, make_df([(1, "")]), make_df([(1, "new")]))
    table.append(1002, make_df([(1, "added"), (2, "other")]))
    assert to_multiset(table.rows_of(make_df([(1, ""), (None, "")]))) == to_multiset(
        [(1, "new"), (1, "added"), (None, "kept")]
    )


def test_keyed_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = keyed.KeyedTable(spark, str(tmp_path), ["key"])

    def increment_total(version):
        increment_df = frame(spark, [(1, 1)], "key int, total long")
        table.upsert(
            version,
            increment_df,
            lambda df: df.groupBy("key").sum("total").toDF("key", "total"),
        )

    increment_total(0)
    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(keyed, "write_bytes", lambda *_: None)
        increment_total(1)
    assert to_multiset(table.read()) == to_multiset([(1, 1)])
    increment_total(1)
    increment_total(1)
    assert to_multiset(table.read()) == to_multiset([(1, 2)])
