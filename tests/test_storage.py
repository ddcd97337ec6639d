"""Tests for intermediate result storage and lookup broadcasting."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterspan import storage
from rosterspan.session import settings_changed, run_concurrently


def test_scratch_folders_are_unique_and_share_checkpoint_root(spark):
    first_dir, second_dir = (
        storage.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert spark.sparkContext.getCheckpointDir().startswith(
        first_dir.rpartition("/")[0]
    )


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    def list_part_files():
        return set(
            Path(
                storage.resolve_arrow_path(
                    storage.create_scratch_folder(spark, "probe")
                )[1]
            ).parent.rglob("part-*")
        )

    unscoped_df = storage.stage(spark.range(3).coalesce(1), "outside")
    files_before = list_part_files()
    with storage.scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark,
            [
                lambda: storage.stage(unscoped_df, "inside"),
                lambda: storage.checkpoint(unscoped_df),
            ],
        )
        assert len(list_part_files() - files_before) == len(scoped_dfs)
    assert list_part_files() <= files_before and unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 10)
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, expect_broadcast in ((10, True), (11, False)):
            spark.range(100).join(
                storage.checkpoint_lookup(spark.range(row_count)), "id"
            ).explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
