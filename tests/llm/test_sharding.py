import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rosterspan.llm import sharding
from rosterspan.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_of,
)


def generate_skewed_rows(n_rows):
    rng = random.Random(n_rows)
    return [
        (i, generate_text(rng, min(int(3 * rng.paretovariate(1.2)), 300)))
        for i in range(n_rows)
    ]


def build_and_validate_shards(spark, rows, n_shards, **shard_kwargs):
    """Return rows grouped by shard, asserting that no rows are lost, slots are contiguous and sizes are balanced."""
    assigned = assign_shards(
        create_documents_df(spark, rows), n_shards, **shard_kwargs
    ).collect()
    assert Counter((row.doc_id, row.text) for row in assigned) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in assigned)
    target_size = sum(row.size for row in assigned) / n_shards
    max_row_size = max(row.size for row in assigned)
    shards = [
        [row for row in assigned if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    for shard_rows in shards:
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            0.01 * target_size, max_row_size
        )
    return shards


@pytest.mark.parametrize(
    "n_shards, max_range_bytes", [(16, 1 << 30), (1, 1 << 30), (5, 2000)]
)
def test_shards_are_balanced_by_bytes(spark, n_shards, max_range_bytes):
    build_and_validate_shards(
        spark, generate_skewed_rows(6000), n_shards, max_range_bytes=max_range_bytes
    )


@pytest.mark.parametrize("id_of", [lambda i: -i, lambda i: 7, lambda i: None])
def test_hot_key_is_split_across_shards(spark, id_of):
    build_and_validate_shards(
        spark,
        generate_skewed_rows(2000)
        + [(id_of(i), "copied " * 20) for i in range(1, 1001)],
        16,
    )


def test_hot_key_is_isolated_in_few_sampling_rounds(spark, monkeypatch):
    seeds = []
    original_draw_splitters = sharding._draw_splitters
    monkeypatch.setattr(
        sharding,
        "_draw_splitters",
        lambda *args, seed: seeds.append(seed) or original_draw_splitters(*args, seed),
    )
    build_and_validate_shards(
        spark,
        [(i, "copied " * 50 if i % 3 == 0 else str(i)) for i in range(30_000)],
        16,
    )
    assert len(seeds) <= 5


def test_shards_are_balanced_with_small_splitter_samples(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_PARTS_PER_DRAW", 24)
    build_and_validate_shards(spark, generate_skewed_rows(3000), 2)


def test_small_duplicate_groups_are_colocated(spark):
    rows = [(i, f"text number {i % 5000}") for i in range(15_000)]
    shards_by_text = defaultdict(set)
    for shard_rows in build_and_validate_shards(spark, rows, 16):
        for row in shard_rows:
            shards_by_text[row.text].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_assignment_is_independent_of_input_partitioning(spark):
    docs = create_documents_df(spark, generate_skewed_rows(1500))
    first, second = (
        rows_of(assign_shards(docs.repartition(n), 8), "doc_id", "shard", "slot")
        for n in (2, 7)
    )
    assert first == second


def test_handles_edge_case_rows_and_tiny_inputs(spark):
    build_and_validate_shards(spark, make_edge_case_rows(), 16)
    build_and_validate_shards(spark, [(1, None)], 16)
    assert assign_shards(create_documents_df(spark, []), 16).count() == 0


def test_write_shards_replaces_conflicting_columns_and_rejects_existing_path(
    spark, tmp_path
):
    docs = create_documents_df(spark, generate_skewed_rows(300)).withColumn(
        "slot", F.lit("old")
    )
    output_path = str(tmp_path / "shards")
    write_shards(docs, output_path, 4)
    columns = ("doc_id", "text", "key", "shard", "slot")
    assert rows_of(spark.read.parquet(output_path), *columns) == rows_of(
        assign_shards(docs, 4), *columns
    )
    with pytest.raises(AnalysisException):
        write_shards(docs, output_path, 4)
