import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterspan.llm.fingerprints import (
    find_aligned_anchors,
    anchors,
    format_fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


def compare_fingerprints(spark, pairs):
    first, second = F.col("first"), F.col("second")
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    pairs_df = pairs_df.withColumns(
        {"first": anchors(first), "second": anchors(second)}
    )
    return pairs_df.select(
        likeness(first, second).alias("likeness"),
        find_aligned_anchors(first, second).alias("aligned"),
        (format_fingerprint(first) == format_fingerprint(second)).alias("equal"),
    ).collect()


@pytest.mark.parametrize("k, s", [(5, 2), (8, 3), (2, 1)])
def test_anchors_are_closed_syncmers(spark, k, s):
    words = random.Random(k).choices(["a", "b", "c", "d"], k=600)
    smers = spark.createDataFrame(
        [(words[i : i + s],) for i in range(len(words) - s + 1)], "run array<string>"
    )
    hashes = [row[0] for row in smers.select(F.xxhash64("run")).collect()]
    first_seen = {}
    for i in range(len(words) - k + 1):
        window_hashes = hashes[i : i + k - s + 1]
        if min(window_hashes) in (window_hashes[0], window_hashes[-1]):
            first_seen.setdefault(tuple(words[i : i + k]), i)

    actual = (
        fingerprint_documents(create_documents_df(spark, [(1, " ".join(words))]), k, s)
        .first()
        .anchors
    )
    assert sorted(anchor.position for anchor in actual) == sorted(first_seen.values())


def test_aligns_shared_passage_regardless_of_surrounding_text(spark):
    rng = random.Random(2)
    shifts, pairs = range(-10, 30), []
    for shift in shifts:
        passage = generate_text(rng, 14)
        pairs.append(
            tuple(
                f"{generate_text(rng, offset)} {passage} {generate_text(rng, 20)}"
                for offset in (10, 10 + shift)
            )
        )
    for shift, result in zip(shifts, compare_fingerprints(spark, pairs)):
        assert {anchor.shift for anchor in result.aligned} == {shift}
        assert all(8 <= anchor.position <= 21 for anchor in result.aligned)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(3)
    part_a, part_b, part_c, part_d = (generate_text(rng, 400) for _ in range(4))
    text = f"{part_a} {part_b} {part_c}"
    others = [
        text,
        f"{part_c} {part_a} {part_b}",
        f"{part_a} {part_b} {part_d}",
        part_d,
        None,
    ]
    same, reordered, edited, unrelated, missing = compare_fingerprints(
        spark, [(text, other) for other in others]
    )
    assert same.likeness == 1 and same.equal and not reordered.equal
    assert reordered.likeness > 0.95
    assert edited.likeness == pytest.approx(0.5, abs=0.06)
    assert unrelated.likeness == missing.likeness == 0


def test_short_texts_match_only_on_identical_word_sequences(spark):
    results = compare_fingerprints(
        spark,
        [("", None), ("one two", "one  two\n"), ("one two", "two one"), ("one", "")],
    )
    assert [result.likeness for result in results] == [1, 1, 0, 0]


def test_fingerprints_all_edge_case_rows(spark):
    results = fingerprint_documents(
        create_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(row.anchors for row in results)
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0
