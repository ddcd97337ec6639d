import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterspan.llm.jaccard import homes, join
from rosterspan.llm.jaccard.join import drop_near_duplicates, find_similarity_groups
from rosterspan.llm.jaccard.shingles import build_shingle_sets
from rosterspan.llm.jaccard.tiles import compare_tiles, build_bitmap_signatures
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_of,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def get_shingles(text, width=5):
    words = split_words(text, lower=True)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_components(rows, width=5, threshold_percent=75):
    sets = [get_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(sets[i]), component_ids[i], n_links[i])
        for i, row in enumerate(rows)
    )


def generate_near_duplicates(rng, n_clusters=14):
    """Generate clusters where each text is a small edit of an earlier one, so many pairs fall near the threshold."""
    texts, boilerplate = [], generate_text(rng, 12)
    for _ in range(n_clusters):
        cluster = [generate_text(rng, rng.choice([3, 8, 25, 60, 200])).split()]
        for _ in range(rng.choice([1, 3, 45])):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 3)] = generate_text(
                rng, rng.randint(0, 1 + len(words) // 8)
            ).split()
            cluster.append(words)
        suffix = rng.choice(["", boilerplate])
        texts += [" ".join([*words, suffix]) for words in cluster]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, percent, sets_per_block",
    [(5, 75, 400), (5, 75, 4), (2, 40, 9), (3, 100, 400)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, sets_per_block
):
    rows = (
        generate_near_duplicates(random.Random(percent + sets_per_block))
        + make_edge_case_rows()
    )
    actual = find_similarity_groups(
        create_documents_df(spark, rows), width, percent, sets_per_block
    )
    assert rows_of(actual, *RESULT_COLUMNS) == brute_force_components(
        rows, width, percent
    )


@pytest.mark.parametrize("limit", [3, 60])
def test_result_is_independent_of_common_shingle_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(homes, "MAX_COMMON_SHINGLES", limit)
    rows = generate_near_duplicates(random.Random(3))
    assert rows_of(
        find_similarity_groups(create_documents_df(spark, rows).coalesce(2)),
        *RESULT_COLUMNS,
    ) == brute_force_components(rows)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [
        (n_shingles, " ".join(words[: n_shingles + 4]))
        for n_shingles in (9, 12, 16, 22)
    ]
    expected = [(9, 9, 9, 1), (12, 12, 9, 2), (16, 16, 9, 1), (22, 22, 22, 0)]
    assert rows_of(
        find_similarity_groups(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == Counter(expected)


@pytest.fixture
def n_seated(monkeypatch) -> list[int]:
    """Record the number of shingle sets each join passes to ``compare_tiles``."""
    counts = []

    def compare_tiles_spy(candidate_sets, *args):
        counts.append(candidate_sets.count())
        return compare_tiles(candidate_sets, *args)

    monkeypatch.setattr(join, "compare_tiles", compare_tiles_spy)
    return counts


def test_boilerplate_and_exact_duplicates_skip_tile_comparison(spark, n_seated):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 60)
    rows = [
        (i, duplicate_text if i % 3 == 0 else f"{generate_text(rng, 40)} {boilerplate}")
        for i in range(1500)
    ]
    groups = find_similarity_groups(create_documents_df(spark, rows))
    assert n_seated == [0]
    assert rows_of(groups, "n_links") == {(499,): 500, (0,): 1000}


def test_links_large_near_duplicate_clique_without_tile_comparison(spark, n_seated):
    rng = random.Random(2)
    template = generate_text(rng, 120).split()
    rows = []
    for doc_id in range(20_000):
        pos = rng.randrange(len(template))
        rows.append(
            (doc_id, " ".join([*template[:pos], f"no{doc_id}", *template[pos + 1 :]]))
        )
    groups = find_similarity_groups(create_documents_df(spark, rows))
    assert n_seated == [0]
    assert rows_of(groups, "component_id", "n_links") == {(0, 19_999): 20_000}


def test_clique_with_less_similar_variants_matches_brute_force(spark):
    rng, rows = random.Random(4), []
    for template in [generate_text(rng, 130)] * 300 + [generate_text(rng, 75)] * 200:
        words = template.split()
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 5])):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        rows.append((len(rows), " ".join(words)))
    assert rows_of(
        find_similarity_groups(create_documents_df(spark, rows), sets_per_block=20),
        *RESULT_COLUMNS,
    ) == brute_force_components(rows)


def test_bitmap_signatures_never_underestimate_overlap():
    texts = [text for _, text in generate_near_duplicates(random.Random(5), 6)]
    bitmaps = build_bitmap_signatures(build_shingle_sets(pa.array(texts), 5))
    sets = [get_shingles(text) for text in texts]
    for left, right in combinations(range(len(texts)), 2):
        assert np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum() <= len(
            sets[left] ^ sets[right]
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "text") == Counter(
        set(rows) - {(9005, "aLONE\n"), (None, rows[5][1])}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_compares_text_with_invalid_utf8(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(2).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff b").cast("string").alias("text")
    )
    assert rows_of(find_similarity_groups(docs), *RESULT_COLUMNS) == Counter(
        [(0, 1, 0, 1), (1, 1, 0, 1)]
    )
