import random
from collections import Counter

import numpy as np
import pytest

from rosterspan.llm.quality import (
    ThresholdConfig,
    assess_quality,
    filter_by_quality,
    compute_quality_metrics,
    build_quantile_sketches,
    compute_thresholds,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_of,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_text_with_symbols(rng):
    return " ".join(f"<{word}>" for word in generate_text(rng, 80).split())


def get_violations_by_doc(spark, rows):
    return {
        row.doc_id: row.violations
        for row in assess_quality(create_documents_df(spark, rows))
        .where("NOT kept")
        .collect()
    }


def test_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "é🙂",
        "#",
        "<c>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 400)))) for i in range(200)
    ] + make_edge_case_rows()
    assert rows_of(
        compute_quality_metrics(create_documents_df(spark, rows)), *COUNT_COLUMNS
    ) == Counter(compute_expected_counts(*row) for row in rows)


def test_base_rule_boundary_values(spark):
    def make_text(n_repeated, n_distinct):
        return " ".join(["same"] * n_repeated + [f"w{i}" for i in range(n_distinct)])

    rows = [
        (1, make_text(0, 49)),
        (2, make_text(0, 50)),
        (3, make_text(25, 25)),
        (4, make_text(26, 25)),
    ]
    failed_ids = rows_of(
        compute_quality_metrics(create_documents_df(spark, rows)).where("base_failed"),
        "doc_id",
    )
    assert failed_ids == Counter([(1,), (4,)])


def test_merged_sketches_approximate_full_dataset_quartiles(spark):
    rng = random.Random(4)
    rows = [
        (i, " ".join(f"{n}" + "x" * rng.randint(0, i // 10) for n in range(50)))
        for i in range(400)
    ]
    sketches = (
        build_quantile_sketches(
            compute_quality_metrics(create_documents_df(spark, subset))
        )
        for subset in (rows[:150], rows[150:])
    )
    [thresholds] = compute_thresholds(
        next(sketches).union(next(sketches)), ThresholdConfig(reach=0)
    ).collect()
    exact_quartiles = np.quantile(
        [len(text.replace(" ", "")) / 50 for _, text in rows],
        [0.25, 0.75],
        method="inverted_cdf",
    )
    assert list(thresholds.word_length) == pytest.approx(exact_quartiles, rel=0.005)


def test_thresholds_are_computed_per_source(spark):
    rng = random.Random(2)
    rows = [(i, generate_text(rng, 80), "en", "books") for i in range(400)]
    rows += [
        (1000 + i, generate_text_with_symbols(rng), "en", None) for i in range(110)
    ]
    rows += [
        (-1, generate_text_with_symbols(rng), "en", "books"),
        (-2, generate_text(rng, 80).upper(), "en", "books"),
    ]
    assert get_violations_by_doc(spark, rows) == {
        -1: ["word_length", "symbols"],
        -2: ["capitals"],
    }


def test_small_groups_fall_back_to_language_then_corpus_thresholds(spark):
    rng = random.Random(3)
    rows = [(i, generate_text(rng, 80), "en", "books") for i in range(500)]
    rows += [
        (1000 + i, generate_text_with_symbols(rng), "xml", f"site{i}")
        for i in range(110)
    ]
    rows += [
        (-1, generate_text_with_symbols(rng), "en", "tiny"),
        (-2, generate_text_with_symbols(rng), None, None),
    ]
    rows += [(-3, generate_text(rng, 80), "fr", "tiny")]
    assert get_violations_by_doc(spark, rows).keys() == {-1, -2}


def test_filter_preserves_valid_rows_including_duplicates_and_null_ids(spark):
    rows = make_edge_case_rows() + [(9006, "a short text under the id of a good one")]
    docs = create_documents_df(spark, rows)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if len(split_words(row[1])) >= 50
    )


def test_handles_input_with_no_valid_documents(spark):
    assert filter_by_quality(create_documents_df(spark, [])).count() == 0
    assert rows_of(
        assess_quality(create_documents_df(spark, [(1, None)])), "doc_id", "kept"
    ) == {(1, False): 1}


def test_quality_assessment_matches_sample_labels(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    confusion_matrix = rows_of(
        assess_quality(docs).where("n_words >= 50").join(labels, "doc_id"),
        "quality",
        "kept",
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        >= 0.99 * confusion_matrix.total()
    )
