"""Test full-table queries against Python reference implementations on the smallest sample dataset plus edge-case rows."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rosterspan.llm import queries
from rosterspan.llm.tokens.vocabularies import load_tokenizer
from tests.llm.corpora import create_documents_df, make_edge_case_rows, rows_of
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_ngram_lm import tokenize_text
from tests.llm.test_pii import find_reference_matches
from tests.llm.test_quality import COUNT_COLUMNS, compute_expected_counts


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(tiny_dir) -> list[tuple]:
    sample = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    # This synthetic number matches as a phone number and, without the plus sign, as a card number.
    overlapping_pii_row = (9100, "éé+378282246310005 // 10.0.0.1@mail.example")
    return [
        *zip(*sample.to_pydict().values()),
        *make_edge_case_rows(),
        overlapping_pii_row,
    ]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tiny_dir, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    create_documents_df(spark, rows).write.parquet(f"{tables_dir}/documents.parquet")
    pq.write_table(
        pq.read_table(f"{tiny_dir}/labels.parquet"), tables_dir / "labels.parquet"
    )
    return str(tables_dir)


def test_personal_data(spark, data_dir, rows):
    expected = Counter()
    for doc_id, text in rows:
        spans = find_reference_matches(text or "")
        counts = (
            sum(span[0] == kind for span in spans) for kind in queries.IDENTIFIER_KINDS
        )
        expected[
            doc_id,
            *counts,
            sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
        ] += 1
    result = queries.personal_data(spark, data_dir)
    assert rows_of(result, *result.columns[:6]) == expected
    assert (
        result.where("doc_id = 9100").first().spans
        == "phone:2:18,card:3:18,email:22:43,ip:22:30"
    )


def test_near_duplicate_groups(spark, data_dir, rows):
    assert rows_of(
        queries.near_duplicate_groups(spark, data_dir), "*"
    ) == brute_force_components(rows)


def test_token_counts(spark, data_dir, rows):
    tokenizer = load_tokenizer(queries.COUNTING_VOCABULARY)
    sizes = (
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )
    assert rows_of(queries.token_counts(spark, data_dir), "*") == Counter(
        (*row, row[2] > 1024) for row in sizes
    )


def test_quality_verdicts(spark, data_dir, rows):
    expected = Counter(compute_expected_counts(*row) for row in rows)
    assert (
        rows_of(queries.quality_verdicts(spark, data_dir), *COUNT_COLUMNS) == expected
    )


def test_language_model_scores(spark, data_dir, rows):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    } | {None: None}
    counts = Counter(
        token
        for doc_id, text in rows
        if held_out[doc_id] is False
        for token in tokenize_text(text)
    )
    total, expected = counts.total(), {}
    for doc_id, text in rows:
        tokens = tokenize_text(text)
        key = (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        expected[key] = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
    scored = queries.language_model_scores(spark, data_dir).collect()
    assert len(scored) == len(rows) and all(row.score < 0 for row in scored)
    assert {row[:5]: row.base_score for row in scored} == pytest.approx(
        expected, rel=1e-9
    )


def test_bpe_round_trip(spark, data_dir, rows):
    tokenizer = load_tokenizer(queries.ENCODING_VOCABULARY)
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "").ids
        expected[
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text or ""),
            len(text or ""),
        ] += 1
    assert rows_of(queries.bpe_round_trip(spark, data_dir), "*") == expected


def test_shard_assignment(spark, data_dir, rows):
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    )
    assert (
        rows_of(queries.shard_assignment(spark, data_dir).drop("shard", "slot"), "*")
        == expected
    )


def test_mixing_rates_match_target_domain_shares(spark, data_root):
    rates = queries.mixing_rates(spark, f"{data_root}/sf0.01").toPandas()
    sampled_fractions = rates.n_tokens * rates.rate / rates.n_tokens.sum()
    shares = {
        domain: (sampled_fractions * rates[f"p_{domain}"]).sum()
        for domain in queries.RAW_CORPUS_MIX.domains
    }
    assert shares == pytest.approx(queries.RAW_CORPUS_MIX.domains, abs=0.001)
    assert rates.rate.min() >= 0
