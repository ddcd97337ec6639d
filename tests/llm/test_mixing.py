import random
from collections import Counter

import numpy as np
import pytest

from rosterspan.llm.mixing.classifier import classify, train_classifier
from rosterspan.llm.mixing.mix import Targets, apply_mixture, plan_mixture
from rosterspan.llm.mixing.rates import SolverConfig, fit_rates, rate
from rosterspan.operators.groups import join_groups
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_of,
)

TOPICS = {
    "law": "court statute clause",
    "sport": "goal match coach",
    "food": "salt oven dough",
}
LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a three-topic corpus skewed toward law and one source, its true topics, and labels for a third of it."""
    rng = random.Random(1)
    topics = rng.choices(list(TOPICS), [6, 3, 1], k=1500)
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(5, 60)),
                *rng.sample(TOPICS[topic].split(), 2),
            ]
        )
        for topic in topics
    ]
    sources = rng.choices(["web", "books", None], [7, 2, 1], k=len(texts))
    docs = create_documents_df(
        spark,
        [
            (i, text, "en", source)
            for i, (text, source) in enumerate(zip(texts, sources))
        ],
    )
    return (
        docs,
        topics,
        spark.createDataFrame(list(enumerate(topics))[:500], LABELS_SCHEMA),
    )


def fit_sampling_rates(spark, token_counts, weights, targets, config):
    rows = [
        (int(n), list(enumerate(row.tolist()))) for n, row in zip(token_counts, weights)
    ]
    memberships = spark.createDataFrame(
        rows, "tokens long, memberships array<struct<group: int, weight: double>>"
    )
    memberships = memberships.coalesce(1).cache()
    fit = fit_rates(memberships, targets, config)
    return np.array(
        [
            row[0]
            for row in memberships.select(
                rate(fit.coefficients, config.max_rate)
            ).collect()
        ]
    )


def test_classifier_is_accurate_on_held_out_documents(corpus):
    docs, topics, labels = corpus
    classified = classify(
        docs, train_classifier(docs, labels, list(TOPICS), max_examples=300)
    )
    held_out = classified.where("doc_id >= 500").collect()
    assert (
        np.mean(
            [
                list(TOPICS)[np.argmax(row.posteriors)] == topics[row.doc_id]
                for row in held_out
            ]
        )
        > 0.98
    )
    assert [sum(row.posteriors) for row in held_out] == pytest.approx([1] * 1000)


def test_rates_match_reference_projected_gradient_descent(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 100, 200)
    weights = rng.dirichlet([0.6, 0.3, 0.2], 200)
    targets = np.array([0.1, 0.3, 0.6])
    config = SolverConfig(max_rate=3, ridge=0.01, tolerance=1e-6)
    shares = token_counts / token_counts.sum()
    expected = np.ones(200)
    for _ in range(20_000):
        gradient = weights @ (
            (shares * expected) @ weights - targets
        ) + config.ridge * (expected - 1)
        expected = np.clip(expected - gradient, 0, config.max_rate)
    assert expected.min() == 0 and expected.max() == 3
    assert fit_sampling_rates(
        spark, token_counts, weights, targets, config
    ) == pytest.approx(expected, abs=0.01)


def test_rate_is_capped_when_target_is_unreachable(spark):
    rates = fit_sampling_rates(
        spark, [95, 5], np.eye(2), np.array([0.5, 0.5]), SolverConfig()
    )
    assert rates == pytest.approx([0.5 / 0.95, 4], abs=0.01)


def test_mixed_corpus_matches_target_shares(corpus):
    docs, topics, labels = corpus
    mixture = plan_mixture(
        docs,
        labels,
        Targets({"law": 2, "sport": 2, "food": 1}, {"web": 0.5, "books": 0.4}),
    )
    assert mixture.domain_shares == pytest.approx(
        {"law": 0.4, "sport": 0.4, "food": 0.2}, abs=0.002
    )
    assert mixture.source_shares == pytest.approx(
        {"web": 0.5, "books": 0.4, None: 0.1}, abs=0.002
    )

    token_shares = Counter()
    total_tokens = sum(len(row.text.split()) for row in docs.collect())
    for row in apply_mixture(docs, mixture).collect():
        token_shares.update(
            dict.fromkeys(
                [topics[row.doc_id], row.source], len(row.text.split()) / total_tokens
            )
        )
    assert token_shares == pytest.approx(
        mixture.domain_shares | mixture.source_shares, abs=0.03
    )


def test_downweights_dominant_source_by_default(corpus):
    docs, _, labels = corpus
    shares = plan_mixture(
        docs, labels, Targets({"law": 6, "sport": 3, "food": 1}, size=0.5)
    ).source_shares
    assert sum(shares.values()) == pytest.approx(0.5, abs=0.002)
    assert shares["web"] / shares["books"] == pytest.approx(3.5**0.7, rel=0.15)


def test_long_tail_sources_get_temperature_scaled_shares(spark):
    sizes = {"hot": 60_000} | {f"host{i}": 10 + i % 3 for i in range(1000)}
    docs = create_documents_df(
        spark,
        [(i, "word " * n, "en", source) for i, (source, n) in enumerate(sizes.items())],
    )
    plan = plan_mixture(
        docs, spark.createDataFrame([], LABELS_SCHEMA), Targets({"a": 1}, size=0.5)
    ).plan
    scale = 0.5 * sum(sizes.values()) / sum(n**0.7 for n in sizes.values())
    expected = {source: scale * n**0.7 / n for source, n in sizes.items()}
    assert dict(plan.select("source", "rate").collect()) == pytest.approx(
        expected, rel=0.002
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(None, "a"), (9006, None), (9006, "a"), (9006, "a"), (1, "b"), (9004, "c")]],
)
def test_preserves_edge_case_rows_when_targets_are_already_met(spark, labels):
    docs = create_documents_df(spark, make_edge_case_rows())
    mixture = plan_mixture(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        Targets({"a": 1, "b": 0 if labels else 1}),
    )
    mixed = apply_mixture(docs, mixture)
    assert mixed.columns == docs.columns
    assert rows_of(mixed, "doc_id", "text") == Counter(make_edge_case_rows())


def test_handles_empty_input_and_rejects_invalid_targets(spark):
    docs = create_documents_df(spark, [])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert (
        apply_mixture(docs, plan_mixture(docs, labels, Targets({"a": 1}))).count() == 0
    )
    for targets in (
        Targets({}),
        Targets({"a": -1, "b": 2}),
        Targets({"a": 1}, {"web": 0.7, "books": 0.7}),
    ):
        with pytest.raises(ValueError):
            plan_mixture(docs, labels, targets)


def test_solver_does_not_rejoin_all_documents_each_iteration(spark, monkeypatch):
    join_row_counts = []
    rng = np.random.default_rng(3)

    def join_groups_spy(*args):
        joined = join_groups(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr("rosterspan.llm.mixing.rates.join_groups", join_groups_spy)
    weights = rng.dirichlet([1, 1], 1000)
    targets = np.array([0.45, 0.55])
    rates = fit_sampling_rates(spark, np.ones(1000), weights, targets, SolverConfig())
    assert rates @ weights / 1000 == pytest.approx(targets, abs=0.001)
    assert sum(join_row_counts) < 1100
