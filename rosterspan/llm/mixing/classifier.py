"""A naive Bayes domain classifier, trained and applied using only DataFrame operations.

A text is represented as the set of its lowercased words. Only words whose frequency differs significantly between
domains get their own weights; all others share one, so thousands of noisy rare words cannot outweigh an informative
one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.expressions import collection_lit, let, text_hash, clean_text
from rosterspan.storage import stage

MAX_EXAMPLES = 20_000
MAX_FEATURES = 20_000
MIN_G_STATISTIC = 30.0
PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A trained model. ``weights`` has at most ``MAX_FEATURES`` rows of ``feature`` and per-domain ``log_rates``."""

    domains: tuple[str, ...]
    log_priors: list[float]
    other_log_rates: list[float]
    weights: DataFrame


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Train a classifier on ``docs``, using the ``doc_id`` and ``domain`` pairs in ``labels``.

    At most ``max_examples`` labels are used, sampled by a hash of the id. Null or duplicate labels and those with an
    unknown domain or document are ignored, and a document with two labels counts for both. A domain without examples
    gets zero probability, unless no domain has any, in which case all domains are equally likely.
    """
    valid_labels = (
        labels.select("doc_id", "domain")
        .where(F.col("domain").isin(*domains))
        .distinct()
    )
    ordered_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).orderBy(F.xxhash64("doc_id"), "doc_id", "domain")
    examples = stage(ordered_labels.limit(max_examples), "domain-examples")
    domain_counts = F.array(
        *(F.count_if(F.col("domain") == domain) for domain in domains)
    ).alias("counts")
    counts = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(examples), "doc_id")
        .select("domain", F.explode(_hash_features(_tokenize())).alias("feature"))
        .groupBy("feature")
        .agg(domain_counts),
        "domain-word-counts",
    )
    totals = _sum_domain_counts(counts, len(domains))
    selected_features = stage(
        counts.withColumn("g", _g_statistic(totals))
        .where(F.col("g") >= MIN_G_STATISTIC)
        .orderBy(F.desc("g"), "feature")
        .limit(MAX_FEATURES),
        "domain-features",
    )

    # Scale pseudo-counts by domain size so that an unseen word favours no domain.
    pseudo_counts = [PSEUDO_COUNT * (total + 1) / (sum(totals) + 1) for total in totals]
    log_rates = [
        F.log((F.col("counts")[i] + pseudo_counts[i]) / (total + 1))
        for i, total in enumerate(totals)
    ]
    other_log_rates = [
        math.log((total - n_selected + 1) / (total + 1))
        for total, n_selected in zip(
            totals, _sum_domain_counts(selected_features, len(domains))
        )
    ]
    n_examples = examples.agg(domain_counts).first().counts
    log_priors = [
        math.log(n) if n else -math.inf if any(n_examples) else 0.0 for n in n_examples
    ]
    weights = selected_features.select(
        "feature", F.array(*log_rates).alias("log_rates")
    )
    return DomainClassifier(tuple(domains), log_priors, other_log_rates, weights)


def classify(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Predict domain probabilities for each distinct ``doc_id``, ``source`` and ``text_hash``.

    Each row has ``n_rows``, the number of matching input rows; ``n_tokens``, the word count after splitting on
    whitespace and sentence punctuation; and ``posteriors``, in domain order. A null or empty text gets the prior.
    """
    tokens = F.col("tokens")
    log_rates = F.coalesce(
        "log_rates", collection_lit(classifier.other_log_rates, "array<double>")
    )
    scores = (
        F.sum(F.when(F.col("feature").isNotNull(), log_rates[i]).otherwise(0.0))
        + log_prior
        for i, log_prior in enumerate(classifier.log_priors)
    )
    return (
        docs.select("doc_id", "source", text_hash(), _tokenize().alias("tokens"))
        .withColumns(
            {"n_tokens": F.size(tokens).cast("long"), "tokens": _hash_features(tokens)}
        )
        .select(
            "doc_id",
            "source",
            "text_hash",
            "n_tokens",
            F.posexplode_outer(tokens).alias("at", "feature"),
        )
        .join(F.broadcast(classifier.weights), "feature", "left")
        .groupBy("doc_id", "source", "text_hash", "n_tokens")
        .agg(
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("n_rows"),
            F.array(*scores).alias("scores"),
        )
        .withColumn("posteriors", _softmax(F.col("scores")))
        .drop("scores")
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(clean_text()), F.lit(r"[^\s.,;:]+"), 0)


def _hash_features(tokens: Column) -> Column:
    return F.array_distinct(F.transform(tokens, lambda token: F.xxhash64(token)))


def _sum_domain_counts(counts: DataFrame, n_domains: int) -> list[int]:
    return [
        total or 0
        for total in counts.agg(
            *(F.sum(F.col("counts")[i]) for i in range(n_domains))
        ).first()
    ]


def _g_statistic(totals: list[int]) -> Column:
    """Compute a word's G-test statistic under the null hypothesis that it is equally frequent in all domains."""
    counts = [F.col("counts")[i] for i in range(len(totals))]
    terms = (
        F.when(
            count > 0, count * F.log(count / sum(counts) * (sum(totals) / total))
        ).otherwise(0.0)
        for count, total in zip(counts, totals)
        if total
    )
    return 2 * sum(terms, F.lit(0.0))


def _softmax(scores: Column) -> Column:
    def normalise(exp_scores: Column) -> Column:
        return F.transform(
            exp_scores,
            lambda value: value
            / F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x),
        )

    return let(
        F.transform(scores, lambda score: F.exp(score - F.array_max(scores))), normalise
    )
