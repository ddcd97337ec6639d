"""Plan and apply a data mixture using soft domain membership.

A document belongs fully to its source, and to each domain with the probability predicted by a classifier. Its tokens
count toward all of them at once, so one sampling rate per document is fitted jointly to all targets.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspan.llm.expressions import collection_lit, text_hash, deterministic_uniform
from rosterspan.llm.mixing.classifier import MAX_EXAMPLES, classify, train_classifier
from rosterspan.llm.mixing.rates import SolverConfig, fit_rates, rate
from rosterspan.operators.groups import join_groups
from rosterspan.storage import stage


class Targets(NamedTuple):
    """Target token shares. The expected size of the mixed corpus is ``size`` times that of the input.

    The weights in ``domains`` are normalised to sum to one. ``sources`` gives the shares of the listed sources; all
    others, including null, share the remainder. If it is omitted, each source's share is proportional to its token
    count raised to ``source_exponent``, which downweights dominant sources, and documents without a source keep their
    share.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | None = None
    source_exponent: float = 0.7
    size: float = 1.0


class Mixture(NamedTuple):
    """A fitted mixture and its expected token shares, relative to the input corpus.

    ``plan`` has the columns of ``classify``, each document's sampling ``rate``, and ``n_copies``: the rate
    stochastically rounded using a hash, so that its expected value is the rate. ``sources`` lists each ``source`` that
    has tokens and its ``share``. If the targets list sources explicitly, null represents all unlisted sources.
    """

    plan: DataFrame
    domain_shares: dict[str, float]
    sources: DataFrame

    @property
    def source_shares(self) -> dict[str | None, float]:
        """Collect ``sources`` to the driver. Use only when the number of sources is small."""
        return {None: 0.0} | dict(self.sources.collect())


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: Targets,
    solver: SolverConfig = SolverConfig(),
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates to rows of ``doc_id``, ``text`` and ``source``, given ``domain`` labels for some of them.

    Only the classifier is trained on a sample, of up to ``max_examples`` labels; the rates are fitted to all documents.
    Null and empty texts have no tokens and are sampled like their source. Duplicate rows share one row of the plan.
    Null ids are unlabelled, and long texts are classified in full and weighted by token count. Other columns are
    ignored, and empty input produces an empty plan.
    """
    _validate_targets(targets)
    domains = list(targets.domains)
    classified = stage(
        classify(docs, train_classifier(docs, labels, domains, max_examples)),
        "domain-posteriors",
    )
    domain_weights = np.array(list(targets.domains.values())) / sum(
        targets.domains.values()
    )

    members = classified.select(
        F.struct("*").alias("row"),
        "source",
        _total_tokens().alias("tokens"),
        _build_memberships(),
    )
    if targets.sources is None:
        shares = _temperature_scaled_shares(members, targets.source_exponent)
    else:
        is_listed = F.array_contains(
            collection_lit(list(targets.sources), "array<string>"), F.col("source")
        )
        members = members.withColumn("source", F.when(is_listed, F.col("source")))
        shares = _explicit_source_shares(docs.sparkSession, targets.sources)
    source_targets = shares.select(
        "source", (targets.size * F.col("share")).alias("target")
    )
    fit = fit_rates(members, targets.size * domain_weights, solver, source_targets)

    rates = rate(fit.coefficients, solver.max_rate, F.zeroifnull("coefficient"))
    plan = join_groups(members, fit.sources, ["source"], "left").select(
        "row.*", rates.alias("rate")
    )
    n_copies = F.floor(
        F.col("rate") + deterministic_uniform(F.lit(seed), "doc_id", "text_hash")
    ).cast("int")
    domain_shares = dict(zip(domains, fit.shares.tolist()))
    return Mixture(
        plan.withColumn("n_copies", n_copies),
        domain_shares,
        fit.sources.select("source", "share"),
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` the planned ``n_copies`` times, with all columns unchanged."""
    join_keys = ["doc_id", "source", "text_hash"]
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", text_hash())
    sampled_rows = join_groups(
        rows,
        mixture.plan.where("n_copies > 0").select(*join_keys, "n_copies"),
        join_keys,
    )
    return sampled_rows.select(
        "row", F.explode(F.sequence(F.lit(1), "n_copies"))
    ).select("row.*")


def _validate_targets(targets: Targets) -> None:
    weights = list(targets.domains.values())
    shares = list((targets.sources or {}).values())
    if min([*weights, *shares, targets.size]) < 0 or not sum(weights) > 0:
        raise ValueError(
            "targets must not be negative, and some domain must have a weight"
        )
    if sum(shares) > 1 and not math.isclose(sum(shares), 1):
        raise ValueError("the shares of the sources must not sum to more than one")


def _total_tokens() -> Column:
    return F.col("n_tokens") * F.col("n_rows")


def _temperature_scaled_shares(members: DataFrame, exponent: float) -> DataFrame:
    tokens = F.col("tokens")
    has_source = F.col("source").isNotNull()
    sizes = (
        members.groupBy("source").agg(F.sum(tokens).alias("tokens")).where(tokens > 0)
    )
    sums = (
        F.sum(tokens),
        F.sum(F.when(has_source, tokens)),
        F.sum(F.when(has_source, tokens**exponent)),
    )
    total, sourced_total, scaled_total = sizes.agg(*sums).first()
    target_tokens = F.when(
        has_source,
        tokens**exponent * (sourced_total / scaled_total if sourced_total else 0.0),
    ).otherwise(tokens)
    return sizes.select("source", (target_tokens / (total or 1)).alias("share"))


def _explicit_source_shares(
    spark: SparkSession, shares: Mapping[str, float]
) -> DataFrame:
    rows = [(None, max(1 - sum(shares.values()), 0)), *shares.items()]
    records = [{"source": source, "share": float(share)} for source, share in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            collection_lit(records, "array<struct<source: string, share: double>>")
        )
    )


def _build_memberships() -> Column:
    def build_membership(posterior: Column, domain_index: Column) -> Column:
        return F.struct(domain_index.alias("group"), posterior.alias("weight"))

    return F.transform("posteriors", build_membership).alias("memberships")
