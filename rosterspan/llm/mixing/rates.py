"""Fit per-document sampling rates so that the expected token shares of overlapping groups match their targets.

Let A be the group-by-document matrix of token counts, normalised by the corpus total, and b the target shares. The
rates r minimise ``|A r - b|^2 + ridge * sum(tokens * (r - 1)^2)``, bounded by 0 and a maximum rate. The small ridge
penalty selects, among the many exact solutions, the one that changes the corpus least.

Every gradient of the first term is a linear combination of the documents' memberships, so updates are accumulated in
one coefficient per group and projected onto the bounds only when a rate is needed (lazy projection). Each iteration is
one aggregation over the documents, which are grouped into blocks up front to avoid a per-document join.

Sources are also groups, but they are disjoint and may be as numerous as the documents. Their targets and coefficients
stay in a DataFrame and are eliminated from each step's linear system with a Schur complement. Each source's squared
error is divided by its share; otherwise the ridge penalty would pin every small source to a rate of one.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions.columns import clamp
from rosterspan.llm.expressions import collection_lit
from rosterspan.operators.groups import join_groups
from rosterspan.storage import stage

_SOURCES_PER_TASK = 50_000
_MEMBERS_PER_BLOCK = 256


class SolverConfig(NamedTuple):
    """Solver settings. Rates are capped at ``max_rate``, and the fit converges once no share changes by ``tolerance``."""

    max_rate: float = 4.0
    ridge: float = 1e-4
    tolerance: float = 2e-5
    max_iterations: int = 60


class RateFit(NamedTuple):
    """The fitted ``coefficients`` and expected token ``shares`` of the groups.

    ``sources`` holds the ``coefficient`` and ``share`` of each ``source`` that has tokens.
    """

    coefficients: np.ndarray
    shares: np.ndarray
    sources: DataFrame
    n_iterations: int


def rate(
    coefficients: np.ndarray, max_rate: float, source_coefficient: Column | float = 0.0
) -> Column:
    """Compute a document's sampling rate from its source coefficient and ``memberships`` (``group``, ``weight`` pairs)."""
    coefficient_array = collection_lit(coefficients.tolist(), "array<double>")
    raw_rate = F.aggregate(
        "memberships",
        F.lit(1.0),
        lambda acc, x: acc + x["weight"] * coefficient_array[x["group"]],
    )
    return clamp(raw_rate + source_coefficient, 0.0, max_rate)


def fit_rates(
    members: DataFrame,
    targets: np.ndarray,
    solver: SolverConfig = SolverConfig(),
    source_targets: DataFrame | None = None,
) -> RateFit:
    """Fit rates to rows of ``tokens`` and ``memberships``, plus ``source`` if ``source_targets`` sets a ``target`` per source.

    Steps are preconditioned by the groups' Gram matrix, so a single step is exact unless a bound is hit, and are
    accelerated with momentum. Infeasible targets are approximated as closely as the bounds allow.
    """
    spark = members.sparkSession
    n_groups = len(targets)
    total_tokens = members.agg(F.sum("tokens")).first()[0]
    lookahead = current = np.zeros(n_groups)
    empty_sources = spark.range(0).select(F.lit(None).cast("string").alias("source"))
    if not total_tokens:
        return RateFit(
            lookahead,
            lookahead,
            empty_sources.withColumns({"coefficient": F.lit(0.0), "share": F.lit(0.0)}),
            0,
        )
    if source_targets is None:
        members = members.withColumn("source", F.lit(""))
        source_targets = empty_sources.withColumn("target", F.lit(0.0))

    weights, overlaps = (
        [F.col(f"{name}_{i}") for i in range(n_groups)]
        for name in ("weight", "overlap")
    )
    dense_weights = (
        _membership_weight(i).alias(f"weight_{i}") for i in range(n_groups)
    )
    # Documents with the same source and memberships get the same rate, so aggregate them into one row.
    grouped = members.select("source", "tokens", *dense_weights).groupBy(
        "source", *weights
    )
    docs = stage(
        grouped.agg((F.sum("tokens") / total_tokens).alias("mass")), "mix-members"
    )
    sources = _initialise_sources(docs, weights, source_targets, solver)
    blocks = _group_members_into_blocks(docs, weights)
    gain = F.col("gain")
    source_descent = (
        F.col("target") - F.col("share") - solver.ridge * F.col("size") * F.col("ahead")
    )
    hessian = (
        _compute_gram_matrix(docs, F.col("mass"), weights)
        - _compute_gram_matrix(sources, gain, overlaps)
        + solver.ridge * np.eye(n_groups)
    )
    summary_exprs = (
        F.array(*(F.sum(f"share_{i}") for i in range(n_groups))),
        F.array(*(F.sum(gain * source_descent * overlap) for overlap in overlaps)),
        F.sum(
            source_descent * (F.col("ahead") + gain * source_descent - F.col("settled"))
        ),
        F.sum(F.abs(F.col("share") - F.col("previous"))) / 2,
    )
    previous_shares = np.full(n_groups, np.inf)
    momentum_steps = 0
    n_tasks = sources.count() // _SOURCES_PER_TASK + 1
    for iteration in count(1):
        sources = stage(
            _with_expected_shares(sources, blocks, lookahead, solver).coalesce(n_tasks),
            "mix-sources",
        )
        shares, schur_correction, source_alignment, source_share_delta = map(
            np.array, sources.agg(*summary_exprs).first()
        )
        if (
            max(source_share_delta, *np.abs(shares - previous_shares))
            < solver.tolerance
            or iteration >= solver.max_iterations
        ):
            fitted_sources = sources.select(
                "source", F.col("ahead").alias("coefficient"), "share"
            )
            return RateFit(lookahead, shares, fitted_sources, iteration)
        descent = targets - shares - solver.ridge * lookahead
        step = np.linalg.solve(hessian, descent - schur_correction)
        updated = lookahead + step
        source_updated = F.col("ahead") + gain * (source_descent - _dot(overlaps, step))
        # Adaptive restart: build momentum while updates follow the descent direction, and reset it otherwise.
        momentum_steps = (
            momentum_steps + 1
            if descent @ (updated - current)
            + source_alignment
            - schur_correction @ step
            > 0
            else 1
        )
        momentum = (momentum_steps - 1) / (momentum_steps + 2)
        lookahead = updated + momentum * (updated - current)
        current = updated
        previous_shares = shares
        source_lookahead = source_updated + momentum * (
            source_updated - F.col("settled")
        )
        sources = sources.withColumns(
            {
                "ahead": source_lookahead,
                "settled": source_updated,
                "previous": F.col("share"),
            }
        )


def _initialise_sources(
    docs: DataFrame, weights: list[Column], targets: DataFrame, solver: SolverConfig
) -> DataFrame:
    """Compute each source's Gram matrix row. Its ``gain`` is the inverse curvature, or zero if it has no target."""
    overlaps = (
        F.sum(F.col("mass") * weight).alias(f"overlap_{i}")
        for i, weight in enumerate(weights)
    )
    sizes = (
        docs.groupBy("source")
        .agg(F.sum("mass").alias("size"), *overlaps)
        .where("size > 0")
    )
    gain = F.when(F.isnull("target"), 0.0).otherwise(
        1 / (F.col("size") * (1 + solver.ridge))
    )
    initial_state = dict.fromkeys(["ahead", "settled", "previous"], F.lit(0.0))
    sources = join_groups(sizes, targets, ["source"], "left")
    return stage(
        sources.withColumns(
            {"gain": gain, "target": F.zeroifnull("target"), **initial_state}
        ),
        "mix-sources",
    )


def _group_members_into_blocks(docs: DataFrame, weights: list[Column]) -> DataFrame:
    """Bucket each source's distinct ``members`` into arrays of up to about ``_MEMBERS_PER_BLOCK``, regardless of skew."""
    block_counts = docs.groupBy("source").agg(
        F.ceil(F.count("*") / _MEMBERS_PER_BLOCK).alias("n_blocks")
    )
    blocks = (
        join_groups(docs.where("mass IS NOT NULL"), block_counts, ["source"])
        .groupBy("source", F.pmod(F.xxhash64(*weights), "n_blocks"))
        .agg(F.collect_list(F.struct("mass", *weights)).alias("members"))
    )
    return stage(blocks.select("source", "members"), "mix-blocks")


def _with_expected_shares(
    sources: DataFrame,
    blocks: DataFrame,
    coefficients: np.ndarray,
    solver: SolverConfig,
) -> DataFrame:
    """Add each source's expected ``share`` under the current coefficients, and its contribution to each group's share."""
    state_cols = [
        name
        for name in sources.columns
        if name != "source" and not name.startswith("share")
    ]
    groups = range(len(coefficients))

    def sampled_mass(member: Column) -> Column:
        raw_rate = (
            1
            + F.col("ahead")
            + _dot([member[f"weight_{i}"] for i in groups], coefficients)
        )
        return member["mass"] * clamp(raw_rate, 0.0, solver.max_rate)

    def sum_elements(array_expr: str) -> Column:
        return F.expr(f"sum(aggregate({array_expr}, 0D, (total, one) -> total + one))")

    shares = (
        sum_elements(f"zip_with(sampled, members.weight_{i}, (a, b) -> a * b)").alias(
            f"share_{i}"
        )
        for i in groups
    )
    return (
        join_groups(blocks, sources.select("source", *state_cols), ["source"])
        .withColumn("sampled", F.transform("members", sampled_mass))
        .groupBy("source")
        .agg(
            *(F.first(name).alias(name) for name in state_cols),
            sum_elements("sampled").alias("share"),
            *shares,
        )
    )


def _membership_weight(group: int) -> Column:
    group_memberships = F.filter("memberships", lambda x: x["group"] == group)
    return F.aggregate(group_memberships, F.lit(0.0), lambda acc, x: acc + x["weight"])


def _dot(columns: list[Column], coefficients: np.ndarray) -> Column:
    return sum(
        column * coefficient
        for column, coefficient in zip(columns, coefficients.tolist())
    )


def _compute_gram_matrix(
    df: DataFrame, scale: Column, columns: list[Column]
) -> np.ndarray:
    products = (F.sum(F.col("one") * column) for column in columns)
    exploded = df.select(
        *columns,
        F.posexplode(F.array(*(scale * column for column in columns))).alias(
            "at", "one"
        ),
    )
    return np.array(sorted(exploded.groupBy("at").agg(*products).collect()))[:, 1:]
