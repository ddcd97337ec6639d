"""Cluster people by the share of time they spend on each kind of activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspan.functions.columns import case_when
from rosterspan.operators.periods import UTC
from rosterspan.rules import Rules
from rosterspan.session import run_concurrently
from rosterspan.storage import checkpoint

KINDS = ("reserve", "standby", "rest", "other", "duty")
SHARES = [f"{kind}_share" for kind in KINDS]


def compute_time_shares(bookings: DataFrame, rules: Rules) -> DataFrame:
    """Compute each person's share of booked seconds per activity kind, without merging overlapping bookings."""
    code = F.col("code")
    kind = case_when(
        {
            "duty": code.isNull(),
            "reserve": code == rules.reserve_code,
            "standby": code == rules.standby_code,
            "rest": F.col("rest") == 1,
        },
        otherwise="other",
    )
    shares = (
        F.expr(f"sum(IF(kind = '{name}', seconds, 0)) / sum(seconds) AS {name}_share")
        for name in KINDS
    )
    return (
        bookings.withColumns({"kind": kind, "seconds": UTC.seconds()})
        .groupBy("person_id")
        .agg(*shares)
    )


def segment(shares: DataFrame, clusters: int, n_init: int = 3) -> DataFrame:
    """Add each person's k-means ``cluster``, using the lowest-cost model from ``n_init`` seeded initializations."""
    dataset = checkpoint(
        VectorAssembler(inputCols=SHARES, outputCol="features").transform(shares)
    )
    if len(dataset.select(*SHARES).distinct().take(2)) < 2:
        return dataset.drop("features").withColumn("cluster", F.lit(0))
    kmeans = partial(KMeans, k=clusters, maxIter=50, tol=1e-3, predictionCol="cluster")
    models = run_concurrently(
        shares.sparkSession,
        [partial(kmeans(seed=seed).fit, dataset) for seed in range(n_init)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(dataset)
        .drop("features")
    )
