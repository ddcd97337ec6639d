"""Predict whether a slot will be filled, using a logistic regression on features known at posting time."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import clamp, flag
from rosterspan.functions.crew import extract_base, is_active_slot
from rosterspan.plans.models.holdout import fit_and_score_holdout

_MAX_LEAD_HOURS = 30 * 24


def predict_fill_probabilities(standby_slot: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``filled`` label and predicted ``probability`` for each active slot on or after ``cutoff``."""
    features = _build_features()
    dataset = standby_slot.where(is_active_slot() & F.isnotnull("begin_local")).select(
        "slot_id",
        "begin_local",
        flag(F.isnotnull("person_id")).alias("filled"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    # Feature hashing needs no pass to index categories, skips nulls and gives unseen categories no weight.
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=1 << 12
            ),
            LogisticRegression(labelCol="filled", regParam=1e-3, maxIter=50, tol=1e-5),
        ]
    )
    is_train = F.col("begin_local") < times.start_of_day(cutoff)
    scored = fit_and_score_holdout(
        dataset, is_train, pipeline, vector_to_array("probability")[1], uninformed=0.5
    )
    return scored.select("slot_id", "filled", F.col("score").alias("probability"))


def _build_features() -> dict[str, Column]:
    """Build the feature columns. String features are treated as categorical."""
    lead_hours = (
        times.seconds_between("posted_local", "begin_local") / times.HOUR.seconds
    )
    return {
        "log_lead": F.when(
            lead_hours.isNotNull(), F.log(clamp(lead_hours, 1, _MAX_LEAD_HOURS))
        ),
        "lead_unknown": flag(lead_hours.isNull()),
        "priority_level": F.col("priority").cast("string"),
        "days_sought": F.col("target_days").cast("string"),
        "part_of_day": F.expr("CAST(hour(begin_local) DIV 3 AS STRING)"),
        "weekday": F.dayname(times.date_of("begin_local")),
        "base": extract_base("category"),
    }
