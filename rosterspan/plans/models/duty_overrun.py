"""Predict duty overruns with a ridge regression on leg count, scheduled duration and report time."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.functions import times
from rosterspan.functions.columns import clamp
from rosterspan.plans.models.holdout import fit_and_score_holdout

# An overrun outside this range indicates an incorrect release timestamp.
PLAUSIBLE_MINUTES = (-120, 720)

_DUTY_KEYS = ["trip_id", "duty_seq"]


def predict_overruns(duties: DataFrame, legs: DataFrame, cutoff: date) -> DataFrame:
    """Return ``overrun_minutes`` and ``predicted_minutes`` for each current duty on or after ``cutoff``."""
    overrun = F.expr(
        "((actual_release_utc - sched_report_utc) - (sched_release_local - sched_report_local))"
        " DIV INTERVAL 1 MINUTE AS overrun_minutes"
    )
    features = _build_features()
    dataset = (
        duties.join(legs.groupBy(*_DUTY_KEYS).count(), _DUTY_KEYS, "left")
        .select(
            *_DUTY_KEYS,
            "sched_report_utc",
            overrun,
            *(feature.alias(name) for name, feature in features.items())
        )
        .where(F.col("overrun_minutes").between(*PLAUSIBLE_MINUTES))
    )
    # Interaction terms capture delays that compound over legs and through the day. The normal solver takes one pass.
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="predictors"),
            PolynomialExpansion(degree=3, inputCol="predictors", outputCol="features"),
            LinearRegression(
                labelCol="overrun_minutes", regParam=0.01, solver="normal"
            ),
        ]
    )
    is_train = F.col("sched_report_utc") < times.start_of_day(cutoff)
    prediction = clamp(F.col("prediction"), *PLAUSIBLE_MINUTES)
    scored = fit_and_score_holdout(
        dataset, is_train, pipeline, prediction, uninformed=0.0
    )
    return scored.select(
        *_DUTY_KEYS, "overrun_minutes", F.col("score").alias("predicted_minutes")
    )


def _build_features() -> dict[str, Column]:
    """Build the feature columns, bounded to plausible ranges so that bad rows cannot distort the polynomial fit."""
    scheduled_hours = (
        times.seconds_between("sched_report_local", "sched_release_local")
        / times.HOUR.seconds
    )
    return {
        "legs": clamp(F.coalesce("count", F.lit(0)), 0, 8),
        "scheduled_hours": clamp(scheduled_hours, 0, 18),
        "report_hour": F.expr(
            "hour(sched_report_local) + minute(sched_report_local) / 60"
        ),
    }
