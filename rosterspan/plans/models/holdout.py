"""Model training and scoring with a time-based holdout split."""

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.storage import checkpoint


def fit_and_score_holdout(
    dataset: DataFrame,
    is_train: Column,
    estimator: Estimator,
    score: Column,
    uninformed: float,
) -> DataFrame:
    """Fit ``estimator`` on the training rows and return the holdout rows with a ``score`` from the model output.

    If the training set is empty, every score defaults to ``uninformed``.
    """
    dataset = checkpoint(dataset)
    train = dataset.where(is_train)
    holdout = dataset.where(~is_train)
    if train.isEmpty():
        return holdout.withColumn("score", F.lit(uninformed))
    return estimator.fit(train).transform(holdout).withColumn("score", score)
