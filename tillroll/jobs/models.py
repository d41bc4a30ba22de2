"""Model jobs: churn risk after the trial, predicted runner ratings and ride times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.delivery import _deliveries, _lines, _valid_ratings
from tillroll.jobs.subscriptions import _log
from tillroll.plans import models


def churn_after_trial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of churning within 60 days of sign-up, for every customer with a trial."""
    return models.churn_scores(_log(spark, data_dir))


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating for every delivered order, learned from rated ones."""
    return models.rating_predictions(_lines(spark, data_dir), _deliveries(spark, data_dir), _valid_ratings(spark, data_dir))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated minutes of every ride picked up since October 2021, learned from earlier rides."""
    return models.ride_times(_deliveries(spark, data_dir))
