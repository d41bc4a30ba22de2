"""Models are judged on held-out rows they were not trained on."""

import datetime as dt
import os
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.jobs import models as model_jobs
from tillroll.jobs.delivery import _deliveries, _lines, _valid_ratings
from tillroll.jobs.subscriptions import _log
from tillroll.plans import models

SF = "sf0.01"


def _rmse(df, prediction):
    return df.agg(F.sqrt(F.avg((prediction - F.col("label")) ** 2))).first()[0]


def test_churn_model_ranks_held_out_customers(spark):
    scores = models.churn_scores(_log(spark, os.path.join(data_root(), SF)), holdout_share=0.2).cache()
    test = scores.where("holdout AND label IS NOT NULL")
    assert test.count() > 50
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(test)
    # Most customers look alike before the first change after their trial; better than chance is what the history allows.
    assert auc > 0.5
    # every customer is scored
    assert scores.where("churn_probability IS NULL").count() == 0


def test_churn_label_needs_the_full_horizon(spark):
    # Made-up change log: a churn, a stayer, a sign-up and a churn too recent to judge, one who never had a trial, one
    # who churned within the days that features show.
    rows = [
        (1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 1, 8)), (1, 4, dt.date(2020, 2, 1)),
        (2, 0, dt.date(2020, 1, 1)), (2, 2, dt.date(2020, 1, 8)),
        (3, 0, dt.date(2020, 6, 1)), (4, 3, dt.date(2020, 7, 1)),
        (5, 0, dt.date(2020, 6, 1)), (5, 4, dt.date(2020, 6, 20)), (6, 0, dt.date(2020, 1, 1)), (6, 4, dt.date(2020, 1, 4)),
    ]
    log = spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date").join(
        spark.createDataFrame(
            [(0, "trial"), (1, "basic monthly"), (2, "pro monthly"), (3, "pro annual"), (4, "churn")],
            "plan_id int, plan_name string",
        ),
        "plan_id",
    )
    labels = {r.customer_id: r.label for r in models.churn_features(log).collect()}
    assert labels == {1: 1.0, 2: 0.0, 3: None, 4: None, 5: None, 6: None}


def test_rating_model_not_worse_than_mean_on_real_tables(spark):
    d = os.path.join(data_root(), SF)
    pred = models.rating_predictions(_lines(spark, d), _deliveries(spark, d), _valid_ratings(spark, d), 0.2).cache()
    test = pred.where("holdout AND label IS NOT NULL")
    mean = pred.where("NOT holdout AND label IS NOT NULL").agg(F.avg("label")).first()[0]
    assert _rmse(test, F.col("predicted_rating")) <= 1.01 * _rmse(test, F.lit(mean))
    assert pred.where("label IS NULL").count() > 0


def test_rating_model_learns_a_planted_relation(spark):
    # Made-up orders whose rating falls with the wait, plus noise.
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        wait = rnd.uniform(5, 60)
        rating = max(1.0, min(5.0, 5.5 - wait / 15 + rnd.gauss(0, 0.3)))
        rows.append((i, 1, wait, rnd.uniform(1, 20), float(rnd.randint(10, 40)), 1.0, 12.0, float(round(rating))))
    features = spark.createDataFrame(
        rows,
        "order_id long, runner_id long, wait_minutes double, distance double, duration double, "
        "pizza_cnt double, hour double, label double",
    )
    scored = models.rating_model(features, 0.2).transform(features).where(models.holdout(F.col("order_id"), 0.2))
    mean = features.agg(F.avg("label")).first()[0]
    assert _rmse(scored, F.col("prediction")) < 0.6 * _rmse(scored, F.lit(mean))


def test_registered_models_score_whole_tables(spark):
    d = os.path.join(data_root(), "sf0.001")
    churn = model_jobs.churn_after_trial_model(spark, d)
    assert churn.where("holdout").count() == 0 and churn.count() > 0
    ratings = model_jobs.rating_model(spark, d)
    assert ratings.where("holdout").count() == 0 and ratings.count() > 0


def test_ride_times_of_later_deliveries(spark):
    d = os.path.join(data_root(), SF)
    rides, start = _deliveries(spark, d).cache(), "pickup_time >= '2021-10-01'"
    got = models.ride_times(rides)
    assert got.count() == rides.where(f"cancellation is null and {start}").count()
    median = rides.where(f"cancellation is null and not ({start})").agg(F.median("duration")).first()[0]
    timed = rides.join(got, "order_id").where("duration is not null")
    error, plain = timed.agg(F.avg(F.abs(F.col("duration") - F.col("est_minutes"))), F.avg(F.abs(F.col("duration") - median))).first()
    assert error <= 0.4 * plain
    changed = rides.withColumn("duration", F.when(F.expr(start), 999).otherwise(F.col("duration")))
    apart = models.ride_times(changed).withColumnRenamed("est_minutes", "other").join(got, "order_id")
    assert apart.where("abs(other - est_minutes) > 1e-6").count() == 0


def test_ride_times_by_hand(spark):
    # Made-up rides: 2 minutes per km plus 5.
    day, later = dt.datetime(2021, 9, 1), dt.datetime(2021, 10, 1)
    schema = "order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, cancellation string"
    past = [(1, 1, day, 1.0, 7, None), (2, 1, day, 3.0, 11, None), (3, 1, day, None, 30, None), (4, 1, day, 9.0, 500, "late")]
    new = [(10, 1, later, 10.0, None, None), (11, 7, later, None, 3, None), (12, 7, later, -50.0, 3, None), (13, 1, later, 1.0, 3, "gone")]
    estimates = lambda rows: {r.order_id: r.est_minutes for r in models.ride_times(spark.createDataFrame(rows, schema)).collect()}
    got = estimates(past + new)
    assert set(got) == {10, 11, 12} and abs(got[10] - 25) < 1e-9 and got[11] == 16 and got[12] == 0
    assert set(estimates(new).values()) == {None}
