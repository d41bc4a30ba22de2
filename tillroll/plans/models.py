"""Small learned models, trained and applied with Spark.

The churn and rating models build one feature row per entity with DataFrame aggregates, fit a
Spark ML estimator (fitting is distributed over the partitions), and score
every entity in the same pass. By default every labelled row trains the model;
``holdout_share`` sets aside a fixed, hash-chosen share of the labelled rows
(flagged in ``holdout``) so the fit can be judged on rows it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_reduced
from tillroll.plans import delivery
from tillroll.plans.subscriptions import CHURN, TRIAL, customer_order, is_plan
from tillroll.sources.sinks import storage_root

CHURN_HORIZON_DAYS = 60
OBSERVE_DAYS = 7


def holdout(key: Column, share: float) -> Column:
    """Deterministic split: True for about ``share`` of keys, the same on every run."""
    return (F.abs(F.xxhash64(key)) % 1000) < int(share * 1000)


# ---------------------------------------------------------------- churn after trial


def churn_features(log: DataFrame, observe_days: int = OBSERVE_DAYS, horizon: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """One row per customer: early-history features and the churn label.

    Sign-up is the first trial's start, or the first change of a customer without
    a trial. Features use only changes up to ``observe_days`` after it. ``label``
    says whether a churn starts later than that and within ``horizon`` days of
    sign-up. It is NULL for customers who had churned before, whose outcome the
    features show, and while the log ends before the horizon.
    """
    whole = Window.partitionBy("customer_id")
    rows = log.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "start_date",
        F.coalesce(
            F.min(F.when(is_plan(TRIAL), F.col("start_date"))).over(whole), F.min("start_date").over(whole)
        ).alias("signup"),
        F.row_number().over(customer_order()).alias("pos"),
    )
    cutoff = F.date_add("signup", observe_days)
    early = F.col("start_date") <= cutoff
    last_day = log.agg(F.max("start_date")).scalar()
    per = rows.groupBy("customer_id", "signup").agg(
        F.count_if(early).alias("changes_early"),
        F.max(F.when(early, F.struct("pos", "plan_id")))["plan_id"].alias("plan_at_cutoff"),
        F.min(F.when(early & ~is_plan(TRIAL) & (F.col("start_date") >= F.col("signup")),
                     F.datediff("start_date", "signup"))).alias("days_to_first_change"),
        F.min(F.when(is_plan(CHURN) & (F.col("start_date") >= F.col("signup")),
                     F.datediff("start_date", "signup"))).alias("days_to_churn"),
    )
    scored = per
    known = F.date_add("signup", horizon) <= last_day
    churned = F.coalesce(F.col("days_to_churn") <= horizon, F.lit(False))
    active = F.coalesce(F.col("days_to_churn") > observe_days, F.lit(True))
    return scored.select(
        "customer_id",
        "signup",
        F.coalesce(F.month("signup"), F.lit(0)).cast("double").alias("signup_month"),
        F.coalesce(F.dayofweek("signup"), F.lit(0)).cast("double").alias("signup_weekday"),
        F.col("changes_early").cast("double").alias("changes_early"),
        F.coalesce("plan_at_cutoff", F.lit(0)).cast("double").alias("plan_at_cutoff"),
        F.coalesce("days_to_first_change", F.lit(observe_days + 1)).cast("double").alias("days_to_first_change"),
        F.when(known & active, churned.cast("double")).alias("label"),
    )


def churn_model(features: DataFrame, holdout_share: float = 0.0) -> PipelineModel:
    """Fit a logistic regression on labelled, non-held-out customers."""
    train = features.where(F.col("label").isNotNull() & ~holdout(F.col("customer_id"), holdout_share))
    stages = [
        OneHotEncoder(inputCols=["plan_at_cutoff"], outputCols=["plan_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["plan_vec", "signup_month", "signup_weekday", "changes_early", "days_to_first_change"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def churn_scores(log: DataFrame, holdout_share: float = 0.0) -> DataFrame:
    """``customer_id, signup, churn_probability, label, holdout`` for every customer."""
    # Fitting passes over the features several times; a reliable checkpoint
    # computes them once and cuts the lineage back to the raw log.
    storage_root(log.sparkSession)
    features = churn_features(log).checkpoint()
    model = churn_model(features, holdout_share)
    scored = model.transform(features)
    return scored.select(
        "customer_id",
        "signup",
        vector_to_array("probability")[1].alias("churn_probability"),
        "label",
        holdout(F.col("customer_id"), holdout_share).alias("holdout"),
    )


# ---------------------------------------------------------------- runner rating

RATING_FEATURES = ["wait_minutes", "distance", "duration", "pizza_cnt", "hour"]


def rating_features(lines: DataFrame, deliveries_df: DataFrame, valid_ratings: DataFrame) -> DataFrame:
    """One row per delivered order: order facts and its latest valid rating (NULL if unrated)."""
    heads = lines.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("pizza_cnt")
    )
    done = deliveries_df.where(F.col("cancellation").isNull())
    rated = delivery.latest_ratings(valid_ratings).select("order_id", F.col("rating").cast("double").alias("label"))
    facts = done.join(heads, "order_id").join(rated, "order_id", "left")
    wait = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time")) / 60.0
    return facts.select(
        "order_id",
        "runner_id",
        wait.cast("double").alias("wait_minutes"),
        F.col("distance").cast("double").alias("distance"),
        F.col("duration").cast("double").alias("duration"),
        F.col("pizza_cnt").cast("double").alias("pizza_cnt"),
        F.hour("order_time").cast("double").alias("hour"),
        "label",
    )


def rating_model(features: DataFrame, holdout_share: float = 0.0) -> PipelineModel:
    """Fit a regularised linear model on rated, non-held-out orders; missing facts imputed.

    The penalty pulls weak slopes to zero, so where the facts say little about
    the rating the prediction falls back towards the mean instead of fitting
    noise.
    """
    train = features.where(F.col("label").isNotNull() & ~holdout(F.col("order_id"), holdout_share))
    filled = [f"{c}_f" for c in RATING_FEATURES]
    stages = [
        Imputer(inputCols=RATING_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.5, maxIter=20),
    ]
    return Pipeline(stages=stages).fit(train)


def rating_predictions(
    lines: DataFrame, deliveries_df: DataFrame, valid_ratings: DataFrame, holdout_share: float = 0.0
) -> DataFrame:
    """``order_id, runner_id, predicted_rating, label, holdout`` for every delivered order.

    Unrated orders (``label`` NULL) are the ones the model is for; rated ones
    keep their label so the fit can be checked on the held-out share.
    """
    storage_root(lines.sparkSession)
    features = rating_features(lines, deliveries_df, valid_ratings).checkpoint()
    model = rating_model(features, holdout_share)
    scored = model.transform(features)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return scored.select(
        "order_id",
        "runner_id",
        clipped.alias("predicted_rating"),
        "label",
        holdout(F.col("order_id"), holdout_share).alias("holdout"),
    )


# ---------------------------------------------------------------- ride time

#: Rides at the line's own pace that each runner is given, so that a few rides say little about a runner.
PRIOR_RIDES = 20


def ride_times(deliveries_df: DataFrame, as_of: str = "2021-10-01") -> DataFrame:
    """``order_id, est_minutes`` for every order picked up on or after ``as_of``, learned from earlier ones.

    A straight line over the distance, plus what the runner's earlier rides took beyond it. Without a distance
    (or a line: it takes two different distances) the estimate is the mean duration. Never negative, and NULL
    only if no earlier delivery has a duration. Everything is learned with plain aggregates.
    """
    done = deliveries_df.where("cancellation is null and pickup_time is not null")
    start = F.lit(as_of).cast("timestamp_ntz")
    past = done.where((F.col("pickup_time") < start) & F.col("duration").isNotNull())
    minutes, km = F.col("duration").cast("double"), F.col("distance")
    line = past.agg(
        F.regr_slope(minutes, km).alias("slope"), F.regr_intercept(minutes, km).alias("intercept"), F.avg(minutes).alias("mean")
    ).first()
    straight = F.lit(line["intercept"]).cast("double") + F.lit(line["slope"]).cast("double") * km
    pace = past.where(km.isNotNull()).groupBy("runner_id").agg((F.sum(minutes - straight) / (F.count(F.lit(1)) + PRIOR_RIDES)).alias("pace"))
    coming = done.where(F.col("pickup_time") >= start).select("order_id", "runner_id", "distance")
    estimate = F.coalesce(straight + F.coalesce("pace", F.lit(0.0)), F.lit(line["mean"]).cast("double"))
    # Both NULL: greatest would skip the NULL and answer 0.
    known = F.when(estimate.isNotNull(), F.greatest(estimate, F.lit(0.0)))
    return join_reduced(coming, pace, ["runner_id"], "left").select("order_id", known.alias("est_minutes"))
