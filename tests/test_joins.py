"""Joins with reduced tables: right rows, and hot keys that adaptive execution can split. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.joins import join_reduced


@pytest.fixture
def small_partitions(spark):
    """Partitions count as skewed from a few kilobytes on, and nothing is broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan[: plan.index("== Initial Plan ==")]


def test_null_keys_match(spark):
    rows = spark.createDataFrame([(1, None), (1, [2]), (None, None), (3, [2])], "a int, b array<int>")
    reduced = rows.where("a is null or a = 1").groupBy("a", "b").agg(F.count("*").alias("n"))
    got = {(r.a, str(r.b), r.n) for r in join_reduced(rows, reduced, ["a", "b"]).collect()}
    assert got == {(1, "None", 1), (1, "[2]", 1), (None, "None", 1)}
    assert join_reduced(rows, reduced, ["a", "b"], "left").count() == 4


def test_hot_key_is_split(spark, small_partitions):
    rows = spark.range(40_000, numPartitions=6).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997).alias("k"), F.uuid().alias("payload"))
    reduced = rows.groupBy("k").agg(F.max("id").alias("top"))
    plan = _final_plan(join_reduced(rows, reduced, ["k"]))
    assert "SortMergeJoin(skew=true)" in plan
