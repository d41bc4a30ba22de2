"""Operators and sinks: ties, keys under skew, idempotent merges."""

import os

from tillroll.operators import gap_free_key, keep_global_max, latest_per_key
from tillroll.sources import merge_by_key, read_current


def test_keep_global_max_keeps_ties(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (3, 1)], "k int, n int")
    assert sorted(r.k for r in keep_global_max(df, "n").collect()) == [1, 2]


def test_latest_per_key_orders_by_all_columns(spark):
    df = spark.createDataFrame(
        [(1, "2021-01-01", 5, "a"), (1, "2021-01-01", 7, "b"), (1, "2020-12-31", 9, "c"), (2, None, 1, "d")],
        "k int, t string, id int, v string",
    )
    got = {r.k: (r.id, r.v) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    assert got == {1: (7, "b"), 2: (1, "d")}


def test_gap_free_key_with_a_hot_key(spark):
    # A third of the rows share one date, the rest are spread out.
    rows = [("2020-01-01", i) for i in range(3000)] + [(f"2020-02-{1 + i % 28:02d}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "d string, c int").repartition(5)
    keyed = gap_free_key(df, ["d", "c"], "kid", num_partitions=6)
    got = keyed.orderBy("kid").collect()
    assert [r.kid for r in got] == list(range(1, 9001))
    assert [(r.d, r.c) for r in got] == sorted(rows)


def test_merge_by_key_replaces_adds_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    merge_by_key(base, path, ["k"])
    change = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    once = sorted(tuple(r) for r in merge_by_key(change, path, ["k"]).collect())
    twice = sorted(tuple(r) for r in merge_by_key(change, path, ["k"]).collect())
    assert once == twice == [(1, "a"), (2, "B"), (3, "c")]
    # a replayed version number is left alone
    merge_by_key(spark.createDataFrame([(9, "z")], "k int, v string"), path, ["k"], version=2)
    assert sorted(tuple(r) for r in read_current(spark, path, base.schema).collect()) == once


def test_read_current_of_missing_table_is_empty(spark, scratch):
    schema = spark.createDataFrame([(1,)], "k int").schema
    assert read_current(spark, os.path.join(scratch, "none"), schema).count() == 0


def test_rewriting_a_table_replaces_it(spark, scratch):
    import datetime as dt

    from tillroll.jobs.bank import store_balances

    # Made-up transactions for two customers.
    txns = spark.createDataFrame(
        [(1, dt.date(2020, 1, 3), "deposit", 50), (1, dt.date(2020, 3, 9), "purchase", 20), (2, dt.date(2020, 2, 1), None, 5)],
        "customer_id long, txn_date date, txn_type string, txn_amount int",
    )
    path = os.path.join(scratch, "balances")
    first = sorted(tuple(r) for r in store_balances(txns, path).collect())
    second = sorted(tuple(r) for r in store_balances(txns, path).collect())
    assert first == second and len(first) == 4
    assert [f.name for f in spark.read.parquet(path).schema.fields][-1] == "end_of_mth"
    assert os.path.isdir(os.path.join(path, "end_of_mth=2020-02-29"))


def test_ingest_jobs_store_table_and_quarantine(spark):
    from tests.conftest import data_root
    from tillroll.jobs import delivery as jobs
    from tillroll.plans.delivery import ROUTE
    from tillroll.sources import read_table

    data_dir = os.path.join(data_root(), "sf0.01")
    deliveries = jobs.ingest_deliveries(spark, data_dir)
    location = deliveries.inputFiles()[0].split(f"/{ROUTE}=")[0]
    quarantine = spark.read.parquet(f"{location}/{ROUTE}=quarantine")
    raw = read_table(spark, data_dir, "runner_orders")
    assert deliveries.count() == raw.select("order_id").distinct().count()
    assert quarantine.where("column_name = 'duration'").count() > 0
    lines = jobs.ingest_order_lines(spark, data_dir)
    assert lines.count() == read_table(spark, data_dir, "customer_orders").count()
