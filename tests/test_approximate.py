"""Approximate queries stay within their stated error bounds of the exact answer."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll.jobs import bank, loyalty
from tillroll.operators import frequent_items
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_monthly_active_within_five_percent(spark, data_dir):
    got = {r.mth: r.approx_cus_cnt for r in bank.approx_monthly_active_customers(spark, data_dir).collect()}
    path = os.path.join(data_dir, "customer_transactions.parquet")
    exact = dict(
        duckdb.sql(
            f"SELECT strftime(txn_date, '%Y-%m'), COUNT(DISTINCT customer_id) FROM '{path}'"
            " WHERE txn_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_stay_percentiles_within_rank_error(spark, data_dir):
    path = os.path.join(data_dir, "customer_nodes.parquet")
    rows = duckdb.sql(
        f"SELECT region_id, list(end_date - start_date + 1 ORDER BY end_date - start_date + 1) "
        f"FROM (SELECT DISTINCT * FROM '{path}') WHERE end_date <> DATE '9999-12-31' GROUP BY 1"
    ).fetchall()
    days = {region: values for region, values in rows}
    got = bank.approx_stay_percentiles(spark, data_dir).collect()
    assert {r.region_id for r in got} == set(days)
    for r in got:
        values = days[r.region_id]
        n = len(values)
        for p, v in [(0.5, r.median), (0.8, r.p_8), (0.95, r.p_95)]:
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some rank of v within [lo, hi) must lie within 0.01 n of p n
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_top_products_meet_support_and_error(spark, data_dir):
    path = os.path.join(data_dir, "purchases.parquet")
    exact = dict(
        duckdb.sql(f"SELECT product_id, COUNT(*) FROM '{path}' WHERE product_id IS NOT NULL GROUP BY 1").fetchall()
    )
    n = sum(exact.values())
    got = {r.product_id: r.est_cnt for r in loyalty.approx_top_products(spark, data_dir).collect()}
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in got
    for product, est in got.items():
        assert exact[product] >= 0.009 * n
        assert abs(est - exact[product]) <= 0.001 * n


def test_frequent_items_bound_on_skewed_stream(spark):
    # Made-up skewed ids: one item holds a third of the rows, the rest is a long tail.
    rows = [(1,)] * 3000 + [(2,)] * 600 + [(i,) for i in range(10, 5410)]
    df = spark.createDataFrame(rows, "item long").repartition(7)
    n = len(rows)
    got = {r.item: r.est_cnt for r in frequent_items(df, "item", 0.05, 0.01).collect()}
    assert set(got) == {1, 2}
    assert 3000 - 0.01 * n <= got[1] <= 3000
    assert 600 - 0.01 * n <= got[2] <= 600
    assert frequent_items(df.where(F.lit(False)), "item", 0.05, 0.01).count() == 0
