"""Properties that must hold on the real tables whatever the layout."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import _close, _key, _norm
from tests.conftest import data_root
from tillroll.plans import billing, ledger, subscriptions
from tillroll.sources import read_table


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def _same(a, b):
    """Equal rows; doubles may differ in the last digits, as sums depend on the order of addition."""
    assert a.columns == b.columns
    rows = [sorted((tuple(map(_norm, r)) for r in df.collect()), key=_key) for df in (a, b)]
    assert len(rows[0]) == len(rows[1])
    for one, other in zip(*rows):
        assert all(map(_close, one, other)), (one, other)


def test_last_balance_equals_signed_total(spark, data_dir):
    txns = read_table(spark, data_dir, "customer_transactions")
    balances = ledger.closing_balances(txns)
    last = balances.withColumn("r", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("end_of_mth"))))
    last = last.where("r = 1").select("customer_id", "closing_balance")
    totals = txns.where(F.col("txn_date").isNotNull()).groupBy("customer_id").agg(
        F.sum(ledger.signed_amount()).alias("total")
    )
    joined = last.join(totals, "customer_id", "full")
    assert joined.where(~F.col("closing_balance").eqNullSafe(F.col("total"))).count() == 0


def test_no_payment_after_final_churn(spark, data_dir):
    log = subscriptions.change_log(read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "plans"))
    last = log.groupBy("customer_id").agg(F.max(F.struct("start_date", "plan_id", "plan_name")).alias("l"))
    churned = last.where(F.col("l.plan_name") == "churn").select("customer_id", F.col("l.start_date").alias("churned_on"))
    for payments in (billing.year_payments(log), billing.all_payments(log)):
        late = payments.join(churned, "customer_id").where(F.col("payment_date") >= F.col("churned_on"))
        assert late.count() == 0
