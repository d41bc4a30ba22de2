"""Bank ledger: transaction totals, activity and month-end balances.

Amounts are unsigned; a deposit adds and every other type (NULL included)
subtracts. A NULL amount adds nothing. Every row counts, repeats included.

Month-end balances are built without a calendar join. Transactions are first
summed per customer and month (a map-side partial aggregate, so a customer
holding a large share of rows shrinks to one row per month before the
shuffle). A window per customer then gives the running balance and the next
active month, and each active month is expanded over the idle months up to the
next one, carrying its balance forward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.intervals import holding_at

GROWTH_THRESHOLD_PCT = 5
#: The last day of a period that is still open.
OPEN_END = dt.date(9999, 12, 31)


def signed_amount() -> Column:
    """Deposits add, every other type (NULL included) subtracts; a NULL amount adds 0."""
    amount = F.coalesce(F.col("txn_amount"), F.lit(0)).cast("bigint")
    return F.when(F.col("txn_type").eqNullSafe(F.lit("deposit")), amount).otherwise(-amount)


def type_totals(txns: DataFrame) -> DataFrame:
    """``txn_type, unique_cnt, total_amount`` per type value, NULL as its own group."""
    return txns.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("unique_cnt"), F.sum("txn_amount").cast("bigint").alias("total_amount")
    )


def avg_deposits(txns: DataFrame) -> DataFrame:
    """Deposit count and amount per customer over all customers, truncated."""
    dep = F.col("txn_type") == F.lit("deposit")
    totals = txns.agg(
        F.count_distinct("customer_id").alias("c"),
        F.count_if(dep).alias("n"),
        F.sum(F.when(dep, F.col("txn_amount"))).alias("amt"),
    )
    return totals.select(
        F.expr("n div nullif(c, 0)").alias("unique_cnt_avg"),
        F.expr("amt div nullif(c, 0)").alias("total_amount_avg"),
    )


def monthly_flows(txns: DataFrame) -> DataFrame:
    """``mth, txn_type, txn_cnt, total_amount, cus_cnt``: money moved per month and type.

    Every row counts, repeats included; NULL types form their own group and
    NULL amounts are skipped in the total.
    """
    return txns.groupBy(F.date_format("txn_date", "yyyy-MM").alias("mth"), "txn_type").agg(
        F.count(F.lit(1)).alias("txn_cnt"),
        F.sum("txn_amount").cast("bigint").alias("total_amount"),
        F.count_distinct("customer_id").alias("cus_cnt"),
    )


def monthly_active(txns: DataFrame) -> DataFrame:
    """Customers per month with 2+ deposits and at least one purchase or withdrawal."""
    t = F.col("txn_type")
    per = txns.groupBy(F.date_format("txn_date", "yyyy-MM").alias("mth"), "customer_id").agg(
        F.count_if(t == "deposit").alias("dep"),
        F.count_if(t == "purchase").alias("pur"),
        F.count_if(t == "withdrawal").alias("wd"),
    )
    ok = (F.col("dep") > 1) & ((F.col("pur") >= 1) | (F.col("wd") >= 1))
    return per.where(ok).groupBy("mth").agg(F.count(F.lit(1)).alias("cus_cnt"))


def closing_balances(txns: DataFrame) -> DataFrame:
    """``customer_id, end_of_mth, closing_balance`` for every month from each
    customer's first to last transaction month, idle months included."""
    monthly = (
        txns.where(F.col("txn_date").isNotNull())
        .groupBy("customer_id", F.trunc("txn_date", "month").alias("month"))
        .agg(F.sum(signed_amount()).alias("delta"))
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    running = monthly.select(
        "customer_id",
        "month",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.lead("month").over(w).alias("next_month"),
    )
    last = F.coalesce(F.add_months("next_month", -1), F.col("month"))
    filled = running.select(
        "customer_id",
        F.explode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "balance",
    )
    return filled.select(
        "customer_id",
        F.last_day("month").alias("end_of_mth"),
        F.col("balance").cast("bigint").alias("closing_balance"),
    )


def monthly_statement(txns: DataFrame) -> DataFrame:
    """Opening, closing, lowest and mean daily balance and money in and out per customer and month.

    Columns ``customer_id, month, opening_balance, money_in, money_out, closing_balance, lowest_balance, avg_balance``,
    for every month from each customer's first to last transaction month. A balance holds from a day with
    transactions to the day before the next one, so the mean weighs each balance by its days; there is no row
    per calendar day. A busy account is at most one row per day before the window sees it.
    """
    amount = signed_amount()
    zero = F.lit(0).cast("bigint")
    days = txns.where(F.col("txn_date").isNotNull()).groupBy("customer_id", "txn_date").agg(
        F.sum(F.greatest(amount, zero)).alias("paid_in"), F.sum(F.greatest(-amount, zero)).alias("paid_out")
    )
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    d = F.col("txn_date")
    held = days.select(
        "*",
        F.sum(F.col("paid_in") - F.col("paid_out")).over(w).alias("balance"),
        F.coalesce(F.date_sub(F.lead(d).over(w), 1), F.last_day(d)).alias("until"),
        F.lag(d).over(w).isNull().alias("is_first"),
    )
    months = held.select("*", F.explode(F.sequence(F.trunc(d, "month"), "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    since = F.greatest(d, F.col("month"))
    length = F.datediff(F.least(F.col("until"), F.last_day("month")), since) + 1
    starts = F.col("month") == F.trunc(d, "month")
    # Before a customer's first transaction the balance is 0.
    empty_days = F.col("is_first") & starts & (F.dayofmonth(d) > 1)
    totals = months.groupBy("customer_id", "month").agg(
        F.sum(F.when(starts, F.col("paid_in")).otherwise(zero)).alias("money_in"),
        F.sum(F.when(starts, F.col("paid_out")).otherwise(zero)).alias("money_out"),
        F.max_by("balance", since).alias("closing_balance"),
        F.min(F.when(empty_days, F.least(F.col("balance"), zero)).otherwise(F.col("balance"))).alias("lowest_balance"),
        F.sum(F.col("balance") * length).alias("balance_days"),
    )
    return totals.select(
        "customer_id", "month", (F.col("closing_balance") - F.col("money_in") + F.col("money_out")).alias("opening_balance"),
        "money_in", "money_out", "closing_balance", "lowest_balance",
        (F.col("balance_days") / F.dayofmonth(F.last_day("month"))).alias("avg_balance"),
    )


def overdraft_periods(txns: DataFrame) -> DataFrame:
    """``customer_id, first_day, last_day, lowest_balance`` of every longest run of days with a balance below 0.

    Only balances at the end of a day count. A run still open after the last transaction ends on 9999-12-31.
    """
    days = txns.where(F.col("txn_date").isNotNull()).groupBy("customer_id", "txn_date").agg(F.sum(signed_amount()).alias("delta"))
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    balances = days.select("customer_id", "txn_date", F.sum("delta").over(w).alias("balance"), F.lead("txn_date").over(w).alias("next_date"))
    below = F.col("balance") < 0
    # A run's number is how many balances of 0 or more came before it.
    runs = balances.select("*", F.count_if(~below).over(w).alias("run")).where(below)
    return runs.groupBy("customer_id", "run").agg(
        F.min("txn_date").alias("first_day"),
        F.max(F.coalesce(F.date_sub("next_date", 1), F.lit(OPEN_END))).alias("last_day"),
        F.min("balance").alias("lowest_balance"),
    ).drop("run")


def node_flows(txns: DataFrame, customer_nodes: DataFrame) -> DataFrame:
    """``month, region_id, node_id, txn_cnt, cus_cnt, deposit_amount, other_amount``: what each node carries per month.

    A transaction belongs to the allocation that covers its day and started last, then has the higher region and
    node; region and node are NULL if none covers it. Placed transactions are reduced to one row per customer, node
    and month before they are shuffled again.
    """
    amount = F.coalesce("txn_amount", F.lit(0)).cast("bigint")
    deposit = F.col("txn_type").eqNullSafe(F.lit("deposit"))
    moved = txns.select("customer_id", "txn_date", deposit.alias("deposit"), amount.alias("amount"))
    order = ["start_date", "region_id", "node_id"]
    placed = holding_at(moved, customer_nodes, "customer_id", "txn_date", "start_date", "end_date", order, every_row=True)
    keys = ["month", "region_id", "node_id"]
    per_customer = placed.select("*", F.trunc("txn_date", "month").alias("month"), "held.region_id", "held.node_id").groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum(F.when(F.col("deposit"), F.col("amount")).otherwise(0)).alias("deposits"),
        F.sum(F.when(F.col("deposit"), 0).otherwise(F.col("amount"))).alias("others"),
    )
    return per_customer.groupBy(*keys).agg(
        F.sum("txns").alias("txn_cnt"), F.count(F.lit(1)).alias("cus_cnt"),
        F.sum("deposits").alias("deposit_amount"), F.sum("others").alias("other_amount"),
    )


def balance_growth(balances: DataFrame, threshold_pct: int = GROWTH_THRESHOLD_PCT) -> DataFrame:
    """Percent of customers with any month-end balance up by more than
    ``threshold_pct`` percent of the previous month's absolute balance.

    The test is kept in integers, ``(cur - prev) * 100 > pct * |prev|``, so a
    rise from a zero balance counts and no ratio is ever divided by zero.
    """
    prev = F.lag("closing_balance").over(Window.partitionBy("customer_id").orderBy("end_of_mth"))
    marked = balances.select("customer_id", "closing_balance", prev.alias("prev"))
    rose = (F.col("closing_balance") - F.col("prev")) * 100 > F.lit(threshold_pct) * F.abs(F.col("prev"))
    per = marked.groupBy("customer_id").agg(F.max(F.coalesce(rose, F.lit(False)).cast("int")).alias("hit"))
    return per.agg(
        F.round(F.try_divide(F.sum("hit") * 100.0, F.count(F.lit(1))), 2).alias("pct_more_than_5")
    )


def approx_monthly_active(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month from HyperLogLog++ sketches."""
    return (
        txns.where(F.col("txn_date").isNotNull())
        .groupBy(F.date_format("txn_date", "yyyy-MM").alias("mth"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_cus_cnt"))
    )


def transaction_ranges(txns: DataFrame) -> DataFrame:
    """Smallest and largest amount and date, NULLs skipped."""
    return txns.agg(
        F.min("txn_amount").alias("min_txn_amount"),
        F.max("txn_amount").alias("max_txn_amount"),
        F.min("txn_date").alias("min_txn_date"),
        F.max("txn_date").alias("max_txn_date"),
    )


def transaction_types(txns: DataFrame) -> DataFrame:
    """``txn_type, row_cnt`` per exact type value, NULL as its own row."""
    return txns.groupBy("txn_type").agg(F.count(F.lit(1)).alias("row_cnt"))
