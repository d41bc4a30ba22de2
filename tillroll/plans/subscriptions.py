"""Subscription analyses over the plan change log.

The log holds one row per plan change: a plan holds from its ``start_date``
until the customer's next row. Rows with a NULL plan or date are ignored and
repeated rows count once. A customer's rows are ordered by ``start_date``, then
``plan_id`` (two changes on one day keep a fixed order).

``change_log`` de-duplicates with an aggregate, which drops exported repeats
map-side before any shuffle. Per-customer windows then see at most one row per
plan and day, so their groups stay small even for a customer with a huge share
of raw rows. Plan kinds are recognised by name from ``plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import latest_per_key, pct

# Plan names with a meaning of their own.
TRIAL = "trial"
BASIC_MONTHLY = "basic monthly"
PRO_MONTHLY = "pro monthly"
PRO_ANNUAL = "pro annual"
CHURN = "churn"

REPORT_YEAR = 2020
SNAPSHOT_DATE = dt.date(2020, 12, 31)
TRIAL_DAYS = 7
BUCKET_DAYS = 30
#: The last day of a period that is still open.
OPEN_END = dt.date(9999, 12, 31)


def change_log(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """``customer_id, plan_id, start_date, plan_name, price``: the cleaned log."""
    rows = (
        subscriptions.where(F.col("plan_id").isNotNull() & F.col("start_date").isNotNull())
        .select("customer_id", "plan_id", "start_date")
        .distinct()
    )
    return rows.join(plans.select("plan_id", "plan_name", "price"), "plan_id", "left").select(
        "customer_id", "plan_id", "start_date", "plan_name", "price"
    )


def customer_order() -> Window:
    """A customer's changes by start date, then plan id."""
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def is_plan(name: str) -> Column:
    """True when the row's plan is ``name``; false (never NULL) for unknown plans."""
    return F.col("plan_name").eqNullSafe(F.lit(name))


def _year_range(year: int) -> Column:
    """start_date within the year, written as a range the Parquet reader can use."""
    d = F.col("start_date")
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def journey(log: DataFrame, customer_ids: list[int] | None = None) -> DataFrame:
    """Every row with ``date_diff``, days since the customer's previous row.

    ``customer_ids`` restricts the history to a sample of customers; the filter
    reaches the scan, so only their rows are read.
    """
    if customer_ids is not None:
        log = log.where(F.col("customer_id").isin(*customer_ids))
    prev = F.lag("start_date").over(customer_order())
    return log.select(
        "customer_id", "plan_id", "plan_name", "start_date", F.datediff("start_date", prev).alias("date_diff")
    )


def customer_count(subscriptions: DataFrame) -> DataFrame:
    """Distinct customers over all raw rows, whatever their plan or dates."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("cus_cnt"))


def monthly_trials(log: DataFrame) -> DataFrame:
    """``start_month, distribution``: trial starts (plan 0) per calendar month."""
    return (
        log.where(F.col("plan_id") == 0)
        .groupBy(F.trunc("start_date", "month").alias("start_month"))
        .agg(F.count(F.lit(1)).alias("distribution"))
    )


def events_after_year(log: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """``plan_id, plan_name, no_events`` dated on or after 1 January of ``year + 1``."""
    return (
        log.where(F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1)))
        .groupBy("plan_id", "plan_name")
        .agg(F.count(F.lit(1)).alias("no_events"))
    )


def churn_rate(log: DataFrame) -> DataFrame:
    """``churn_cnt, churn_pct``: customers with a churn row and their share."""
    counts = log.agg(
        F.count_distinct(F.when(is_plan(CHURN), F.col("customer_id"))).alias("churn_cnt"),
        F.count_distinct("customer_id").alias("_all"),
    )
    return counts.select("churn_cnt", pct(F.col("churn_cnt"), F.col("_all"), 1).alias("churn_pct"))


def churn_after_trial(log: DataFrame, trial_days: int = TRIAL_DAYS, digits: int = 1) -> DataFrame:
    """Churn rows whose previous row is a trial begun exactly ``trial_days`` earlier."""
    w = customer_order()
    marked = log.select(
        "customer_id",
        "plan_name",
        (
            is_plan(CHURN)
            & (F.lag("plan_name").over(w) == F.lit(TRIAL))
            & (F.datediff("start_date", F.lag("start_date").over(w)) == trial_days)
        ).alias("hit"),
    )
    counts = marked.agg(
        F.count_if("hit").alias("churn_cnt"),
        F.count_distinct("customer_id").alias("_all"),
        F.count_distinct(F.when(is_plan(CHURN), F.col("customer_id"))).alias("_churned"),
    )
    return counts.select(
        "churn_cnt",
        pct(F.col("churn_cnt"), F.col("_all"), digits).alias("churn_pct_to_all_cus"),
        pct(F.col("churn_cnt"), F.col("_churned"), digits).alias("churn_pct_to_all_churn"),
    )


def _with_totals(counts: DataFrame, count: str, out: str) -> DataFrame:
    """Add ``out``, each row's share of the column total, as a scalar subquery."""
    total = counts.agg(F.sum(count)).scalar()
    return counts.withColumn(out, pct(F.col(count), total, 1))


def post_trial_plans(log: DataFrame) -> DataFrame:
    """``plan_id, plan_name, cus_plan_cnt, cus_plan_pct`` of rows that follow a trial."""
    marked = log.withColumn("_prev", F.lag("plan_name").over(customer_order()))
    after = marked.where(F.col("_prev") == F.lit(TRIAL))
    counts = after.groupBy("plan_id", "plan_name").agg(F.count(F.lit(1)).alias("cus_plan_cnt"))
    return _with_totals(counts, "cus_plan_cnt", "cus_plan_pct")


def plan_snapshot(log: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Each customer's plan as of ``as_of``, counted per plan with shares."""
    seen = log.where(F.col("start_date") <= F.lit(as_of)).select("customer_id", "start_date", "plan_id", "plan_name")
    current = latest_per_key(seen, ["customer_id"], ["start_date", "plan_id"])
    counts = current.groupBy("plan_id", "plan_name").agg(F.count(F.lit(1)).alias("cus_cnt"))
    return _with_totals(counts, "cus_cnt", "cus_pct")


def annual_upgrades(log: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """``plan_id, plan_name, cus_cnt``: distinct customers starting an annual plan in ``year``."""
    return (
        log.where(F.col("plan_name").contains("annual") & _year_range(year))
        .groupBy("plan_id", "plan_name")
        .agg(F.count_distinct("customer_id").alias("cus_cnt"))
    )


def days_to_annual_per_customer(log: DataFrame) -> DataFrame:
    """``customer_id, days`` from the earliest trial to the first pro annual start.

    Only trials on or before the annual start count. The earliest trial is on or
    before it exactly when any trial is, so one aggregate per customer suffices.
    """
    firsts = log.groupBy("customer_id").agg(
        F.min(F.when(is_plan(PRO_ANNUAL), F.col("start_date"))).alias("a"),
        F.min(F.when(is_plan(TRIAL), F.col("start_date"))).alias("t"),
    )
    return firsts.where(F.col("t") <= F.col("a")).select("customer_id", F.datediff("a", "t").alias("days"))


def days_to_annual(log: DataFrame) -> DataFrame:
    """``day_avg``: mean days from trial to first pro annual start, rounded."""
    days = days_to_annual_per_customer(log)
    return days.agg(F.round(F.avg("days")).cast("bigint").alias("day_avg"))


def days_to_annual_buckets(log: DataFrame, width: int = BUCKET_DAYS) -> DataFrame:
    """Right-closed buckets of ``width`` days: '0-30 days', '31-60 days', ..."""
    days = days_to_annual_per_customer(log)
    i = (F.greatest(F.col("days") - 1, F.lit(0)) / width).cast("int")
    label = F.when(i == 0, F.lit(f"0-{width} days")).otherwise(
        F.concat((i * width + 1).cast("string"), F.lit("-"), (i * width + width).cast("string"), F.lit(" days"))
    )
    return days.groupBy(label.alias("day_period")).agg(
        F.count(F.lit(1)).alias("cus_cnt"), F.round(F.avg("days")).cast("bigint").alias("day_avg")
    )


def downgrades(log: DataFrame, year: int = REPORT_YEAR, distinct_customers: bool = False) -> DataFrame:
    """Pairs of a basic monthly start in ``year`` and an earlier pro monthly start.

    Each basic row counts the customer's pro monthly rows with a strictly
    earlier date through a running sum over a date range, so pairs are counted
    without being produced. With ``distinct_customers`` the result counts
    customers with at least one such pair instead.
    """
    earlier = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("start_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    pro_before = F.sum(is_plan(PRO_MONTHLY).cast("int")).over(earlier)
    marked = log.select(
        "customer_id",
        (is_plan(BASIC_MONTHLY) & _year_range(year)).alias("is_basic"),
        pro_before.alias("pro_before"),
    )
    if distinct_customers:
        hit = F.col("is_basic") & (F.col("pro_before") > 0)
        return marked.agg(F.count_distinct(F.when(hit, F.col("customer_id"))).alias("cus_cnt"))
    return marked.agg(
        F.coalesce(F.sum(F.when(F.col("is_basic"), F.col("pro_before"))), F.lit(0)).cast("bigint").alias("cus_cnt")
    )


def plan_transitions(log: DataFrame) -> DataFrame:
    """How customers move between plans, for retention analysis.

    ``from_plan_id, from_plan_name, to_plan_id, to_plan_name, transitions,
    avg_days``: every pair of consecutive changes of one customer, counted,
    with the mean days spent on the earlier plan.
    """
    w = customer_order()
    steps = log.select(
        F.col("plan_id").alias("from_plan_id"),
        F.col("plan_name").alias("from_plan_name"),
        F.lead("plan_id").over(w).alias("to_plan_id"),
        F.lead("plan_name").over(w).alias("to_plan_name"),
        F.datediff(F.lead("start_date").over(w), F.col("start_date")).alias("days"),
    ).where(F.col("to_plan_id").isNotNull())
    return steps.groupBy("from_plan_id", "from_plan_name", "to_plan_id", "to_plan_name").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("days").alias("avg_days")
    )


def current_plan(log: DataFrame) -> DataFrame:
    """``customer_id, plan_id, plan_name, start_date``: the latest row per customer."""
    latest = latest_per_key(
        log.select("customer_id", "start_date", "plan_id", "plan_name"), ["customer_id"], ["start_date", "plan_id"]
    )
    return latest.select("customer_id", "plan_id", "plan_name", "start_date")


def plan_periods(subscriptions: DataFrame) -> DataFrame:
    """``customer_id, plan_id, valid_from, valid_to``: each change as the period until the customer's next one.

    Of several changes on one day the highest plan counts. Periods without a next change end on 9999-12-31.
    """
    changes = subscriptions.where(F.col("plan_id").isNotNull() & F.col("start_date").isNotNull())
    days = changes.groupBy("customer_id", F.col("start_date").alias("valid_from")).agg(F.max("plan_id").alias("plan_id"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return days.select("customer_id", "plan_id", "valid_from", F.coalesce(F.date_sub(following, 1), F.lit(OPEN_END)).alias("valid_to"))
