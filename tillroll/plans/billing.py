"""Payments from the plan change log, and monthly subscription revenue.

A paid plan bills on its start date and then once per billing period (one
month, or twelve for annual plans), each date one period after the previous
payment with the day clamped to the month end - so a plan started on 31
January pays on 29 February and then 29 March. Billing stops the day before
the customer's next change. An upgrade from basic monthly to pro annual less
than a month after the last basic payment is credited that payment.

Rows are partitioned once by customer: the ``lead`` to the next change, the
explosion into payment dates and the ``lag`` to the previous payment all reuse
that partitioning, so the only other shuffle is the final monthly aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import drifting_series
from tillroll.plans.subscriptions import BASIC_MONTHLY, CHURN, PRO_ANNUAL, TRIAL, customer_order, is_plan

REPORT_YEAR = 2020


def _period_months() -> Column:
    """Billing period in months by plan name; NULL for plans that never bill."""
    name = F.col("plan_name")
    return F.when(name.contains("annual"), F.lit(12)).when(name.contains("monthly"), F.lit(1))


# Plans whose first payment is credited the last basic monthly payment when it
# comes less than a month after it.
CREDITED_UPGRADES = (PRO_ANNUAL,)


def _credited(payments: DataFrame, credited_upgrades: tuple[str, ...] = CREDITED_UPGRADES) -> DataFrame:
    """Apply the upgrade credit and number each customer's payments by date."""
    w = Window.partitionBy("customer_id").orderBy("payment_date", "plan_id")
    prev_name = F.lag("plan_name").over(w)
    prev_date = F.lag("payment_date").over(w)
    prev_amount = F.lag("price").over(w)
    credit = (
        F.col("plan_name").isin(*credited_upgrades)
        & (prev_name == F.lit(BASIC_MONTHLY))
        & (F.col("payment_date") < F.add_months(prev_date, 1))
    )
    amount = F.when(credit, F.col("price") - prev_amount).otherwise(F.col("price"))
    return payments.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "payment_date",
        amount.cast("decimal(18,2)").alias("amount"),
        F.row_number().over(w).cast("int").alias("payment_order"),
    )


def year_payments(
    log: DataFrame,
    year: int = REPORT_YEAR,
    credited_upgrades: tuple[str, ...] = CREDITED_UPGRADES,
    anchored: bool = False,
) -> DataFrame:
    """One row per payment in ``year`` from non-trial changes starting in it.

    Columns ``customer_id, plan_id, plan_name, payment_date, amount, payment_order``.
    Churn ends the previous plan and pays nothing; an annual plan pays once; a
    monthly plan pays until the day before the next change, else 31 December.
    ``credited_upgrades`` names the plans whose payment is credited a recent
    basic monthly payment (pass both pro plans to credit every upgrade from
    basic); ``anchored`` keeps renewal days on the start day instead of letting
    them drift after a short month.
    """
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    rows = log.where(
        ~is_plan(TRIAL) & (F.col("start_date") >= F.lit(start)) & (F.col("start_date") <= F.lit(end))
    )
    rows = rows.withColumn(
        "stop", F.coalesce(F.date_sub(F.lead("start_date").over(customer_order()), 1), F.lit(end))
    )
    stop = F.col("stop")
    dates = (
        F.when(is_plan(CHURN), F.array().cast("array<date>"))
        .when(F.col("plan_name").contains("annual"), F.array(F.col("start_date")))
        .when(F.col("plan_name").contains("monthly"), drifting_series(F.col("start_date"), stop, 1, anchored))
        .otherwise(F.array().cast("array<date>"))
    )
    paid = rows.select(
        "customer_id", "plan_id", "plan_name", "price", F.explode(dates).alias("payment_date")
    )
    return _credited(paid, credited_upgrades)


def all_payments(log: DataFrame) -> DataFrame:
    """Every payment over the whole log; billing runs to the latest start date.

    Churn rows stay visible to ``lead`` so they end the plan before them; annual
    plans renew every twelve months.
    """
    last_day = log.agg(F.max("start_date")).scalar()
    rows = log.where(~is_plan(TRIAL))
    rows = rows.withColumn(
        "stop", F.coalesce(F.date_sub(F.lead("start_date").over(customer_order()), 1), last_day)
    )
    stop = F.col("stop")
    dates = F.when(
        ~is_plan(CHURN) & _period_months().isNotNull(),
        drifting_series(F.col("start_date"), stop, _period_months()),
    ).otherwise(F.array().cast("array<date>"))
    paid = rows.select("customer_id", "plan_id", "plan_name", "price", F.explode(dates).alias("payment_date"))
    return _credited(paid)


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """``month, revenue``: payments summed per calendar month."""
    return payments.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue")
    )


def revenue_growth(log: DataFrame) -> DataFrame:
    """Monthly revenue with the previous paying month's revenue and percent change.

    The window runs over one row per month, so its single partition holds only
    a few hundred rows however large the log is.
    """
    months = monthly_revenue(all_payments(log))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    change = F.round(
        F.try_divide((F.col("revenue") - F.col("prev_month_revenue")).cast("double") * 100.0,
                     F.col("prev_month_revenue").cast("double")),
        2,
    )
    return months.select("month", "revenue", prev.alias("prev_month_revenue")).select(
        "month",
        "revenue",
        "prev_month_revenue",
        F.when(F.col("prev_month_revenue") != 0, change).alias("percentage_change"),
    )
