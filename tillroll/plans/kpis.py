"""Monthly customer KPIs from the plan change log.

A customer's state at a date is the plan of their last change on or before it;
*active* means that plan is not churn and *paying* means active and not on
trial. Counting states at every month end does not need one row per customer
and month: a change that starts in month ``m`` and is followed by the next
change in month ``n`` is the state at every month end from ``m`` up to (not
including) ``n``. Each change therefore adds +1 at ``m`` and -1 at ``n``; the
signed changes are summed per month (an aggregate with a map-side partial
step) and a running sum over the month spine gives the counts. The spine holds
one row per month, so its window is tiny whatever the customer count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.plans.billing import all_payments, monthly_revenue
from tillroll.plans.subscriptions import CHURN, TRIAL, customer_order, is_plan

RETENTION_DAYS = (7, 30)


def _month(d: Column) -> Column:
    return F.trunc(d, "month")


def _state_changes(log: DataFrame) -> DataFrame:
    """``month, d_active, d_paying, new, churns`` summed per month."""
    nxt = F.lead("start_date").over(customer_order())
    active = ~is_plan(CHURN)
    paying = active & ~is_plan(TRIAL)
    spans = log.select(
        _month(F.col("start_date")).alias("m"),
        _month(nxt).alias("n"),
        active.alias("active"),
        paying.alias("paying"),
        is_plan(TRIAL).alias("trial"),
        is_plan(CHURN).alias("churn"),
    )
    # A state that starts and ends within one month covers no month end.
    covers = F.col("n").isNull() | (F.col("n") > F.col("m"))
    events = spans.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("m").alias("month"),
                    F.when(covers & F.col("active"), 1).otherwise(0).alias("d_active"),
                    F.when(covers & F.col("paying"), 1).otherwise(0).alias("d_paying"),
                    F.col("trial").cast("int").alias("new"),
                    F.col("churn").cast("int").alias("churns"),
                ),
                F.struct(
                    F.col("n").alias("month"),
                    F.when(covers & F.col("active"), -1).otherwise(0).alias("d_active"),
                    F.when(covers & F.col("paying"), -1).otherwise(0).alias("d_paying"),
                    F.lit(0).alias("new"),
                    F.lit(0).alias("churns"),
                ),
            )
        ).alias("e")
    ).where(F.col("e.month").isNotNull())
    return events.groupBy(F.col("e.month").alias("month")).agg(
        F.sum("e.d_active").alias("d_active"),
        F.sum("e.d_paying").alias("d_paying"),
        F.sum("e.new").alias("new"),
        F.sum("e.churns").alias("churns"),
    )


def _spine(log: DataFrame) -> DataFrame:
    """One row per calendar month from the earliest to the latest start month."""
    bounds = log.agg(_month(F.min("start_date")).alias("lo"), _month(F.max("start_date")).alias("hi"))
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def monthly_states(log: DataFrame) -> DataFrame:
    """``month, active, paying, new, churns`` for every month of the log's span."""
    changes = _spine(log).join(_state_changes(log), "month", "left").na.fill(0)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "month",
        F.sum("d_active").over(running).cast("bigint").alias("active"),
        F.sum("d_paying").over(running).cast("bigint").alias("paying"),
        F.col("new").cast("bigint").alias("new"),
        F.col("churns").cast("bigint").alias("churns"),
    )


def customer_base(log: DataFrame) -> DataFrame:
    """``month, active, paying, new``: states at each month's last day, trial starts."""
    return monthly_states(log).select("month", "active", "paying", "new")


def churn_and_growth(log: DataFrame) -> DataFrame:
    """Churns and net change in active customers, over the previous month's active."""
    states = monthly_states(log)
    prev = F.lag("active").over(Window.orderBy("month"))
    with_prev = states.select("month", "active", "churns", prev.alias("prev"))
    ok = F.col("prev").isNotNull() & (F.col("prev") != 0)
    return with_prev.select(
        "month",
        F.when(ok, F.col("churns") * 100.0 / F.col("prev")).alias("churn_pct"),
        F.when(ok, (F.col("active") - F.col("prev")) * 100.0 / F.col("prev")).alias("growth_pct"),
    )


def cohort_retention(log: DataFrame, days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """``cohort, day, eligible, active`` for each monthly sign-up cohort and offset.

    Sign-up is a customer's earliest trial. For offset ``d`` the customer is
    eligible when sign-up + ``d`` is on or before the latest date in the log;
    they are active when the change holding at that date is not churn. The
    change holding at a date is found on the customer's own rows, so no join
    between customers and dates is needed.
    """
    w = customer_order()
    whole = Window.partitionBy("customer_id")
    last_day = log.agg(F.max("start_date")).scalar()
    rows = log.select(
        "plan_name",
        "start_date",
        F.lead("start_date").over(w).alias("next_start"),
        F.min(F.when(is_plan(TRIAL), F.col("start_date"))).over(whole).alias("signup"),
    ).where(F.col("signup").isNotNull())
    probes = rows.select("*", F.explode(F.array(*[F.lit(d) for d in days])).alias("day"))
    target = F.date_add("signup", F.col("day"))
    holding = probes.where(
        (F.col("start_date") <= target)
        & (F.col("next_start").isNull() | (target < F.col("next_start")))
        & (target <= last_day)
    )
    return holding.groupBy(_month(F.col("signup")).alias("cohort"), F.col("day").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(~is_plan(CHURN)).alias("active"),
    )


def cohort_lifetime_value(log: DataFrame) -> DataFrame:
    """``cohort, month_no, cus_cnt, revenue, value_per_customer``: a cohort's payments added up since sign-up.

    Every cohort has a row for each month from its own to the log's last one, months without payments included.
    ``revenue`` holds all payments up to the end of that month, also any from before the sign-up. Payments are
    summed per customer and month before they meet the cohorts, and per cohort and month before they are added up.
    """
    last_month = log.agg(_month(F.max("start_date"))).scalar()
    members = log.where(is_plan(TRIAL)).groupBy("customer_id").agg(_month(F.min("start_date")).alias("cohort"))
    paid = all_payments(log).groupBy("customer_id", _month(F.col("payment_date")).alias("month")).agg(F.sum("amount").alias("amount"))
    month_no = lambda month: F.greatest(F.lit(0), month_index(month) - month_index(F.col("cohort")))
    revenue = paid.join(members, "customer_id").groupBy("cohort", month_no(F.col("month")).alias("month_no")).agg(F.sum("amount").alias("amount"))
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cus_cnt"))
    grid = sizes.select("*", month_no(last_month).alias("last_no")).select("cohort", "cus_cnt", F.explode(F.sequence(F.lit(0), "last_no")).alias("month_no"))
    so_far = F.sum("amount").over(Window.partitionBy("cohort").orderBy("month_no"))
    return grid.join(revenue, ["cohort", "month_no"], "left").select(
        "cohort", "month_no", "cus_cnt", F.coalesce(so_far, F.lit(0)).cast("decimal(18,2)").alias("revenue")
    ).withColumn("value_per_customer", F.col("revenue").cast("double") / F.col("cus_cnt"))


def revenue_per_customer(log: DataFrame) -> DataFrame:
    """``month, revenue, per_active, per_paying`` for every month of the log's span."""
    revenue = monthly_revenue(all_payments(log))
    states = monthly_states(log).join(revenue, "month", "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    return states.select(
        "month",
        rev.alias("revenue"),
        F.when(F.col("active") != 0, rev.cast("double") / F.col("active")).alias("per_active"),
        F.when(F.col("paying") != 0, rev.cast("double") / F.col("paying")).alias("per_paying"),
    )


def tenure_before_churn(log: DataFrame) -> DataFrame:
    """``last_plan, cus_cnt, day_avg``: days from sign-up to first churn by the plan before it."""
    w = customer_order()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = log.select(
        "customer_id",
        "start_date",
        is_plan(CHURN).alias("churn"),
        F.lag("plan_name").over(w).alias("last_plan"),
        F.lag("start_date").over(w).isNotNull().alias("has_prev"),
        F.coalesce(F.sum(is_plan(CHURN).cast("int")).over(before), F.lit(0)).alias("churns_before"),
        F.min("start_date").over(Window.partitionBy("customer_id")).alias("signup"),
    )
    first_churn = rows.where(F.col("churn") & (F.col("churns_before") == 0) & F.col("has_prev"))
    return first_churn.groupBy("last_plan").agg(
        F.count(F.lit(1)).alias("cus_cnt"),
        F.avg(F.datediff("start_date", "signup")).alias("day_avg"),
    )
