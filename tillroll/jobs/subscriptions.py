"""Subscription, billing and KPI jobs over ``subscriptions`` and ``plans``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from tillroll.operators import gap_free_key, latest_per_key
from tillroll.plans import billing, kpis, subscriptions
from tillroll.sources import append_changes, merge_by_key, read_appended, read_latest, read_table, write_table
from tillroll.sources.sinks import last_batch, new_location, with_batch


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriptions.change_log(
        read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "plans")
    )


def subs_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's plan history with days since the previous change."""
    return subscriptions.journey(_log(spark, data_dir))


def subs_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers ever seen in the change log."""
    return subscriptions.customer_count(read_table(spark, data_dir, "subscriptions"))


def subs_monthly_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial starts per calendar month."""
    return subscriptions.monthly_trials(_log(spark, data_dir))


def subs_events_after_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan changes per plan dated after the report year."""
    return subscriptions.events_after_year(_log(spark, data_dir))


def subs_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ever churned and their share of all customers."""
    return subscriptions.churn_rate(_log(spark, data_dir))


def subs_churn_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who churned right after a seven-day trial, with shares."""
    return subscriptions.churn_after_trial(_log(spark, data_dir))


def subs_post_trial_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which plan follows a trial, with each plan's share."""
    return subscriptions.post_trial_plans(_log(spark, data_dir))


def subs_plan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per plan as of 31 December 2020, with shares."""
    return subscriptions.plan_snapshot(_log(spark, data_dir))


def subs_annual_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers starting an annual plan during the report year."""
    return subscriptions.annual_upgrades(_log(spark, data_dir))


def subs_days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from the trial to the first pro annual plan."""
    return subscriptions.days_to_annual(_log(spark, data_dir))


def subs_days_to_annual_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the trial to the first pro annual plan in 30-day buckets."""
    return subscriptions.days_to_annual_buckets(_log(spark, data_dir))


def subs_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a basic monthly start in the year and an earlier pro monthly start."""
    return subscriptions.downgrades(_log(spark, data_dir))


def subs_downgrade_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with a basic monthly start in the year after a pro monthly start."""
    return subscriptions.downgrades(_log(spark, data_dir), distinct_customers=True)


def subs_plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves from each plan to each next plan, with mean days on the earlier plan."""
    return subscriptions.plan_transitions(_log(spark, data_dir))


def subscriptions_current_plan(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merges each customer's current plan into the state table at ``table`` (a new one by default) and returns it."""
    state = table or new_location(spark, "customer_plan")
    return merge_by_key(subscriptions.current_plan(_log(spark, data_dir)), state, ["customer_id"])


def billing_payments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the payments table for the report year and returns it."""
    return write_table(billing.year_payments(_log(spark, data_dir)), new_location(spark, "payments"))


def billing_payments_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report year's payments with renewals anchored to the start day (31 Jan, 29 Feb, 31 Mar)."""
    return billing.year_payments(_log(spark, data_dir), anchored=True)


def payments_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers the report year's payments 1, 2, ... by date, customer and order."""
    keyed = gap_free_key(
        billing.year_payments(_log(spark, data_dir)),
        ["payment_date", "customer_id", "payment_order"],
        "payment_id",
    )
    return keyed.select("payment_id", "customer_id", "payment_order")


PERIOD_SCHEMA = StructType(
    [
        StructField("period_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("plan_id", IntegerType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ]
)


def load_plan_history(changes: DataFrame, table: str, month: dt.date) -> None:
    """Load the plan changes of one calendar month into the history table at ``table``.

    New periods get keys that go on from the largest one stored, in the order of customer and day. Periods that
    they replace are written again with their last day; stored rows are never rewritten, and readers take the
    newest row per key. Months are loaded in order. A month that is stored already is left alone, so a repeated
    load gives out no key twice.
    """
    spark, batch = changes.sparkSession, month.year * 12 + month.month
    if last_batch(spark, table) >= batch:
        return
    stored = read_appended(spark, table, with_batch(PERIOD_SCHEMA))
    largest = stored.agg(F.max("period_id")).first()[0] or 0
    in_month = changes.where((F.col("start_date") >= F.lit(month)) & (F.col("start_date") <= F.last_day(F.lit(month))))
    added = gap_free_key(subscriptions.plan_periods(in_month), ["customer_id", "valid_from"], "period_id", after=largest)
    first = added.groupBy("customer_id").agg(F.min("valid_from").alias("next_from"))
    # A customer's open period is the latest of those ever stored as open.
    opened = stored.where(F.col("valid_to") == F.lit(subscriptions.OPEN_END)).join(first, "customer_id")
    ended = latest_per_key(opened, ["customer_id"], ["valid_from"]).withColumn("valid_to", F.date_sub("next_from", 1))
    names = PERIOD_SCHEMA.fieldNames()
    append_changes(added.select(*names).unionByName(ended.select(*names)), table, batch)


def subs_plan_history_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every customer's plans as validity periods with lasting keys, loaded month by month into ``table``, a new one by default."""
    changes, table = read_table(spark, data_dir, "subscriptions"), table or new_location(spark, "plan_history")
    months = changes.where("plan_id is not null and start_date is not null").select(F.trunc("start_date", "month").alias("m")).distinct()
    for row in months.orderBy("m").collect():  # one row per month
        load_plan_history(changes, table, row.m)
    return read_latest(spark, table, ["period_id"], PERIOD_SCHEMA)


def billing_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly subscription revenue over all history with the change from the previous paying month."""
    return billing.revenue_growth(_log(spark, data_dir))


def kpi_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, paying and new customers per month."""
    return kpis.customer_base(_log(spark, data_dir))


def kpi_churn_and_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn rate and net growth relative to the previous month's active customers."""
    return kpis.churn_and_growth(_log(spark, data_dir))


def kpi_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort still active 7 and 30 days after sign-up."""
    return kpis.cohort_retention(_log(spark, data_dir))


def kpi_cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per signed-up customer of each monthly cohort, added up month by month since sign-up."""
    return kpis.cohort_lifetime_value(_log(spark, data_dir))


def kpi_revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per active and per paying customer."""
    return kpis.revenue_per_customer(_log(spark, data_dir))


def kpi_tenure_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from sign-up to churn by the plan held just before churning."""
    return kpis.tenure_before_churn(_log(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_LOG = """
log AS (
  SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name, p.price
  FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
        WHERE plan_id IS NOT NULL AND start_date IS NOT NULL) s
  LEFT JOIN plans p ON s.plan_id = p.plan_id)"""

_W = "(PARTITION BY customer_id ORDER BY start_date, plan_id)"


def _credit(payments: str) -> str:
    return f"""
credited AS (
  SELECT *, lag(plan_name) OVER w AS pn, lag(payment_date) OVER w AS pd, lag(price) OVER w AS pp,
         row_number() OVER w AS rn
  FROM {payments} WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date, plan_id)),
paid AS (
  SELECT customer_id, plan_id, plan_name, payment_date,
         CAST(CASE WHEN plan_name = 'pro annual' AND pn = 'basic monthly'
                        AND payment_date < pd + INTERVAL 1 MONTH THEN price - pp ELSE price END
              AS DECIMAL(18,2)) AS amount,
         CAST(rn AS INTEGER) AS payment_order
  FROM credited)"""


_YEAR_PAYMENTS = f"""
{_LOG},
k AS (SELECT *, lead(start_date) OVER {_W} AS nxt FROM log
      WHERE plan_name IS DISTINCT FROM 'trial' AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'),
raw_paid AS (
  SELECT customer_id, plan_id, plan_name, price, start_date AS payment_date FROM k WHERE plan_name LIKE '%annual%'
  UNION ALL
  SELECT customer_id, plan_id, plan_name, price,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
                                     CAST(COALESCE(nxt - 1, DATE '2020-12-31') AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE)
  FROM k WHERE plan_name LIKE '%monthly%'),
{_credit('raw_paid')}"""

_YEAR_PAYMENTS_ANCHORED = f"""
{_LOG},
k AS (SELECT *, lead(start_date) OVER {_W} AS nxt FROM log
      WHERE plan_name IS DISTINCT FROM 'trial' AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'),
raw_paid AS (
  SELECT customer_id, plan_id, plan_name, price, start_date AS payment_date FROM k WHERE plan_name LIKE '%annual%'
  UNION ALL
  SELECT customer_id, plan_id, plan_name, price, payment_date FROM (
    SELECT customer_id, plan_id, plan_name, price,
           CAST(start_date + to_months(CAST(unnest(range(0, 13)) AS INTEGER)) AS DATE) AS payment_date,
           COALESCE(nxt - 1, DATE '2020-12-31') AS stop
    FROM k WHERE plan_name LIKE '%monthly%') x
  WHERE payment_date <= stop),
{_credit('raw_paid')}"""

_ALL_PAYMENTS = f"""
{_LOG},
mx AS (SELECT MAX(start_date) AS m FROM log),
k AS (SELECT *, lead(start_date) OVER {_W} AS nxt FROM log WHERE plan_name IS DISTINCT FROM 'trial'),
raw_paid AS (
  SELECT customer_id, plan_id, plan_name, price,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
                                     CAST(COALESCE(nxt - 1, (SELECT m FROM mx)) AS TIMESTAMP),
                                     CASE WHEN plan_name LIKE '%annual%' THEN INTERVAL 12 MONTH
                                          ELSE INTERVAL 1 MONTH END)) AS DATE) AS payment_date
  FROM k WHERE plan_name IS DISTINCT FROM 'churn' AND (plan_name LIKE '%annual%' OR plan_name LIKE '%monthly%')),
{_credit('raw_paid')},
revenue AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
                   CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue FROM paid GROUP BY 1)"""

_STATES = f"""
{_LOG},
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(start_date)),
                                              date_trunc('month', MAX(start_date)), INTERVAL 1 MONTH)) AS DATE)
                  AS month FROM log),
at_end AS (
  SELECT m.month, l.customer_id, l.plan_name,
         row_number() OVER (PARTITION BY m.month, l.customer_id ORDER BY l.start_date DESC, l.plan_id DESC) AS rn
  FROM months m JOIN log l ON l.start_date <= last_day(m.month)),
states AS (
  SELECT m.month,
         COUNT(a.customer_id) FILTER (a.plan_name IS DISTINCT FROM 'churn') AS active,
         COUNT(a.customer_id) FILTER (a.plan_name IS DISTINCT FROM 'churn'
                                      AND a.plan_name IS DISTINCT FROM 'trial') AS paying,
         (SELECT COUNT(*) FROM log t WHERE t.plan_name = 'trial'
            AND date_trunc('month', t.start_date) = m.month) AS new,
         (SELECT COUNT(*) FROM log t WHERE t.plan_name = 'churn'
            AND date_trunc('month', t.start_date) = m.month) AS churns
  FROM months m LEFT JOIN at_end a ON a.month = m.month AND a.rn = 1
  GROUP BY m.month)"""

SUBS_JOURNEY_SQL = f"""
WITH {_LOG}
SELECT customer_id, plan_id, plan_name, start_date,
       CAST(start_date - lag(start_date) OVER {_W} AS INTEGER) AS date_diff
FROM log
"""

SUBS_CUSTOMER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_id) AS cus_cnt FROM subscriptions"

SUBS_MONTHLY_TRIALS_SQL = f"""
WITH {_LOG}
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, COUNT(*) AS distribution
FROM log WHERE plan_id = 0 GROUP BY 1
"""

SUBS_EVENTS_AFTER_YEAR_SQL = f"""
WITH {_LOG}
SELECT plan_id, plan_name, COUNT(*) AS no_events FROM log
WHERE start_date >= DATE '2021-01-01' GROUP BY plan_id, plan_name
"""

SUBS_CHURN_RATE_SQL = f"""
WITH {_LOG},
c AS (SELECT COUNT(DISTINCT customer_id) FILTER (plan_name = 'churn') AS churn_cnt,
             COUNT(DISTINCT customer_id) AS n FROM log)
SELECT churn_cnt, round(100.0 * churn_cnt / n, 1) AS churn_pct FROM c
"""

SUBS_CHURN_AFTER_TRIAL_SQL = f"""
WITH {_LOG},
m AS (SELECT *, lag(plan_name) OVER {_W} AS pp, lag(start_date) OVER {_W} AS ps FROM log),
c AS (SELECT COUNT(*) FILTER (plan_name = 'churn' AND pp = 'trial' AND start_date - ps = 7) AS churn_cnt,
             COUNT(DISTINCT customer_id) AS n,
             COUNT(DISTINCT customer_id) FILTER (plan_name = 'churn') AS nc FROM m)
SELECT churn_cnt, round(100.0 * churn_cnt / n, 1) AS churn_pct_to_all_cus,
       CASE WHEN nc > 0 THEN round(100.0 * churn_cnt / nc, 1) END AS churn_pct_to_all_churn FROM c
"""

SUBS_POST_TRIAL_PLANS_SQL = f"""
WITH {_LOG},
m AS (SELECT *, lag(plan_name) OVER {_W} AS pp FROM log),
c AS (SELECT plan_id, plan_name, COUNT(*) AS cus_plan_cnt FROM m WHERE pp = 'trial' GROUP BY 1, 2)
SELECT plan_id, plan_name, cus_plan_cnt,
       round(100.0 * cus_plan_cnt / SUM(cus_plan_cnt) OVER (), 1) AS cus_plan_pct FROM c
"""

SUBS_PLAN_SNAPSHOT_SQL = f"""
WITH {_LOG},
m AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
      FROM log WHERE start_date <= DATE '2020-12-31'),
c AS (SELECT plan_id, plan_name, COUNT(*) AS cus_cnt FROM m WHERE rn = 1 GROUP BY 1, 2)
SELECT plan_id, plan_name, cus_cnt, round(100.0 * cus_cnt / SUM(cus_cnt) OVER (), 1) AS cus_pct FROM c
"""

SUBS_ANNUAL_UPGRADES_SQL = f"""
WITH {_LOG}
SELECT plan_id, plan_name, COUNT(DISTINCT customer_id) AS cus_cnt FROM log
WHERE plan_name LIKE '%annual%' AND year(start_date) = 2020 GROUP BY plan_id, plan_name
"""

_DAYS = f"""
{_LOG},
a AS (SELECT customer_id, MIN(start_date) AS a FROM log WHERE plan_name = 'pro annual' GROUP BY 1),
t AS (SELECT l.customer_id, MIN(l.start_date) AS t FROM log l JOIN a ON l.customer_id = a.customer_id
      WHERE l.plan_name = 'trial' AND l.start_date <= a.a GROUP BY 1),
days AS (SELECT a.customer_id, a.a - t.t AS days FROM a JOIN t ON a.customer_id = t.customer_id)"""

SUBS_DAYS_TO_ANNUAL_SQL = f"""
WITH {_DAYS}
SELECT CAST(round(AVG(days)) AS BIGINT) AS day_avg FROM days
"""

SUBS_DAYS_TO_ANNUAL_BUCKETS_SQL = f"""
WITH {_DAYS},
b AS (SELECT days, CAST(trunc(greatest(days - 1, 0) / 30.0) AS BIGINT) AS i FROM days)
SELECT CASE WHEN i = 0 THEN '0-30 days' ELSE CAST(i * 30 + 1 AS VARCHAR) || '-' || CAST(i * 30 + 30 AS VARCHAR)
       || ' days' END AS day_period, COUNT(*) AS cus_cnt, CAST(round(AVG(days)) AS BIGINT) AS day_avg
FROM b GROUP BY 1
"""

SUBS_DOWNGRADES_SQL = f"""
WITH {_LOG}
SELECT COUNT(*) AS cus_cnt
FROM log b JOIN log p ON b.customer_id = p.customer_id AND p.start_date < b.start_date
WHERE b.plan_name = 'basic monthly' AND year(b.start_date) = 2020 AND p.plan_name = 'pro monthly'
"""

SUBS_DOWNGRADE_CUSTOMERS_SQL = f"""
WITH {_LOG}
SELECT COUNT(DISTINCT b.customer_id) AS cus_cnt
FROM log b JOIN log p ON b.customer_id = p.customer_id AND p.start_date < b.start_date
WHERE b.plan_name = 'basic monthly' AND year(b.start_date) = 2020 AND p.plan_name = 'pro monthly'
"""

SUBS_PLAN_TRANSITIONS_SQL = f"""
WITH {_LOG},
s AS (SELECT plan_id AS from_plan_id, plan_name AS from_plan_name,
             lead(plan_id) OVER {_W} AS to_plan_id, lead(plan_name) OVER {_W} AS to_plan_name,
             CAST(lead(start_date) OVER {_W} - start_date AS INTEGER) AS days FROM log)
SELECT from_plan_id, from_plan_name, to_plan_id, to_plan_name, COUNT(*) AS transitions, AVG(days) AS avg_days
FROM s WHERE to_plan_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

SUBSCRIPTIONS_CURRENT_PLAN_SQL = f"""
WITH {_LOG},
m AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM log)
SELECT customer_id, plan_id, plan_name, start_date FROM m WHERE rn = 1
"""

BILLING_PAYMENTS_TABLE_SQL = f"WITH {_YEAR_PAYMENTS} SELECT * FROM paid"

BILLING_PAYMENTS_ANCHORED_SQL = f"WITH {_YEAR_PAYMENTS_ANCHORED} SELECT * FROM paid"

PAYMENTS_SURROGATE_KEY_SQL = f"""
WITH {_YEAR_PAYMENTS}
SELECT row_number() OVER (ORDER BY payment_date, customer_id, payment_order) AS payment_id,
       customer_id, payment_order FROM paid
"""

BILLING_REVENUE_GROWTH_SQL = f"""
WITH {_ALL_PAYMENTS},
g AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM revenue)
SELECT month, revenue, prev_month_revenue,
       CASE WHEN prev_month_revenue <> 0 THEN round(100.0 * CAST(revenue - prev_month_revenue AS DOUBLE)
            / CAST(prev_month_revenue AS DOUBLE), 2) END AS percentage_change
FROM g
"""

KPI_CUSTOMER_BASE_SQL = f"WITH {_STATES} SELECT month, active, paying, new FROM states"

KPI_CHURN_AND_GROWTH_SQL = f"""
WITH {_STATES},
g AS (SELECT month, active, churns, lag(active) OVER (ORDER BY month) AS prev FROM states)
SELECT month,
       CASE WHEN prev <> 0 THEN churns * 100.0 / prev END AS churn_pct,
       CASE WHEN prev <> 0 THEN (active - prev) * 100.0 / prev END AS growth_pct
FROM g
"""

KPI_COHORT_RETENTION_SQL = f"""
WITH {_LOG},
mx AS (SELECT MAX(start_date) AS m FROM log),
su AS (SELECT customer_id, MIN(start_date) AS signup FROM log WHERE plan_name = 'trial' GROUP BY 1),
probe AS (SELECT su.customer_id, su.signup, d.day, CAST(su.signup + d.day AS DATE) AS target
          FROM su CROSS JOIN (SELECT unnest([7, 30]) AS day) d
          WHERE su.signup + d.day <= (SELECT m FROM mx)),
st AS (SELECT p.*, l.plan_name,
              row_number() OVER (PARTITION BY p.customer_id, p.day ORDER BY l.start_date DESC, l.plan_id DESC) AS rn
       FROM probe p JOIN log l ON l.customer_id = p.customer_id AND l.start_date <= p.target)
SELECT CAST(date_trunc('month', signup) AS DATE) AS cohort, CAST(day AS INTEGER) AS day,
       COUNT(*) AS eligible, COUNT(*) FILTER (plan_name IS DISTINCT FROM 'churn') AS active
FROM st WHERE rn = 1 GROUP BY 1, 2
"""

KPI_REVENUE_PER_CUSTOMER_SQL = f"""
WITH {_ALL_PAYMENTS},
{_STATES.replace(_LOG + ",", "", 1)}
SELECT s.month, CAST(COALESCE(r.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN s.active <> 0 THEN CAST(COALESCE(r.revenue, 0) AS DOUBLE) / s.active END AS per_active,
       CASE WHEN s.paying <> 0 THEN CAST(COALESCE(r.revenue, 0) AS DOUBLE) / s.paying END AS per_paying
FROM states s LEFT JOIN revenue r ON s.month = r.month
"""

KPI_TENURE_BEFORE_CHURN_SQL = f"""
WITH {_LOG},
n AS (SELECT *, row_number() OVER {_W} AS pos, lag(plan_name) OVER {_W} AS last_plan,
             MIN(start_date) OVER (PARTITION BY customer_id) AS signup FROM log),
fc AS (SELECT customer_id, MIN(pos) AS pos FROM n WHERE plan_name = 'churn' GROUP BY 1)
SELECT n.last_plan, COUNT(*) AS cus_cnt, AVG(n.start_date - n.signup) AS day_avg
FROM n JOIN fc ON n.customer_id = fc.customer_id AND n.pos = fc.pos
WHERE n.pos > 1 GROUP BY n.last_plan
"""

SUBS_PLAN_HISTORY_TABLE_SQL = """
WITH d AS (SELECT customer_id, start_date AS valid_from, MAX(plan_id) AS plan_id FROM subscriptions
           WHERE plan_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY date_trunc('month', valid_from), customer_id, valid_from) AS period_id, customer_id, plan_id, valid_from,
       COALESCE(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - 1, DATE '9999-12-31') AS valid_to
FROM d
"""

KPI_COHORT_LIFETIME_VALUE_SQL = f"""
WITH {_ALL_PAYMENTS},
members AS (SELECT customer_id, date_trunc('month', MIN(start_date)) AS cohort FROM log WHERE plan_name = 'trial' GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS cus_cnt FROM members GROUP BY 1),
grid AS (SELECT cohort, cus_cnt, CAST(unnest(range(0, date_diff('month', cohort, (SELECT m FROM mx)) + 1)) AS INTEGER) AS month_no FROM sizes)
SELECT CAST(cohort AS DATE) AS cohort, month_no, cus_cnt, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(revenue AS DOUBLE) / cus_cnt AS value_per_customer
FROM (SELECT g.*, COALESCE((SELECT SUM(amount) FROM paid JOIN members USING (customer_id)
                            WHERE members.cohort = g.cohort AND payment_date < g.cohort + to_months(g.month_no + 1)), 0) AS revenue FROM grid g)
"""
