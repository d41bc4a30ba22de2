"""Bank jobs over ``customer_nodes`` and ``customer_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import allocations, ledger, quality
from tillroll.sources import read_table, write_table
from tillroll.sources.sinks import new_location


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_nodes")


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def quality_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with any NULL column, per bank table."""
    return quality.null_rows(_nodes(spark, data_dir), "customer_nodes").unionByName(
        quality.null_rows(_txns(spark, data_dir), "customer_transactions")
    )


def quality_allocation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest allocation start and end dates, open-interval marker included."""
    return allocations.allocation_ranges(_nodes(spark, data_dir))


def quality_interval_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation intervals whose successor does not start the next day."""
    return allocations.interval_breaks(_nodes(spark, data_dir))


def quality_transaction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest transaction amount and date."""
    return ledger.transaction_ranges(_txns(spark, data_dir))


def quality_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction type values with row counts."""
    return ledger.transaction_types(_txns(spark, data_dir))


def nodes_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes over all allocations."""
    return allocations.unique_nodes(_nodes(spark, data_dir))


def nodes_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes per region."""
    return allocations.nodes_per_region(_nodes(spark, data_dir))


def nodes_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per region."""
    return allocations.customers_per_region(_nodes(spark, data_dir))


def nodes_avg_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days a customer stays on one node before moving to another."""
    return allocations.avg_stay(_nodes(spark, data_dir))


def nodes_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 80th and 95th percentile of days per closed allocation, per region."""
    return allocations.stay_percentiles(_nodes(spark, data_dir))


def nodes_stay_percentiles_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay percentiles per region with consecutive same-node intervals merged into one stay."""
    return allocations.stay_percentiles(_nodes(spark, data_dir), merge_runs=True)


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region stay percentiles from a quantile sketch (rank error 0.0001)."""
    return allocations.approx_stay_percentiles(_nodes(spark, data_dir))


def ledger_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and total amount per type."""
    return ledger.type_totals(_txns(spark, data_dir))


def ledger_avg_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits per customer, count and amount, truncated to whole numbers."""
    return ledger.avg_deposits(_txns(spark, data_dir))


def ledger_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month with 2+ deposits and a purchase or withdrawal."""
    return ledger.monthly_active(_txns(spark, data_dir))


def ledger_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, amount and distinct customers per month and transaction type."""
    return ledger.monthly_flows(_txns(spark, data_dir))


def ledger_balance_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the month-end balance table at ``table`` (a new one by default), one folder per month, and returns it."""
    return store_balances(_txns(spark, data_dir), table or new_location(spark, "balances"))


def store_balances(customer_transactions: DataFrame, path: str) -> DataFrame:
    """Replace the balance table at ``path``; queries on one month read one folder."""
    return write_table(ledger.closing_balances(customer_transactions), path, partition_by=["end_of_mth"])


def ledger_balance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers whose month-end balance ever rose by more than 5%."""
    return ledger.balance_growth(ledger.closing_balances(_txns(spark, data_dir)))


def ledger_monthly_statement(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the account statements at ``table`` (a new one by default), one folder per month, and returns them."""
    return write_table(ledger.monthly_statement(_txns(spark, data_dir)), table or new_location(spark, "statements"), partition_by=["month"])


def ledger_overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a customer's account was overdrawn, with its lowest balance."""
    return ledger.overdraft_periods(_txns(spark, data_dir))


def ledger_node_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, customers and money on each node per month, by the allocation that held on the day."""
    return ledger.node_flows(_txns(spark, data_dir), _nodes(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++, 1% relative error)."""
    return ledger.approx_monthly_active(_txns(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_NODES = "nodes AS (SELECT DISTINCT * FROM customer_nodes)"
_CLOSED = f"{_NODES}, closed AS (SELECT *, end_date - start_date + 1 AS days FROM nodes WHERE end_date <> DATE '9999-12-31')"

_BALANCES = """
t AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS m,
             CASE WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0) ELSE -COALESCE(txn_amount, 0) END AS amt
      FROM customer_transactions WHERE txn_date IS NOT NULL),
tm AS (SELECT customer_id, m, SUM(amt) AS amt FROM t GROUP BY 1, 2),
b AS (SELECT customer_id, MIN(m) AS lo, MAX(m) AS hi FROM t GROUP BY 1),
s AS (SELECT customer_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                      INTERVAL 1 MONTH)) AS DATE) AS m FROM b),
balances AS (
  SELECT s.customer_id, last_day(s.m) AS end_of_mth,
         CAST(SUM(COALESCE(tm.amt, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.m) AS BIGINT) AS closing_balance
  FROM s LEFT JOIN tm ON s.customer_id = tm.customer_id AND s.m = tm.m)"""

QUALITY_NULL_ROWS_SQL = """
SELECT 'customer_nodes' AS table_name, COUNT(*) AS row_cnt,
       COUNT(*) FILTER (customer_id IS NULL OR region_id IS NULL OR region_name IS NULL OR node_id IS NULL
                        OR start_date IS NULL OR end_date IS NULL) AS null_rows
FROM customer_nodes
UNION ALL
SELECT 'customer_transactions', COUNT(*),
       COUNT(*) FILTER (customer_id IS NULL OR txn_date IS NULL OR txn_type IS NULL OR txn_amount IS NULL)
FROM customer_transactions
"""

QUALITY_ALLOCATION_RANGES_SQL = """
SELECT MIN(start_date) AS min_start_date, MAX(start_date) AS max_start_date,
       MIN(end_date) AS min_end_date, MAX(end_date) AS max_end_date FROM customer_nodes
"""

QUALITY_INTERVAL_CONTINUITY_SQL = f"""
WITH {_NODES},
n AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id, region_id ORDER BY start_date, end_date) AS nxt
      FROM nodes)
SELECT COUNT(*) FILTER (nxt IS NOT NULL AND nxt - end_date <> 1) AS break_cnt FROM n
"""

QUALITY_TRANSACTION_RANGES_SQL = """
SELECT MIN(txn_amount) AS min_txn_amount, MAX(txn_amount) AS max_txn_amount,
       MIN(txn_date) AS min_txn_date, MAX(txn_date) AS max_txn_date FROM customer_transactions
"""

QUALITY_TRANSACTION_TYPES_SQL = "SELECT txn_type, COUNT(*) AS row_cnt FROM customer_transactions GROUP BY txn_type"

NODES_UNIQUE_SQL = "SELECT COUNT(DISTINCT node_id) AS unique_node_cnt FROM customer_nodes"

NODES_PER_REGION_SQL = """
SELECT region_id, MAX(region_name) AS region_name, COUNT(DISTINCT node_id) AS unique_node_cnt
FROM customer_nodes GROUP BY region_id
"""

NODES_CUSTOMERS_PER_REGION_SQL = """
SELECT region_id, MAX(region_name) AS region_name, COUNT(DISTINCT customer_id) AS unique_cus_cnt
FROM customer_nodes GROUP BY region_id
"""

NODES_AVG_STAY_SQL = f"""
WITH {_CLOSED},
r AS (SELECT *, lag(node_id) OVER (PARTITION BY customer_id, region_id ORDER BY start_date, end_date, node_id) AS pn
      FROM closed)
SELECT CASE WHEN COUNT(*) FILTER (pn IS NULL OR pn <> node_id) > 0
            THEN CAST(SUM(days) AS DOUBLE) / COUNT(*) FILTER (pn IS NULL OR pn <> node_id) END AS days_avg
FROM r
"""

NODES_STAY_PERCENTILES_SQL = f"""
WITH {_CLOSED},
q AS (SELECT region_id, MAX(region_name) AS region_name,
             quantile_cont(days, [0.5, 0.8, 0.95]) AS q FROM closed GROUP BY region_id)
SELECT region_id, region_name, CAST(q[1] AS DOUBLE) AS median, CAST(q[2] AS DOUBLE) AS p_8,
       CAST(q[3] AS DOUBLE) AS p_95 FROM q
"""

NODES_STAY_PERCENTILES_MERGED_SQL = f"""
WITH {_CLOSED},
m AS (SELECT *, CASE WHEN lag(node_id) OVER w IS NULL OR lag(node_id) OVER w <> node_id THEN 1 ELSE 0 END AS nr
      FROM closed WINDOW w AS (PARTITION BY customer_id, region_id ORDER BY start_date, end_date, node_id)),
r AS (SELECT *, SUM(nr) OVER (PARTITION BY customer_id, region_id ORDER BY start_date, end_date, node_id
                              ROWS UNBOUNDED PRECEDING) AS run FROM m),
s AS (SELECT customer_id, region_id, run, MAX(region_name) AS region_name, SUM(days) AS days FROM r GROUP BY 1, 2, 3),
q AS (SELECT region_id, MAX(region_name) AS region_name, quantile_cont(days, [0.5, 0.8, 0.95]) AS q
      FROM s GROUP BY region_id)
SELECT region_id, region_name, CAST(q[1] AS DOUBLE) AS median, CAST(q[2] AS DOUBLE) AS p_8,
       CAST(q[3] AS DOUBLE) AS p_95 FROM q
"""

LEDGER_TYPE_TOTALS_SQL = """
SELECT txn_type, COUNT(*) AS unique_cnt, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY txn_type
"""

LEDGER_AVG_DEPOSITS_SQL = """
WITH c AS (SELECT COUNT(DISTINCT customer_id) AS c, COUNT(*) FILTER (txn_type = 'deposit') AS n,
                  SUM(txn_amount) FILTER (txn_type = 'deposit') AS amt FROM customer_transactions)
SELECT CASE WHEN c > 0 THEN CAST(trunc(n / c) AS BIGINT) END AS unique_cnt_avg,
       CASE WHEN c > 0 THEN CAST(trunc(amt / c) AS BIGINT) END AS total_amount_avg FROM c
"""

LEDGER_MONTHLY_ACTIVE_SQL = """
WITH m AS (SELECT strftime(txn_date, '%Y-%m') AS mth, customer_id,
                  COUNT(*) FILTER (txn_type = 'deposit') AS dep, COUNT(*) FILTER (txn_type = 'purchase') AS pur,
                  COUNT(*) FILTER (txn_type = 'withdrawal') AS wd
           FROM customer_transactions GROUP BY 1, 2)
SELECT mth, COUNT(*) AS cus_cnt FROM m WHERE dep > 1 AND (pur >= 1 OR wd >= 1) GROUP BY mth
"""

LEDGER_MONTHLY_FLOWS_SQL = """
SELECT strftime(txn_date, '%Y-%m') AS mth, txn_type, COUNT(*) AS txn_cnt,
       CAST(SUM(txn_amount) AS BIGINT) AS total_amount, COUNT(DISTINCT customer_id) AS cus_cnt
FROM customer_transactions GROUP BY 1, 2
"""

LEDGER_BALANCE_TABLE_SQL = f"WITH {_BALANCES} SELECT * FROM balances"

LEDGER_BALANCE_GROWTH_SQL = f"""
WITH {_BALANCES},
g AS (SELECT customer_id, closing_balance AS cur,
             lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY end_of_mth) AS prev FROM balances),
per AS (SELECT customer_id, MAX(CASE WHEN (cur - prev) * 100 > 5 * abs(prev) THEN 1 ELSE 0 END) AS hit
        FROM g GROUP BY customer_id)
SELECT round(100.0 * SUM(hit) / COUNT(*), 2) AS pct_more_than_5 FROM per
"""

_DAILY = """
span AS (SELECT customer_id, date_trunc('month', MIN(txn_date)) AS lo, last_day(MAX(txn_date)) AS hi FROM customer_transactions GROUP BY 1),
days AS (SELECT customer_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM span),
moved AS (SELECT customer_id, txn_date AS d, SUM(COALESCE(txn_amount, 0)) FILTER (txn_type = 'deposit') AS money_in,
                 SUM(COALESCE(txn_amount, 0)) FILTER (txn_type IS DISTINCT FROM 'deposit') AS money_out
          FROM customer_transactions GROUP BY 1, 2),
daily AS (SELECT customer_id, d, COALESCE(money_in, 0) AS money_in, COALESCE(money_out, 0) AS money_out,
                 SUM(COALESCE(money_in, 0) - COALESCE(money_out, 0)) OVER (PARTITION BY customer_id ORDER BY d) AS balance
          FROM days LEFT JOIN moved USING (customer_id, d))"""

LEDGER_MONTHLY_STATEMENT_SQL = f"""
WITH {_DAILY}
SELECT customer_id, CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(arg_min(balance - money_in + money_out, d) AS BIGINT) AS opening_balance,
       CAST(SUM(money_in) AS BIGINT) AS money_in, CAST(SUM(money_out) AS BIGINT) AS money_out,
       CAST(arg_max(balance, d) AS BIGINT) AS closing_balance, CAST(MIN(balance) AS BIGINT) AS lowest_balance,
       AVG(balance) AS avg_balance
FROM daily GROUP BY 1, 2
"""

LEDGER_OVERDRAFT_PERIODS_SQL = f"""
WITH {_DAILY},
below AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS run FROM daily WHERE balance < 0),
last_txn AS (SELECT customer_id, MAX(txn_date) AS last FROM customer_transactions GROUP BY 1)
SELECT customer_id, MIN(d) AS first_day, CASE WHEN MAX(d) >= MAX(last) THEN DATE '9999-12-31' ELSE MAX(d) END AS last_day,
       CAST(MIN(balance) AS BIGINT) AS lowest_balance
FROM below JOIN last_txn USING (customer_id) GROUP BY customer_id, run
"""

LEDGER_NODE_FLOWS_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS id FROM customer_transactions),
placed AS (
  SELECT t.*, n.region_id, n.node_id,
         row_number() OVER (PARTITION BY id ORDER BY n.start_date DESC, n.region_id DESC, n.node_id DESC) AS place
  FROM t LEFT JOIN customer_nodes n ON t.customer_id = n.customer_id AND t.txn_date BETWEEN n.start_date AND n.end_date)
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, region_id, node_id, COUNT(*) AS txn_cnt, COUNT(DISTINCT customer_id) AS cus_cnt,
       CAST(COALESCE(SUM(txn_amount) FILTER (txn_type = 'deposit'), 0) AS BIGINT) AS deposit_amount,
       CAST(COALESCE(SUM(txn_amount) FILTER (txn_type IS DISTINCT FROM 'deposit'), 0) AS BIGINT) AS other_amount
FROM placed WHERE place = 1 GROUP BY 1, 2, 3
"""
