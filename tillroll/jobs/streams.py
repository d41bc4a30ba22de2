"""Streaming jobs run to completion over a data folder.

Each job processes every file available, stops, and returns the final table.
``table`` names the folder that holds the job's output and progress: a job run
again with the same folder resumes where it stopped and reads only new files.
Without it the job starts afresh under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.delivery import (
    INGEST_ORDER_LINES_SQL,
    DELIVERIES_CTE,
    RATINGS_CTE,
)
from tillroll.sources import stream_table
from tillroll.sources.sinks import new_location
from tillroll.streaming import streams


def _run(query) -> None:
    query.awaitTermination()


def stream_ledger_balances(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Running balance per customer kept by a stateful stream over transactions."""
    where = table or new_location(spark, "ledger_stream")
    _run(streams.ledger_balances(stream_table(spark, data_dir, "customer_transactions"), f"{where}/state", f"{where}/checkpoint"))
    return streams.read_ledger_balances(spark, f"{where}/state")


def stream_order_lines(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Ordered pizzas cleaned as they arrive and appended to the lines table."""
    where = table or new_location(spark, "lines_stream")
    _run(streams.order_lines(stream_table(spark, data_dir, "customer_orders"), f"{where}/table", f"{where}/checkpoint"))
    return streams.read_order_lines(spark, f"{where}/table")


def stream_latest_rating(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Latest valid rating per order from the ratings stream."""
    where = table or new_location(spark, "rating_stream")
    _run(streams.latest_rating(stream_table(spark, data_dir, "runner_rating"), f"{where}/state", f"{where}/checkpoint"))
    return streams.read_latest_rating(spark, f"{where}/state")


def stream_delivery_status(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Delivered and cancelled orders per runner from the courier record stream."""
    where = table or new_location(spark, "courier_stream")
    _run(streams.delivery_status(stream_table(spark, data_dir, "runner_orders"), f"{where}/state", f"{where}/checkpoint"))
    return streams.read_delivery_status(spark, f"{where}/state")


def stream_hourly_orders(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Pizzas and distinct orders per hour of order time, late rows included."""
    where = table or new_location(spark, "hourly_stream")
    _run(streams.hourly_orders(stream_table(spark, data_dir, "customer_orders"), f"{where}/table", f"{where}/checkpoint"))
    return streams.read_hourly_orders(spark, f"{where}/table")


def stream_order_tracker(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every order followed from kitchen to courier by matching the streams of pizzas and courier records."""
    where = table or new_location(spark, "order_tracker")
    sources = [stream_table(spark, data_dir, name) for name in ("customer_orders", "runner_orders")]
    for query in streams.order_tracker(*sources, f"{where}/table", f"{where}/checkpoint"):
        _run(query)
    return streams.read_order_tracker(spark, f"{where}/table")


# ---------------------------------------------------------------- DuckDB statements
# A stream's final table equals the batch answer over the whole input.

STREAM_LEDGER_BALANCES_SQL = """
SELECT customer_id,
       CAST(SUM(CASE WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0) ELSE -COALESCE(txn_amount, 0) END)
            AS BIGINT) AS balance,
       COUNT(*) AS txn_cnt, MAX(txn_date) AS last_txn_date
FROM customer_transactions GROUP BY customer_id
"""

STREAM_ORDER_LINES_SQL = INGEST_ORDER_LINES_SQL

STREAM_LATEST_RATING_SQL = f"""
WITH {RATINGS_CTE}
SELECT order_id, rating_id, rating, rating_time FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rating_time DESC, rating_id DESC) AS rn FROM vr) WHERE rn = 1
"""

STREAM_DELIVERY_STATUS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id, COUNT(*) FILTER (cancellation IS NULL) AS delivered_cnt,
       COUNT(*) FILTER (cancellation IS NOT NULL) AS cancelled_cnt
FROM deliveries GROUP BY runner_id
"""

STREAM_HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, COUNT(*) AS pizza_cnt,
       COUNT(DISTINCT order_id) AS order_cnt
FROM customer_orders GROUP BY 1
"""

STREAM_ORDER_TRACKER_SQL = f"""
WITH {DELIVERIES_CTE},
kitchen AS (SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS pizza_cnt FROM customer_orders GROUP BY order_id)
SELECT order_id, order_time, COALESCE(pizza_cnt, 0) AS pizza_cnt, runner_id, pickup_time,
       CASE WHEN cancellation IS NOT NULL THEN 'cancelled' WHEN pickup_time IS NOT NULL THEN 'picked up'
            WHEN d.order_id IS NOT NULL THEN 'assigned' ELSE 'waiting' END AS status
FROM kitchen FULL JOIN deliveries d USING (order_id)
"""
