"""Streaming jobs that survive a stop and restart without loss or double counting.

Every job reads its source with the declared schema, keeps its progress in a
checkpoint folder, and writes each micro-batch with ``foreachBatch`` into a
folder named after the batch id. Spark replays an unfinished batch with the
same id after a restart, and the replay overwrites that folder, so each input
row is reflected exactly once.

Two shapes are used:

* balances are a stateful aggregation in update mode: each batch appends only the
  customers it changed, with their full new values, and readers keep the newest row;
* all other streams keep no Spark state at all. Cleaned lines are appended as they
  come, and hourly counts, ratings, courier records and orders are reduced within
  each batch and appended. Readers fold the batches together, so late rows count
  where they belong and nothing grows but the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, DateType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from tillroll.operators import latest_per_key
from tillroll.plans import delivery
from tillroll.plans.ledger import signed_amount
from tillroll.sources import append_batch, append_changes, read_appended, read_latest
from tillroll.sources.sinks import compact, compact_changes

BALANCE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("balance", LongType()),
        StructField("txn_cnt", LongType()),
        StructField("last_txn_date", DateType()),
    ]
)
LATEST_RATING_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("rating_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("rating_time", TimestampNTZType()),
    ]
)
COURIER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("runner_id", LongType()),
        StructField("pickup_time", TimestampNTZType()),
        StructField("cancelled", BooleanType()),
    ]
)
KITCHEN_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_time", TimestampNTZType()),
        StructField("pizza_cnt", LongType()),
    ]
)
HOURLY_PARTIAL_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("order_id", LongType()),
        StructField("cnt", LongType()),
    ]
)
LINE_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("pizza_id", IntegerType()),
        StructField("exclusions", ArrayType(IntegerType())),
        StructField("extras", ArrayType(IntegerType())),
        StructField("order_time", TimestampNTZType()),
    ]
)


def _due(batch_id: int, compact_every: int | None) -> bool:
    """True after every ``compact_every``-th batch."""
    return bool(compact_every) and (batch_id + 1) % compact_every == 0


def _start(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``write`` per micro-batch; by default run what is available and stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


# ---------------------------------------------------------------- ledger


def _changes_writer(table: str, keys: list[str], schema: StructType, compact_every: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table, batch_id)
        if _due(batch_id, compact_every):
            compact_changes(batch.sparkSession, table, keys, schema)

    return write


def ledger_balances(
    txns: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, compact_every: int | None = None
) -> StreamingQuery:
    """Running balance, transaction count and last date per customer.

    With ``compact_every`` the change table is folded to one row per customer
    after every that many batches.
    """
    state = txns.groupBy("customer_id").agg(
        F.sum(signed_amount()).cast("bigint").alias("balance"),
        F.count(F.lit(1)).alias("txn_cnt"),
        F.max("txn_date").alias("last_txn_date"),
    )
    write = _changes_writer(table, ["customer_id"], BALANCE_SCHEMA, compact_every)
    return _start(state, write, checkpoint, "update", trigger)


def read_ledger_balances(spark: SparkSession, table: str) -> DataFrame:
    """The newest balance row per customer."""
    return read_latest(spark, table, ["customer_id"], BALANCE_SCHEMA)


# ---------------------------------------------------------------- ordered pizzas


def order_lines(
    orders: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, compact_every: int | None = None
) -> StreamingQuery:
    """Clean arriving pizzas and append them to ``table/lines`` (bad rows to ``table/quarantine``).

    With ``compact_every`` the small per-batch files of the lines table are
    copied into one snapshot after every that many batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        lines, quarantine = delivery.order_lines(batch)
        append_batch(lines, f"{table}/lines", batch_id)
        append_batch(quarantine, f"{table}/quarantine", batch_id)
        batch.unpersist()
        if _due(batch_id, compact_every):
            compact(batch.sparkSession, f"{table}/lines", LINE_SCHEMA)

    return _start(orders, write, checkpoint, "append", trigger)


def read_order_lines(spark: SparkSession, table: str) -> DataFrame:
    """Every committed batch of cleaned lines."""
    return read_appended(spark, f"{table}/lines", LINE_SCHEMA)


def _append_partials(
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    fold: Callable[[DataFrame], DataFrame],
    schema: StructType,
    table: str,
    checkpoint: str,
    trigger: dict | None,
    compact_every: int | None,
) -> StreamingQuery:
    """Append ``reduce`` of every micro-batch to ``table``; readers ``fold`` all batches together.

    ``fold`` takes rows in ``schema`` and returns them in it. With ``compact_every`` it also reduces
    the table to one snapshot after every that many batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(reduce(batch).select(*schema.fieldNames()), table, batch_id)
        if _due(batch_id, compact_every):
            compact(batch.sparkSession, table, schema, fold)

    return _start(stream, write, checkpoint, "append", trigger)


def _hourly_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.date_trunc("hour", "order_time").alias("window_start"), "order_id").agg(F.count(F.lit(1)).alias("cnt"))


def _fold_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "order_id").agg(F.sum("cnt").alias("cnt"))


def hourly_orders(
    orders: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, compact_every: int | None = None
) -> StreamingQuery:
    """Append per-batch pizza counts per (hour of order_time, order)."""
    return _append_partials(orders, _hourly_counts, _fold_hourly, HOURLY_PARTIAL_SCHEMA, table, checkpoint, trigger, compact_every)


def read_hourly_orders(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, pizza_cnt, order_cnt`` folded from all committed batches."""
    per_order = _fold_hourly(read_appended(spark, table, HOURLY_PARTIAL_SCHEMA))
    return per_order.groupBy("window_start").agg(
        F.sum("cnt").cast("bigint").alias("pizza_cnt"), F.count(F.lit(1)).alias("order_cnt")
    )


# ---------------------------------------------------------------- ratings and couriers


def _newest_ratings(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select("order_id", "rating_time", "rating_id", "rating"), ["order_id"], ["rating_time", "rating_id"])


def latest_rating(
    ratings: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, compact_every: int | None = None
) -> StreamingQuery:
    """Append each batch's newest valid rating per order; an older rating arriving late never wins."""
    newest = lambda batch: _newest_ratings(delivery.ratings(batch)[0])
    return _append_partials(ratings, newest, _newest_ratings, LATEST_RATING_SCHEMA, table, checkpoint, trigger, compact_every)


def read_latest_rating(spark: SparkSession, table: str) -> DataFrame:
    """The newest rating row per order."""
    return _newest_ratings(read_appended(spark, table, LATEST_RATING_SCHEMA)).select(*LATEST_RATING_SCHEMA.fieldNames())


def _one_per_order(rows: DataFrame) -> DataFrame:
    """One row per order of a table in which an order's rows are copies."""
    rest = [c for c in rows.columns if c != "order_id"]
    return rows.groupBy("order_id").agg(F.max(F.struct(*rest)).alias("r")).select("order_id", "r.*")


def _courier_records(records: DataFrame) -> DataFrame:
    """One cleaned record per order of a batch."""
    cleaned = delivery.deliveries(records)[0]
    return cleaned.select("order_id", "runner_id", "pickup_time", F.col("cancellation").isNotNull().alias("cancelled"))


def delivery_status(
    runner_orders: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Append the courier records of each batch, one per order."""
    return _append_partials(runner_orders, _courier_records, _one_per_order, COURIER_SCHEMA, table, checkpoint, trigger, compact_every)


def read_delivery_status(spark: SparkSession, table: str) -> DataFrame:
    """Delivered and cancelled order counts per runner; an order exported again in a later batch counts once."""
    return _one_per_order(read_appended(spark, table, COURIER_SCHEMA)).groupBy("runner_id").agg(
        F.count_if(~F.col("cancelled")).alias("delivered_cnt"), F.count_if("cancelled").alias("cancelled_cnt")
    )


# ---------------------------------------------------------------- kitchen to courier


def _kitchen_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("pizza_cnt"))


def _fold_kitchen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.sum("pizza_cnt").alias("pizza_cnt"))


def order_tracker(
    orders: DataFrame,
    runner_orders: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Follow orders from the kitchen's stream of pizzas to the couriers' stream of records.

    A stream-to-stream join would have to keep every order that waits for its other half, and drop it
    after some time. Here each stream appends its own reduced rows, at its own pace, and the halves meet
    when the table is read, however far apart they came.
    """
    rest = (trigger, compact_every)
    return (
        _append_partials(orders, _kitchen_orders, _fold_kitchen, KITCHEN_SCHEMA, f"{table}/kitchen", f"{checkpoint}/kitchen", *rest),
        _append_partials(runner_orders, _courier_records, _one_per_order, COURIER_SCHEMA, f"{table}/couriers", f"{checkpoint}/couriers", *rest),
    )


def read_order_tracker(spark: SparkSession, table: str) -> DataFrame:
    """``order_id, order_time, pizza_cnt, runner_id, pickup_time, status`` of every order that either stream has shown.

    ``status`` is 'waiting' without a courier record, then 'assigned', 'picked up' or 'cancelled'.
    """
    kitchen = _fold_kitchen(read_appended(spark, f"{table}/kitchen", KITCHEN_SCHEMA))
    couriers = _one_per_order(read_appended(spark, f"{table}/couriers", COURIER_SCHEMA))
    status = (
        F.when(F.col("cancelled"), "cancelled")
        .when(F.col("pickup_time").isNotNull(), "picked up")
        .when(F.col("cancelled").isNotNull(), "assigned")
        .otherwise("waiting")
    )
    return kitchen.join(couriers, "order_id", "full").select(
        "order_id", "order_time", F.coalesce("pizza_cnt", F.lit(0)).cast("bigint").alias("pizza_cnt"), "runner_id", "pickup_time", status.alias("status")
    )
