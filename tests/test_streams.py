"""Streams survive stop and restart: two waves of files, one checkpoint.

Each test writes the first wave of a table as part files, runs the stream to
the end of what is available (one file per micro-batch), adds a second wave
holding older rows, resumes from the same checkpoint, and compares the final
table with the batch answer over all rows.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_root
from tillroll.jobs import delivery as delivery_jobs
from tillroll.jobs import streams as stream_jobs
from tillroll.sources import SCHEMAS, append_changes, read_table, stream_table
from tillroll.streaming import streams

def _two_waves(spark, scratch, name, late_column):
    """Split a table into a recent first wave and an older second wave of part files."""
    src = read_table(spark, os.path.join(data_root(), "sf0.01"), name)
    cut = src.agg(F.percentile_approx(late_column, 0.5)).first()[0] if late_column else None
    folder = os.path.join(scratch, "src", f"{name}.parquet")
    if cut is None:
        first, second = src.where(F.rand(7) < 0.5), src.where(~(F.rand(7) < 0.5))
    else:
        recent = F.coalesce(F.col(late_column) >= F.lit(cut), F.lit(False))
        first, second = src.where(recent), src.where(~recent)
    return src, folder, first.repartition(3), second.repartition(3)


def _run_waves(spark, scratch, name, start, late_column=None):
    src, folder, first, second = _two_waves(spark, scratch, name, late_column)
    table, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first.write.mode("append").parquet(folder)
    start(stream_table(spark, os.path.join(scratch, "src"), name, max_files_per_trigger=1), table, checkpoint).awaitTermination()
    second.write.mode("append").parquet(folder)
    start(stream_table(spark, os.path.join(scratch, "src"), name, max_files_per_trigger=1), table, checkpoint).awaitTermination()
    return table


def _src_dir(scratch):
    return os.path.join(scratch, "src")


def test_ledger_balances_restart(spark, scratch):
    table = _run_waves(spark, scratch, "customer_transactions", streams.ledger_balances, "txn_amount")
    assert_same(streams.read_ledger_balances(spark, table), _src_dir(scratch), stream_jobs.STREAM_LEDGER_BALANCES_SQL)


def test_order_lines_restart(spark, scratch):
    table = _run_waves(spark, scratch, "customer_orders", streams.order_lines, "order_time")
    assert_same(streams.read_order_lines(spark, table), _src_dir(scratch), stream_jobs.STREAM_ORDER_LINES_SQL)


def test_hourly_orders_late_rows_restart(spark, scratch):
    table = _run_waves(spark, scratch, "customer_orders", streams.hourly_orders, "order_time")
    assert_same(streams.read_hourly_orders(spark, table), _src_dir(scratch), stream_jobs.STREAM_HOURLY_ORDERS_SQL)


def test_latest_rating_older_rating_arrives_late(spark, scratch):
    table = _run_waves(spark, scratch, "runner_rating", streams.latest_rating, "rating_time")
    assert_same(streams.read_latest_rating(spark, table), _src_dir(scratch), stream_jobs.STREAM_LATEST_RATING_SQL)


def test_delivery_status_repeats_across_restart(spark, scratch):
    table = _run_waves(spark, scratch, "runner_orders", streams.delivery_status)
    assert_same(streams.read_delivery_status(spark, table), _src_dir(scratch), stream_jobs.STREAM_DELIVERY_STATUS_SQL)


@pytest.mark.parametrize("first", ["kitchen", "couriers"])
def test_order_tracker_whichever_stream_runs_ahead(spark, scratch, first):
    """One stream runs to its end before the other has a row; the rest follows after a restart."""
    (_, lines, *line_waves), (_, records, *record_waves) = (
        _two_waves(spark, scratch, name, column) for name, column in (("customer_orders", "order_time"), ("runner_orders", None))
    )
    table, src = os.path.join(scratch, "out"), _src_dir(scratch)
    steps = [(line_waves, lines), (record_waves, records)]
    steps = steps if first == "kitchen" else steps[::-1]
    for _, folder in steps:
        os.makedirs(folder)
    for folder, wave in [(steps[0][1], w) for w in steps[0][0]] + [(steps[1][1], w) for w in steps[1][0]]:
        wave.write.mode("append").parquet(folder)
        sources = [stream_table(spark, src, name, max_files_per_trigger=2) for name in ("customer_orders", "runner_orders")]
        for query in streams.order_tracker(*sources, table, os.path.join(scratch, "ckpt"), compact_every=2):
            query.awaitTermination()
    assert_same(streams.read_order_tracker(spark, table), src, stream_jobs.STREAM_ORDER_TRACKER_SQL)


def test_order_tracker_states(spark, scratch):
    """All rows are made up for the test."""
    at = dt.datetime(2021, 3, 1, 12)
    pizzas = [(1, 7, 1, "x", None, at), (1, 7, 1, "x", None, at), (2, 7, 1, None, None, at), (3, 8, 1, None, None, at), (4, 8, 1, None, None, at)]
    record = lambda order, pickup=None, cancelled=None: (order, 50, pickup, None, None, cancelled)
    couriers = [record(1, "2021-03-01 12:20:00"), record(1, "2021-03-01 12:20:00"), record(2, "null", "null"), record(3, "2021-03-01 12:30:00", "Customer"), record(9)]
    for name, rows in (("customer_orders", pizzas), ("runner_orders", couriers)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = {r.order_id: (r.pizza_cnt, r.status) for r in stream_jobs.stream_order_tracker(spark, scratch).collect()}
    assert got == {1: (2, "picked up"), 2: (1, "assigned"), 3: (1, "cancelled"), 4: (1, "waiting"), 9: (0, "assigned")}


def test_streams_other_than_balances_keep_no_state(spark, scratch):
    for name, start in (("runner_rating", streams.latest_rating), ("runner_orders", streams.delivery_status)):
        stream = stream_table(spark, os.path.join(data_root(), "sf0.001"), name)
        start(stream, f"{scratch}/{name}", f"{scratch}/{name}-progress").awaitTermination()
        assert "state" not in os.listdir(f"{scratch}/{name}-progress")


def test_padded_review_is_judged_without_its_padding(spark, scratch):
    """All rows are made up for the test."""
    at = dt.datetime(2021, 3, 1, 12)
    reviews = {1: "a" * 100 + "  ", 2: "\t" + "é" * 100, 3: " " * 150, 4: "b" * 101}
    rows = [(i, i, 5, review, at) for i, review in reviews.items()]
    spark.createDataFrame(rows, SCHEMAS["runner_rating"]).write.parquet(os.path.join(scratch, "runner_rating.parquet"))
    assert {r.order_id for r in stream_jobs.stream_latest_rating(spark, scratch).collect()} == {1, 2, 3}
    got = {r.rating_id: r.review for r in delivery_jobs.ingest_ratings(spark, scratch).collect()}
    assert got == {1: "a" * 100, 2: "é" * 100, 3: None}


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    rows = spark.createDataFrame([(1, 10, 1, None)], "customer_id long, balance long, txn_cnt long, last_txn_date date")
    append_changes(rows, scratch, 0)
    append_changes(rows.withColumn("balance", F.lit(30).cast("long")), scratch, 1)
    # Spark replays batch 1 after a crash: the same folder is rewritten.
    append_changes(rows.withColumn("balance", F.lit(30).cast("long")), scratch, 1)
    got = streams.read_ledger_balances(spark, scratch).collect()
    assert [(r.customer_id, r.balance) for r in got] == [(1, 30)]


@pytest.mark.parametrize("name", ["customer_transactions"])
def test_stream_reads_single_table_file(spark, name):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert stream_table(spark, data_dir, name).isStreaming


@pytest.mark.parametrize(
    "name,start,read,sql,late",
    [
        ("customer_transactions", streams.ledger_balances, streams.read_ledger_balances, "STREAM_LEDGER_BALANCES_SQL", "txn_amount"),
        ("customer_orders", streams.hourly_orders, streams.read_hourly_orders, "STREAM_HOURLY_ORDERS_SQL", "order_time"),
        ("customer_orders", streams.order_lines, streams.read_order_lines, "STREAM_ORDER_LINES_SQL", "order_time"),
        ("runner_rating", streams.latest_rating, streams.read_latest_rating, "STREAM_LATEST_RATING_SQL", "rating_time"),
    ],
    ids=["balances", "hourly", "lines", "rating"],
)
def test_compaction_keeps_answers(spark, scratch, name, start, read, sql, late):
    def every_two(src, table, ckpt):
        return start(src, table, ckpt, compact_every=2)

    table = _run_waves(spark, scratch, name, every_two, late)
    folder = os.path.join(table, "lines") if start is streams.order_lines else table
    assert any(n.startswith("snapshot-") for n in os.listdir(folder))
    assert_same(read(spark, table), _src_dir(scratch), getattr(stream_jobs, sql))
