"""Jobs that write a table can be run again on it: they replace, merge or resume. All rows are made up for the test."""

import datetime as dt
import os

from tillroll.jobs import bank, delivery, streams, subscriptions
from tillroll.sources import SCHEMAS

DAY = dt.datetime(2021, 3, 1, 9)


def _write(spark, folder, name, rows, mode="overwrite"):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


def test_balance_table_is_replaced(spark, scratch):
    data, table = os.path.join(scratch, "in"), os.path.join(scratch, "balances")
    _write(spark, data, "customer_transactions", [(1, dt.date(2020, 5, 2), "deposit", 40), (2, dt.date(2020, 6, 2), "deposit", 5)])
    assert bank.ledger_balance_table(spark, data, table).count() == 2
    _write(spark, data, "customer_transactions", [(1, dt.date(2020, 5, 2), "deposit", 70)])
    assert [r.closing_balance for r in bank.ledger_balance_table(spark, data, table).collect()] == [70]


def test_ratings_are_merged(spark, scratch):
    data, table = os.path.join(scratch, "in"), os.path.join(scratch, "ratings")
    _write(spark, data, "runner_rating", [(1, 10, 3, "fine", DAY), (2, 11, 4, "good", DAY)])
    delivery.ingest_ratings(spark, data, table)
    _write(spark, data, "runner_rating", [(2, 11, 5, "great", DAY), (3, 12, 1, "cold", DAY)])
    for _ in range(2):
        got = {r.rating_id: r.rating for r in delivery.ingest_ratings(spark, data, table).collect()}
        assert got == {1: 3, 2: 5, 3: 1}


def test_current_plans_are_merged(spark, scratch):
    data, table = os.path.join(scratch, "in"), os.path.join(scratch, "plans")
    _write(spark, data, "plans", [(0, "trial", None), (1, "basic monthly", None)])
    _write(spark, data, "subscriptions", [(1, 0, dt.date(2020, 1, 1)), (2, 0, dt.date(2020, 1, 2))])
    subscriptions.subscriptions_current_plan(spark, data, table)
    _write(spark, data, "subscriptions", [(2, 1, dt.date(2020, 1, 9))])
    got = {r.customer_id: r.plan_id for r in subscriptions.subscriptions_current_plan(spark, data, table).collect()}
    assert got == {1: 0, 2: 1}


def test_stream_resumes_and_reads_a_folder_by_uri(spark, scratch):
    data, table = os.path.join(scratch, "in"), os.path.join(scratch, "stream")
    _write(spark, data, "customer_transactions", [(1, dt.date(2020, 5, 2), "deposit", 40)])
    assert [r.balance for r in streams.stream_ledger_balances(spark, f"file://{data}", table).collect()] == [40]
    _write(spark, data, "customer_transactions", [(1, dt.date(2020, 5, 3), "deposit", 2)], mode="append")
    assert [r.balance for r in streams.stream_ledger_balances(spark, f"file://{data}", table).collect()] == [42]


def test_daily_close_does_not_depend_on_loads(spark, scratch):
    later = DAY + dt.timedelta(days=1)
    line = lambda order, pizza, at: (order, 7, pizza, None, None, at)
    sent = lambda order, distance, cancelled=None: (order, 1, "2021-03-01 10:00:00", distance, "10 minutes", cancelled)
    loads = [
        ([line(1, 1, DAY), line(1, 1, DAY), line(2, 2, DAY), line(5, 1, later)], [sent(1, "10km")]),
        ([line(3, 1, later), line(3, 99, later)], [sent(2, "4", "Customer Cancellation"), sent(1, "10km")]),  # 99: unknown pizza
        ([line(4, 2, DAY), line(5, 2, DAY)], [sent(3, None), sent(9, "3km")]),  # 5: now of the earlier day; 9: never ordered
    ]
    recipes = [(1, "Meatlovers", "1"), (2, "Vegetarian", "2")]
    expected = {(DAY.date(), 4, 1, 1, 24, 3.0, 21.0), (later.date(), 1, 1, 0, 12, 0.0, 12.0)}

    def take(name, table, number, lines, records):
        data = os.path.join(scratch, name)
        _write(spark, data, "customer_orders", lines), _write(spark, data, "runner_orders", records), _write(spark, data, "pizza_recipes", recipes)
        return {tuple(r) for r in delivery.delivery_daily_close(spark, data, os.path.join(scratch, table), number).collect()}

    assert take("all", "once", 0, [r for a, _ in loads for r in a], [r for _, b in loads for r in b]) == expected
    for table, order in (("forward", [0, 1, 2]), ("mixed", [2, 0, 1])):
        for n in order:
            got = take(f"part{n}", table, n, *loads[n])
        assert got == expected
        assert take("part1", table, 1, *loads[1]) == expected  # repeated
    newest = spark.read.parquet(os.path.join(scratch, "forward", "days", f"batch-{3:012d}"))
    assert {r.day for r in newest.collect()} == {DAY.date(), later.date()}
    assert take("extra", "forward", 3, [line(6, 1, later)], []) == {r for r in expected if r[0] == DAY.date()} | {(later.date(), 2, 1, 0, 12, 0.0, 12.0)}
    newest = spark.read.parquet(os.path.join(scratch, "forward", "days", f"batch-{4:012d}"))
    assert [r.day for r in newest.collect()] == [later.date()]
