"""Interval lookups against all pairs of points and intervals. All rows are made up."""

import datetime as dt
import random

from tillroll.operators.intervals import holding_at

DAY = dt.date(2020, 1, 1)


def test_latest_covering_interval_equals_all_pairs(spark):
    rng = random.Random(3)
    at = lambda n: DAY + dt.timedelta(days=n)
    intervals = []
    for _ in range(400):
        start = rng.randrange(-40, 1500)
        end = rng.choice([at(start + rng.choice([-1, 0, 1, 6, 7, 8, 70, 900])), dt.date(9999, 12, 31)])
        intervals.append((rng.randrange(4), at(start), end, rng.randrange(9)))
    points = [(rng.randrange(5), at(rng.randrange(-60, 1600))) for _ in range(700)] + [(1, None), (None, DAY)]
    want = {}
    for key, day in points:
        held = [(s, node) for k, s, e, node in intervals if day and k == key and s <= day <= e]
        if held:
            want[key, day] = max(held)
    rows = spark.createDataFrame(intervals * 2, "who long, since date, until date, node int")
    got = holding_at(spark.createDataFrame(points, "who long, day date"), rows, "who", "day", "since", "until", ["since", "node"])
    assert {(r.who, r.day): tuple(r.held) for r in got.collect()} == want
    assert got.count() == len(want)


def test_each_row_is_shuffled_once_for_its_lookup(spark):
    points = spark.range(4000).selectExpr("id % 50 who", "date_add(date'2020-01-01', int(id % 90)) day", "id")
    rows = spark.range(200).selectExpr("id % 40 who", "date_add(date'2020-01-01', int(id % 70)) since", "date'9999-12-31' until", "int(id) node")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = holding_at(points, rows, "who", "day", "since", "until", ["since", "node"], every_row=True)
        assert got.count() == 4000 and got.where("held is null").select("id").distinct().count() == got.where("held is null").count() > 0
        plan = got._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only intervals are multiplied and grouped; points go straight into the join.
    assert plan.count("Generate explode") == 1 and plan.count("Join ") == 1
