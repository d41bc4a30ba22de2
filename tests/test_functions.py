"""Column expressions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import dates, text


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_drifting_monthly_series_keeps_clamped_day(spark):
    got = _one(
        spark,
        dates.drifting_series(F.col("s"), F.col("e"), 1),
        "s date, e date",
        [(dt.date(2020, 1, 31), dt.date(2020, 5, 31))],
    )[0]
    assert got == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 29), dt.date(2020, 4, 29), dt.date(2020, 5, 29)]


def test_drifting_series_cut_after_drift_not_before(spark):
    # Anchored stepping would stop at 31 March > stop and miss 29 March.
    got = _one(spark, dates.drifting_series(F.col("s"), F.col("e"), 1), "s date, e date",
               [(dt.date(2020, 1, 31), dt.date(2020, 3, 29))])[0]
    assert got == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 29)]


def test_drifting_series_month_ends_29_30_31_and_leap_annual(spark):
    rows = [
        (dt.date(2021, 1, 29), dt.date(2021, 4, 30), 1),
        (dt.date(2021, 1, 30), dt.date(2021, 4, 30), 1),
        (dt.date(2021, 1, 31), dt.date(2021, 4, 30), 1),
        (dt.date(2020, 2, 29), dt.date(2023, 3, 1), 12),
    ]
    got = _one(spark, dates.drifting_series(F.col("s"), F.col("e"), F.col("k")), "s date, e date, k int", rows)
    d = dt.date
    assert got[0] == [d(2021, 1, 29), d(2021, 2, 28), d(2021, 3, 28), d(2021, 4, 28)]
    assert got[1] == [d(2021, 1, 30), d(2021, 2, 28), d(2021, 3, 28), d(2021, 4, 28)]
    assert got[2] == [d(2021, 1, 31), d(2021, 2, 28), d(2021, 3, 28), d(2021, 4, 28)]
    assert got[3] == [d(2020, 2, 29), d(2021, 2, 28), d(2022, 2, 28), d(2023, 2, 28)]


def test_drifting_series_empty_for_null_or_earlier_stop(spark):
    got = _one(spark, dates.drifting_series(F.col("s"), F.col("e"), 1), "s date, e date",
               [(dt.date(2020, 5, 1), None), (dt.date(2020, 5, 1), dt.date(2020, 4, 30))])
    assert got == [[], []]


def test_minute_field_of_long_wait(spark):
    rows = [(dt.datetime(2021, 1, 1, 23, 50), dt.datetime(2021, 1, 2, 1, 5)),
            (dt.datetime(2021, 1, 1, 23, 59, 30), dt.datetime(2021, 1, 2, 0, 20, 45))]
    got = _one(spark, dates.minute_field(F.col("b"), F.col("a")), "a timestamp_ntz, b timestamp_ntz", rows)
    assert got == [15, 21]


def test_missing_spellings(spark):
    rows = [(None,), ("",), ("null",), ("  null ",), ("\t",), ("x",)]
    assert _one(spark, text.is_missing(F.col("v")), "v string", rows) == [True] * 5 + [False]


def test_distance_and_duration_parsing(spark):
    rows = [("23.4km", "25mins"), ("23.4 km", "1.5 mins"), ("23.4 ", "0"), ("10", "unknown"),
            ("km", "?"), (".5km", " 40 minute "), ("null", None), ("1e3", "n/a")]
    got = spark.createDataFrame(rows, "d string, u string").select(
        text.parse_distance(F.col("d")), text.parse_duration(F.col("u"))
    ).collect()
    assert [tuple(r) for r in got] == [
        (23.4, 25), (23.4, 15), (23.4, 0), (10.0, None), (None, None), (0.5, 40), (None, None), (None, None)
    ]


def test_pickup_layout(spark):
    rows = [("2021-01-01 18:15:34",), (" 2021-01-01 18:15:34 ",), ("2021-02-30 10:00:00",), ("1/1/2021",)]
    got = _one(spark, text.parse_pickup(F.col("v")), "v string", rows)
    assert got == [dt.datetime(2021, 1, 1, 18, 15, 34)] * 2 + [None, None]


def test_id_lists_keep_order_and_repeats(spark):
    rows = [("2, 6",), (" 4 , 1,4",), ("",), ("null",), (None,), ("1,,2",), ("a",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(text.id_list_readable(F.col("v")), text.id_list(F.col("v"))).collect()
    assert [tuple(r) for r in got][:5] == [(True, [2, 6]), (True, [4, 1, 4]), (True, None), (True, None), (True, None)]
    assert [r[0] for r in got][5:] == [False, False]
