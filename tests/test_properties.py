"""Closed forms and distributed operators against brute-force versions on random input."""

import calendar
import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tillroll.functions.dates import drifting_series
from tillroll.operators import frequent_items, gap_free_key


def _add_months_clamped(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def _brute_series(start: dt.date, stop: dt.date, step: int) -> list[dt.date]:
    out, d = [], start
    while d <= stop:
        out.append(d)
        d = _add_months_clamped(d, step)  # each step from the previous date, as a billing clock does
    return out


def test_drifting_series_matches_step_by_step(spark):
    rnd = random.Random(11)
    cases = []
    for _ in range(600):
        start = dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randrange(0, 365 * 4))
        stop = start + dt.timedelta(days=rnd.randrange(-20, 365 * 5))
        cases.append((start, stop, rnd.choice([1, 1, 1, 3, 12])))
    # month ends and leap days are the interesting starts
    for y in (2019, 2020, 2023, 2024):
        for m in range(1, 13):
            last = calendar.monthrange(y, m)[1]
            cases.append((dt.date(y, m, last), dt.date(y + 3, 12, 31), 1))
            cases.append((dt.date(y, m, last), dt.date(y + 6, 12, 31), 12))
    df = spark.createDataFrame(cases, "s date, e date, k int")
    got = [r[0] for r in df.select(drifting_series(F.col("s"), F.col("e"), F.col("k"))).collect()]
    for (start, stop, step), series in zip(cases, got):
        assert series == _brute_series(start, stop, step), (start, stop, step)


def test_gap_free_key_matches_sorted_enumeration(spark):
    rnd = random.Random(5)
    for parts in (1, 3, 11):
        # Made-up rows: a hot value holds a third, the rest is spread.
        rows = [(0, i) if i % 3 == 0 else (rnd.randrange(1, 50), i) for i in range(3000)]
        df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
        got = gap_free_key(df, ["a", "b"], "k", num_partitions=parts + 2).collect()
        expect = {row: i + 1 for i, row in enumerate(sorted(rows))}
        assert {(r.a, r.b): r.k for r in got} == expect


def test_frequent_items_against_exact_counts(spark):
    rnd = random.Random(9)
    for trial in range(3):
        # Made-up skewed ids: a few heavy items over a long tail.
        heavy = {1: 0.3, 2: 0.08, 3: 0.02, 4: 0.0095}
        values = []
        for item, share in heavy.items():
            values += [item] * int(20000 * share)
        values += [rnd.randrange(100, 100000) for _ in range(20000 - len(values))]
        rnd.shuffle(values)
        n = len(values)
        exact = Counter(values)
        df = spark.createDataFrame([(v,) for v in values], "item long").repartition(4 + trial)
        got = {r.item: r.est_cnt for r in frequent_items(df, "item", 0.01, 0.001).collect()}
        for item, c in exact.items():
            if c >= 0.01 * n:
                assert item in got
        for item, est in got.items():
            assert exact[item] >= 0.009 * n
            assert exact[item] - 0.001 * n <= est <= exact[item]
