"""The courier and order text parsers against a plain-Python statement of the rules.

Inputs are random strings made up for the test from the pieces the apps write
(numbers, units, separators, white space) and some junk.
"""

import random
import re

from pyspark.sql import functions as F

from tillroll.functions import text

WS = " \t\n\r\f\v"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _missing(s):
    return s is None or s.strip(WS) in ("", "null")


def py_distance(s):
    if _missing(s):
        return None
    t = re.sub(r"km$", "", re.sub(r"\s", "", s))
    return float(t) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t) else None


def py_duration(s):
    if _missing(s):
        return None
    digits = re.sub(r"[^0-9]", "", s)
    return int(digits) if digits and INT_MIN <= int(digits) <= INT_MAX else None


def py_list(s):
    """(readable, ids)"""
    if _missing(s):
        return True, None
    parts = [p.strip(WS) for p in s.split(",")]
    ok = all(re.fullmatch(r"[+-]?[0-9]+", p) and INT_MIN <= int(p) <= INT_MAX for p in parts)
    return (True, [int(p) for p in parts]) if ok else (False, None)


def _rand_number(rnd):
    n = str(rnd.randrange(0, 10 ** rnd.randrange(1, 12)))
    if rnd.random() < 0.4:
        n += "." + str(rnd.randrange(0, 100))
    if rnd.random() < 0.05:
        n = rnd.choice("+-") + n
    return n


def _rand_text(rnd, kind):
    pad = lambda: rnd.choice(["", "", " ", "  ", "\t"])
    junk = ["", "null", " null ", "unknown", "n/a", "?", "km", "1e3", "12..5", None]
    if rnd.random() < 0.15:
        return rnd.choice(junk)
    if kind == "distance":
        return pad() + _rand_number(rnd) + pad() + rnd.choice(["", "km", "km", "kms"]) + pad()
    if kind == "duration":
        return pad() + _rand_number(rnd) + pad() + rnd.choice(["", "mins", "minutes", "minute", " min"]) + pad()
    parts = [pad() + rnd.choice([_rand_number(rnd).split(".")[0], "", "x", "99999999999"]) + pad() for _ in range(rnd.randrange(1, 5))]
    return rnd.choice([",", ", ", " , "]).join(parts)


def test_parsers_match_the_rules(spark):
    rnd = random.Random(21)
    rows = [(_rand_text(rnd, "distance"), _rand_text(rnd, "duration"), _rand_text(rnd, "list")) for _ in range(3000)]
    df = spark.createDataFrame(rows, "d string, u string, l string")
    got = df.select(
        text.parse_distance(F.col("d")),
        text.parse_duration(F.col("u")),
        text.id_list_readable(F.col("l")),
        F.when(text.id_list_readable(F.col("l")), text.id_list(F.col("l"))),
    ).collect()
    for (d, u, lst), (gd, gu, gok, gids) in zip(rows, got):
        assert gd == py_distance(d), d
        assert gu == py_duration(u), u
        ok, ids = py_list(lst)
        assert (gok, gids) == (ok, ids), lst
