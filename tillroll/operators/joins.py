"""Joins of a large table with a small one that was reduced from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_reduced(rows: DataFrame, reduced: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``reduced``, which has one row per ``keys``, where NULL keys match NULL keys.

    An aggregate leaves its rows dealt by its keys, so Spark would join them as they lie, and adaptive execution
    only splits a hot key if both sides were shuffled for the join. A hash of the keys as one more join key makes
    it shuffle both; a key that holds a large share of ``rows`` is then spread over several tasks. Small ``reduced``
    tables are still broadcast.
    """
    left, right = (df.withColumn("_dealt", F.xxhash64(*keys)).alias(side) for df, side in ((rows, "l"), (reduced, "r")))
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = left.join(right, [F.col("l._dealt") == F.col("r._dealt"), *same], how)
    return joined.select(*[F.col(f"l.{c}") for c in rows.columns], *[F.col(f"r.{c}") for c in reduced.columns if c not in keys])
