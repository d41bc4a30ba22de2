"""Frequent items from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch tracks at least this many items; the error shrinks with the number.
TRACKED = 10_000
#: A sketch that tracks m items is off by at most this number of rows in m.
SPREAD = 3.5


def frequent_items(df: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items whose share of non-NULL rows reaches ``support``, with estimated counts.

    Guarantees, with ``n`` the non-NULL row count: every item with a true count of
    at least ``support * n`` is returned; none below ``(support - error) * n`` is;
    ``est_cnt`` is at most ``error * n`` above the true count and never below it.
    Output columns: ``item`` (BIGINT) and ``est_cnt`` (BIGINT).
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # No more items than this can have a true count of (support - error) * n.
    most = math.ceil(1 / (support - error))
    tracked = max(TRACKED, math.ceil(SPREAD / error), most)
    values = df.select(F.col(item).cast("bigint").alias("item")).where(F.col("item").isNotNull())
    top = F.call_function("approx_top_k", F.col("item"), F.lit(most), F.lit(tracked))
    found = values.agg(top.alias("found"), F.count("*").alias("total"))
    return found.select("total", F.inline("found").alias("item", "est_cnt")).where(
        F.col("est_cnt") >= F.lit(support) * F.col("total")
    ).select("item", "est_cnt")
