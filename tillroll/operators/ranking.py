"""Top-with-ties, latest row per key, and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_global_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum over all rows; ties are all kept.

    The maximum is a scalar subquery computed once with a partial aggregate, so
    no window funnels the rows through a single partition.
    """
    return df.where(F.col(value) == df.agg(F.max(value)).scalar())


def keep_group_max(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum within their ``keys`` group; ties kept.

    Meant for input already aggregated to one row per group member (for example
    a count per customer and product), so groups are small.
    """
    w = Window.partitionBy(*keys)
    return df.withColumn("_top", F.max(value).over(w)).where(F.col(value) == F.col("_top")).drop("_top")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts last by ``order`` (all ascending).

    Uses ``max`` of a struct, an aggregate with a map-side partial step, so a key
    holding a large share of rows is reduced before the shuffle instead of
    being sorted in a single task as a window would be.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def pct(part: Column, whole: Column, digits: int) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    return F.round(F.try_divide(part * F.lit(100.0), whole), digits)
