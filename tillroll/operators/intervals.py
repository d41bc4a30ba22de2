"""Look up which interval holds at a date, where intervals overlap and later ones may end first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_reduced


def holding_at(
    points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str, order: list[str], every_row: bool = False
) -> DataFrame:
    """``key, at`` of each distinct point that an interval covers, with ``held``, the covering row that sorts last.

    ``intervals`` has ``key``, the dates ``start`` and ``end`` (both included) and the columns ``order``, by which
    the last one wins; ``held`` is a struct of those. Intervals that begin after they end cover nothing. With
    ``every_row`` all rows of ``points`` stay, with all their columns, and ``held`` is NULL where nothing covers them.

    Intervals are cut at the ends of months, and of those that cover the same days of a month only the winner is
    kept. So a key has less than 500 of them per month, however many intervals it had, and they fit into one row. Each
    point is shuffled once, to look up the row of its month, and a busy key is spread over several tasks.
    """
    latest = points.agg(F.max(at)).scalar()
    spans = intervals.where(F.col(key).isNotNull()).select(
        key, F.struct(*order).alias("_row"), F.col(start).alias("_first"), F.least(F.col(end), latest).alias("_last")
    )
    months = F.sequence(F.trunc("_first", "month"), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    cut = spans.where("_first <= _last").select("*", F.explode(months).alias("_month"))
    winners = cut.groupBy(
        key, "_month", F.greatest("_first", "_month").alias("_from"), F.least("_last", F.last_day("_month")).alias("_to")
    ).agg(F.max("_row").alias("_row"))
    by_month = winners.groupBy(key, "_month").agg(F.collect_list(F.struct("_from", "_to", "_row")).alias("_spans"))
    asked = points if every_row else points.select(key, at).distinct()
    placed = join_reduced(asked.withColumn("_month", F.trunc(at, "month")), by_month, [key, "_month"], "left")
    covering = F.filter("_spans", lambda s: F.col(at).between(s["_from"], s["_to"]))
    found = placed.select(*asked.columns, F.array_max(F.transform(covering, lambda s: s["_row"])).alias("held"))
    return found if every_row else found.where(F.col("held").isNotNull())
