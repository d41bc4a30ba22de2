"""Customer-to-node allocations: inclusive date intervals per customer and region.

``9999-12-31`` marks the open, current interval. Repeated rows are one interval
exported twice and count once where a metric says so. Windows run per
customer and region over de-duplicated intervals, so a group holds one row per
real allocation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
STAY_PERCENTILES = (0.5, 0.8, 0.95)
# Rank accuracy of the approximate percentiles: 1 / accuracy of the row count.
APPROX_ACCURACY = 10_000


def _intervals(customer_nodes: DataFrame) -> DataFrame:
    return customer_nodes.dropDuplicates()


def _closed(customer_nodes: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    return _intervals(customer_nodes).where(F.col("end_date") != F.lit(open_end))


def _days():
    return F.datediff("end_date", "start_date") + 1


def unique_nodes(customer_nodes: DataFrame) -> DataFrame:
    """``unique_node_cnt``: distinct node ids over all rows, open intervals included."""
    return customer_nodes.agg(F.count_distinct("node_id").alias("unique_node_cnt"))


def nodes_per_region(customer_nodes: DataFrame) -> DataFrame:
    """``region_id, region_name, unique_node_cnt`` (the name as on the region's rows)."""
    return customer_nodes.groupBy("region_id").agg(
        F.max("region_name").alias("region_name"), F.count_distinct("node_id").alias("unique_node_cnt")
    )


def customers_per_region(customer_nodes: DataFrame) -> DataFrame:
    """``region_id, region_name, unique_cus_cnt``: distinct customers per region."""
    return customer_nodes.groupBy("region_id").agg(
        F.max("region_name").alias("region_name"), F.count_distinct("customer_id").alias("unique_cus_cnt")
    )


def avg_stay(customer_nodes: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Total inclusive days of closed intervals divided by the number of same-node runs.

    Open intervals are dropped first; a run is a maximal stretch of consecutive
    intervals (per customer and region, by start date) on one node.
    """
    w = Window.partitionBy("customer_id", "region_id").orderBy("start_date", "end_date", "node_id")
    prev_node = F.lag("node_id").over(w)
    marked = _closed(customer_nodes, open_end).select(
        _days().alias("days"), (prev_node.isNull() | (prev_node != F.col("node_id"))).alias("new_run")
    )
    return marked.agg(
        F.try_divide(F.sum("days").cast("double"), F.count_if("new_run").cast("double")).alias("days_avg")
    )


def _runs(customer_nodes: DataFrame, open_end: dt.date) -> DataFrame:
    """Closed intervals merged into same-node runs: ``region_id, region_name, days``."""
    w = Window.partitionBy("customer_id", "region_id").orderBy("start_date", "end_date", "node_id")
    prev_node = F.lag("node_id").over(w)
    marked = _closed(customer_nodes, open_end).select(
        "customer_id", "region_id", "region_name", "start_date", "end_date", "node_id",
        (prev_node.isNull() | (prev_node != F.col("node_id"))).cast("int").alias("new_run"),
    )
    numbered = marked.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_id", "region_id", "run").agg(
        F.max("region_name").alias("region_name"), F.sum(_days()).alias("days")
    )


def stay_percentiles(customer_nodes: DataFrame, open_end: dt.date = OPEN_END, merge_runs: bool = False) -> DataFrame:
    """Exact interpolated percentiles of inclusive days per closed interval, per region.

    The exact aggregate keeps one counter per distinct day count in a region,
    which is bounded by the length of the history, not by the row count. With
    ``merge_runs`` consecutive intervals on the same node count as one stay, as
    in ``avg_stay``.
    """
    p = list(STAY_PERCENTILES)
    stays = _runs(customer_nodes, open_end) if merge_runs else _closed(customer_nodes, open_end).withColumn("days", _days())
    stats = stays.groupBy("region_id").agg(
        F.max("region_name").alias("region_name"), F.percentile("days", p).alias("q")
    )
    return stats.select(
        "region_id", "region_name", F.col("q")[0].alias("median"), F.col("q")[1].alias("p_8"), F.col("q")[2].alias("p_95")
    )


def approx_stay_percentiles(
    customer_nodes: DataFrame, open_end: dt.date = OPEN_END, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Per-region percentiles from a quantile sketch; rank error at most ``1 / accuracy``."""
    p = list(STAY_PERCENTILES)
    stats = _closed(customer_nodes, open_end).groupBy("region_id").agg(
        F.max("region_name").alias("region_name"), F.percentile_approx(_days(), p, accuracy).alias("q")
    )
    return stats.select(
        "region_id",
        "region_name",
        F.col("q")[0].cast("double").alias("median"),
        F.col("q")[1].cast("double").alias("p_8"),
        F.col("q")[2].cast("double").alias("p_95"),
    )


def allocation_ranges(customer_nodes: DataFrame) -> DataFrame:
    """Earliest and latest start and end dates; the open-interval marker shows as the latest end."""
    return customer_nodes.agg(
        F.min("start_date").alias("min_start_date"),
        F.max("start_date").alias("max_start_date"),
        F.min("end_date").alias("min_end_date"),
        F.max("end_date").alias("max_end_date"),
    )


def interval_breaks(customer_nodes: DataFrame) -> DataFrame:
    """Intervals whose successor (per customer and region) does not start the next day."""
    w = Window.partitionBy("customer_id", "region_id").orderBy("start_date", "end_date")
    nxt = F.lead("start_date").over(w)
    marked = _intervals(customer_nodes).select(
        (nxt.isNotNull() & (F.datediff(nxt, "end_date") != 1)).alias("brk")
    )
    return marked.agg(F.count_if("brk").alias("break_cnt"))
