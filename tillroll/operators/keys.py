"""Gap-free surrogate keys without funnelling rows through one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_free_key(
    df: DataFrame, order: list[str], key: str, num_partitions: int | None = None, after: int = 0
) -> DataFrame:
    """Number rows 1, 2, ... without gaps in the order of ``order`` (ascending).

    With ``after``, the largest key stored so far, the numbers go on from there.

    A global ``row_number`` would move every row to one partition. Instead the
    rows are range-partitioned and sorted on ``order``; each row gets a
    position inside its partition; the partitions' row counts (one small row
    per partition) give cumulative offsets. The positions are fixed by a
    reliable checkpoint before the offsets are added, so a retried task cannot
    renumber rows. ``order`` must be unique per row for the numbering to be
    fully determined.
    """
    spark = df.sparkSession
    from tillroll.sources.sinks import storage_root

    storage_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
    ).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        key, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1 + after).cast("bigint")
    ).drop("_part", "_pos", "_first", "_offset")
