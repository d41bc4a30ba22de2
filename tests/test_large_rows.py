"""Tables with rows of several megabytes. All rows are made up."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.sources.sinks import LARGE_ROWS


def test_row_groups_are_closed_by_size(spark, scratch):
    data = F.randstr(F.lit(1_000_000), F.lit(3))
    spark.range(60, numPartitions=1).select("id", data.alias("data")).write.options(**LARGE_ROWS).parquet(f"{scratch}/table")
    (file,) = glob.glob(f"{scratch}/table/*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert groups.num_rows == 60 and max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 24 << 20
