"""Generic table checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, row_cnt, null_rows``: all rows, and rows with any NULL column."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_if(any_null).alias("null_rows"),
    )
