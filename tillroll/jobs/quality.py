"""Data checks across every input table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import quality
from tillroll.sources import SCHEMAS, read_table


def quality_null_rows_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, and rows with any NULL column, for every input table of the four domains."""
    checks = [quality.null_rows(read_table(spark, data_dir, name), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, checks)


def _null_rows_sql(name: str) -> str:
    any_null = " OR ".join(f"{f.name} IS NULL" for f in SCHEMAS[name].fields)
    return f"SELECT '{name}' AS table_name, COUNT(*) AS row_cnt, COUNT(*) FILTER ({any_null}) AS null_rows FROM {name}"


QUALITY_NULL_ROWS_ALL_TABLES_SQL = "\nUNION ALL\n".join(_null_rows_sql(name) for name in SCHEMAS)
