"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

Every job reads its raw tables with their declared schemas, runs one analysis
from ``tillroll.plans`` and returns the result as a DataFrame (jobs that write a
table return the stored rows). Beside most jobs sits a DuckDB SQL statement,
``<JOB NAME>_SQL``, that states the same result independently over views named
after the raw tables; the test suite compares the two.
"""
