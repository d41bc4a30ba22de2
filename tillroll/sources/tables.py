"""Read the raw tables of a data folder, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.sinks import file_system


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of ``data_dir`` in the order named."""
    return [read_table(spark, data_dir, n) for n in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files.

    Of a table that is a folder, each Parquet file is read once, and files added
    later arrive as new micro-batches. A table that is a single file is read once.
    """
    path = table_path(data_dir, name)
    files, location = file_system(spark, path)
    folder = files.exists(location) and files.getFileStatus(location).isDirectory()
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet" if folder else f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if folder else data_dir)
