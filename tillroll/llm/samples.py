"""Which rows a model may learn from, and bounded random samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; null ids count as empty text."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return (F.crc32(text.cast("binary")) % modulus).cast("int")


def sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``size`` distinct values of ``key``, the same ones for the same input, spread evenly by hash."""
    return rows.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key, F.lit("sample")), key).limit(size)
