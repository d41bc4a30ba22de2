"""Near-duplicate documents by SimHash fingerprints, found with a pigeonring filter.

Two 64-bit fingerprints are linked if at most ``distance`` bits differ. The bits are
cut into ``distance + 1`` segments that form a ring. If the total difference stays
within the budget, some segment starts a chain in which every prefix of ``l``
segments differs in at most ``l * distance / (distance + 1)`` bits: none in the
first segment, one at most in the first two, and so on (Qin and Xiao,
"Pigeonring", 2018).

The first two segments of that chain are the join key: one side offers its bits as
they are, the other with each single bit of the second segment flipped. That makes a
fixed number of rows per distinct fingerprint, and no bucket of loosely similar
fingerprints whose pairs would all have to be tried. The join then checks the longer
prefixes and, last, the full distance. Documents with equal fingerprints never meet:
they share one node of the link graph.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import roots
from tillroll.sources.sinks import storage_root

BITS = 64
#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is set if over half of the shingles' XXH64 values have it.

    A-Z count as a-z. A text of fewer words is one shingle; a null text or one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(tokens) - words + 1)
    starts, ends = starts[:n].tolist(), (ends[-n:] - 1).tolist()
    totals = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], np.uint64)
        totals += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Columns doc_id and bits (the fingerprint as a signed long) of every row of docs (doc_id, text)."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def _segments(distance: int) -> list[list[int]]:
    """Bit numbers of each of the ``distance + 1`` segments of the ring."""
    return [part.tolist() for part in np.array_split(np.arange(BITS), distance + 1)]


def _mask(*parts: list[int]) -> int:
    """The bits as a signed 64-bit number."""
    value = sum(1 << b for part in parts for b in part)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs a > b of the distinct fingerprints in column bits that differ in 1 to ``distance`` bits."""
    ring = _segments(distance)
    m = len(ring)
    if m == 1:
        return distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    bits = F.col("bits")
    chain = lambda start, length: _mask(*(ring[(start + k) % m] for k in range(length)))

    def key(start: int, flip: int = 0) -> Column:
        return F.struct(F.lit(start).alias("start"), bits.bitwiseAND(F.lit(chain(start, 2))).bitwiseXOR(F.lit(flip)).alias("part"))

    plain = distinct.select(F.col("bits").alias("a"), F.explode(F.array(*(key(s) for s in range(m)))).alias("k"))
    flips = [key(s, f) for s in range(m) for f in (0, *(_mask([b]) for b in ring[(s + 1) % m]))]
    flipped = distinct.select(F.col("bits").alias("b"), F.explode(F.array(*flips)).alias("k"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    longer = F.lit(True)
    for start in range(m):
        within = F.lit(True)
        for length in range(3, m):
            within &= F.bit_count(differ.bitwiseAND(F.lit(chain(start, length)))) <= length * distance // m
        longer &= (F.col("start") != start) | within
    return (
        plain.select("a", "k.start", "k.part")
        .join(flipped.select("b", "k.start", "k.part"), ["start", "part"])
        .where((F.col("a") > F.col("b")) & longer & (F.bit_count(differ) <= distance))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every row of docs (doc_id, text).

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that can be
    reached over links, the document's own included. Null texts and texts without words share the
    fingerprint 0 and link like any other. Repeated rows stay and fall in one group; a null doc_id
    keeps its row but never names a group that has another id.
    """
    storage_root(docs.sparkSession)
    own = fingerprints(docs, words).checkpoint()
    # Fingerprints are small but become many candidate keys each, so they are spread over all tasks.
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = own.groupBy("bits").agg(F.min("doc_id").alias("first")).repartition(slots, "bits").checkpoint()
    reached = roots(links(distinct, distance))
    rooted = distinct.join(reached, distinct.bits == reached.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root")).checkpoint()
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id")).checkpoint()
    groups = rooted.join(least, "root").select("bits", "component_id").checkpoint()
    return own.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of docs, with all their columns, that name their group: one document of each group.

    A row that repeats the doc_id of a kept row goes as well. Rows without a doc_id cannot be told apart
    from others of their group by name; they stay.
    """
    groups = near_duplicates(docs, words, distance)
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    unnamed = "unnamed" + "_" * max(map(len, docs.columns))  # longer than any column's name
    kept = docs.join(extra, "doc_id", "left_anti").select(
        *docs.columns, F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias(unnamed)
    )
    return kept.dropDuplicates(["doc_id", unnamed]).drop(unnamed)
