"""Mix the documents of several sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words by its weight, but never more than a few times
what it has. The mix is made of blocks of equally many words. Blocks go to sources one by
one, each to the source with the highest quotient target / (2 * blocks so far + 1); the
quotients below and above a safe band need no ranking, so at most a few per source do.

A source's documents are dealt into shards by hash, and its blocks are divided among them
in whole numbers, by size. In each shard the documents are laid end to end in an order
drawn from the seed. The shard's blocks are taken from the front of that order, which is a
random choice that leaves documents whole, and again from the front when all are used up.

All steps are DataFrame operations on one short row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.operators.keys import gap_free_key
from tillroll.sources.sinks import storage_root

WORDS = r"[^\x20\x09-\x0D]+"
#: Documents of a shard on average, and copies of one row that stay together.
SHARD = 500
#: Words of a block at most. Blocks are smaller if a target is under SMALLEST of them.
BLOCK, SMALLEST = 1024, 100
#: Up to this number of sources their table, of under 100 bytes a row, is broadcast.
FEW_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between white space of ASCII; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def fill_level(sources: DataFrame, most: int) -> float:
    """Words per unit of weight at which all targets add up to all words.

    ``sources`` has source_size and weight. What sources at their limit can't take is shared among the others
    by weight, until none of them is above its own limit.
    """
    total, level = sources.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    while total:
        full = F.col("source_size") * most <= F.lit(level) * F.col("weight")
        held, weight = sources.agg(F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (held or 0)) / weight if weight else level
        if higher <= level:
            break
        level = higher
    return level or 0.0


def apportion(parties: DataFrame, seats: int) -> DataFrame:
    """Deal whole seats to parties (number, share) by highest quotients share / (2k - 1): columns number and seats.

    Equal quotients go to the smaller number. Parties without a share get none.
    """
    able = parties.where("share > 0").select("number", "share")
    n, total = able.agg(F.count("*"), F.sum("share")).first()
    if not n:
        return able.select("number", F.lit(0).cast("long").alias("seats"))
    # Rounding with so many seats less, or more, than there are gives too few in all, or too many.
    rounded = lambda count: F.floor(F.col("share") / total * count + 0.5)
    sure = F.greatest(F.lit(0), rounded(seats - n / 2) - 1) if seats > n / 2 else F.lit(0)
    band = able.select("number", "share", sure.cast("long").alias("sure"), (rounded(seats + n / 2) + 1).cast("long").alias("last"))
    left = seats - band.agg(F.sum("sure")).first()[0]
    next_seats = band.select("number", "share", F.explode(F.sequence(F.col("sure") + 1, "last")).alias("seat"))
    ranked = gap_free_key(next_seats.select("number", "seat", (-F.col("share") / (2 * F.col("seat") - 1)).alias("order")), ["order", "number", "seat"], "place")
    won = ranked.where(F.col("place") <= left).groupBy("number").agg(F.count("*").alias("won"))
    return band.join(won, "number", "left").select("number", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("seats"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How many words a mix as large as the collection takes from every row of docs (doc_id, text, source).

    Sources in the order of their code points, null last, have the given weights in turn. A source's target stops
    at ``most`` times its words, and no document is taken more often. Returns doc_id, source, size (words),
    source_size, target and taken (words, repeats counted). Null and empty texts have size 0 and give nothing.
    Repeated rows stay, each with words of its own. The same rows and seed give the same mix in any layout.
    """
    storage_root(docs.sparkSession)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.sum("copies").alias("docs"))
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    sources = gap_free_key(sources.withColumn("last", F.col("source").isNull()), ["last", "source"], "number").withColumn("weight", turn).checkpoint()
    level = fill_level(sources, most)
    shared = sources.withColumn("target", F.least(F.col("source_size") * F.lit(float(most)), F.lit(level) * F.col("weight")))
    n, total, least = shared.agg(F.count("*"), F.sum("source_size"), F.min(F.when(F.col("target") > 0, F.col("target")))).first()
    block = max(1, min(BLOCK, int((least or 0) / SMALLEST)))
    quotas = apportion(shared.select("number", F.col("target").alias("share")), round((total or 0) / block))
    shared = shared.join(quotas, "number", "left").select(
        F.col("source").alias("name"), "number", "source_size", "target", (F.coalesce("seats", F.lit(0)) * block).alias("quota"),
        F.ceil(F.col("docs") / SHARD).alias("shards"),
    ).checkpoint()

    parts = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / SHARD))))
    parts = parts.join(F.broadcast(shared) if n <= FEW_SOURCES else shared, F.col("source").eqNullSafe(F.col("name")))
    drawn = lambda *more: F.xxhash64("doc_id", "size", "part", F.lit(seed), *more)
    parts = parts.withColumn("shard", F.pmod(drawn(), F.col("shards"))).withColumn(
        "copies", F.least(F.lit(SHARD), F.col("copies") - F.col("part") * SHARD)
    )
    so_far = F.sum("words").over(W.partitionBy("number").orderBy("shard"))
    upto = lambda words: F.round(F.col("quota") / block * (words / F.col("source_size")))
    shards = (
        parts.groupBy("number", "shard", "quota", "source_size").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
        .where("words > 0").withColumn("so_far", so_far)
        .select("number", "shard", "words", ((upto(F.col("so_far")) - upto(F.col("so_far") - F.col("words"))) * block).cast("long").alias("wanted"))
    )
    given = F.least("wanted", F.col("words") * most)
    every = parts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).join(shards, ["number", "shard"], "left")
    order = W.partitionBy("number", "shard").orderBy(drawn("copy"), "doc_id", "size", "part", "copy")
    before = F.sum("size").over(order.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), given % F.col("words") - before))
    taken = F.coalesce(F.floor(given / F.col("words")) * F.col("size") + rest, F.lit(0))
    return every.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
