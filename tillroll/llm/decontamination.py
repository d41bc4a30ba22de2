"""Find benchmark passages in documents with spaced-seed hashing.

A spaced seed hashes the tokens at the marked positions of a window and ignores the
others, so a substituted token spoils only the seeds that mark it. Documents and
benchmark are hashed with the same masks; documents keep only the hashes that a
fixed-size Bloom filter of the benchmark's hashes may hold, with the tokens around
them. A join on the hash removes the filter's false alarms and aligns document and
item. Each alignment is then verified token by token: the longest stretch counts in which
the stated share of tokens agrees, wherever it starts in the item, so that quoting a part
of an item is found as well.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import storage_root

#: Positions of a window that count (1) and that may differ (0).
MASKS = ("111011", "1111001", "10010111")
#: Tokens from which an item may differ in some of them; shorter items count as exact sequences.
#: At a share of 0.8 the masks find every stretch of 8 to 20 tokens, whichever of them differ.
TOLERANT = 8
#: Tokens in an item at least, and in a quoted part of one; shorter ones are too likely to occur by chance.
LEAST_ITEM, LEAST_QUOTE = 5, 13
#: Tokens kept on both sides of the seeds found in a document.
AROUND = 50
#: Bits of the Bloom filter: 8 MB whatever the benchmark's size.
FILTER_BITS = 1 << 26
#: Distinct words whose hashes a task remembers.
REMEMBERED = 1 << 20

ASCII_WORDS = bytes(32 if chr(i) in string.punctuation else i for i in range(256))


class TokenHashes(dict):
    """XXH64 of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) or 1
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the text's words in lower case, without ASCII punctuation; never zero."""
        words = (text or "").lower().encode("utf-8", "replace").translate(ASCII_WORDS).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def seed_hashes(tokens: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at each position where its window fits."""
    n = len(tokens) - len(mask) + 1
    total = np.full(max(0, n), int(mask, 2), np.uint64)
    for i, kept in enumerate(mask):
        if kept == "1" and n > 0:
            total = (total ^ tokens[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def filter_spots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each hash in the filter."""
    return hashes & np.uint64(FILTER_BITS - 1), (hashes >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)


def masks_for(size: int) -> tuple[str, ...]:
    """The masks for an item of ``size`` tokens: a short one is hashed as a whole."""
    return MASKS if size >= TOLERANT else ("1" * size,)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = TokenHashes()
    for batch in batches:
        rows = []
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
            tokens = known.of(text)
            if len(tokens):
                seeds = [{"hash": int(h), "at": i} for m in masks_for(len(tokens)) for i, h in enumerate(seed_hashes(tokens, m).view(np.int64))]
                key = xxhash.xxh64_intdigest(tokens.tobytes() + f"{item}".encode()) >> 1
                rows.append({"item_id": item, "item": key, "wanted": tokens.view(np.int64).tolist(), "seeds": seeds})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("item_id", batch.schema.field("item_id").type), ("item", pa.int64()), ("wanted", pa.list_(pa.int64())),
            ("seeds", pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())]))),
        ]))


def benchmark_filter(seeds: DataFrame) -> np.ndarray:
    """The Bloom filter of column hash as FILTER_BITS / 64 numbers."""
    spots = F.array(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(FILTER_BITS - 1)))
    spot = seeds.select(F.explode(spots).alias("spot"))
    words = spot.groupBy(F.shiftright("spot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("bits")
    ).toPandas()  # at most FILTER_BITS / 64 rows
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _regions(doc_ids: list, texts: list, known: TokenHashes, table: np.ndarray, masks: list[str]) -> Iterator[dict]:
    """The parts of each text that may hold an item or a part of one: their tokens, and the seeds found with their positions."""
    for doc_id, text in zip(doc_ids, texts):
        tokens = known.of(text)
        hits, hashes = [], []
        for mask in masks:
            found = seed_hashes(tokens, mask)
            one, two = filter_spots(found)
            held = (table[one >> np.uint64(6)] >> (one & np.uint64(63))) & (table[two >> np.uint64(6)] >> (two & np.uint64(63))) & np.uint64(1)
            at = np.flatnonzero(held)
            hits.append(at)
            hashes.append(found[at])
        at, hashed = np.concatenate(hits), np.concatenate(hashes)
        if not len(at):
            continue
        order = np.argsort(at, kind="stable")
        at, hashed = at[order], hashed[order].view(np.int64)
        padded = np.concatenate([np.zeros(AROUND, np.uint64), tokens, np.zeros(AROUND, np.uint64)]).view(np.int64)
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > AROUND) + 1):
            first, last = at[part[0]], at[part[-1]]
            region = padded[first : last + 2 * AROUND + 1]
            yield {
                "doc_id": doc_id, "region": xxhash.xxh64_intdigest(region.tobytes() + f"{doc_id} {first}".encode()) >> 1,
                "start": int(first), "tokens": region.tolist(),
                "seeds": [{"hash": int(hashed[i]), "at": int(at[i] - first)} for i in part],
            }


def longest_stretch(same: np.ndarray, least_share: float) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least ``least_share`` of the tokens agree.

    That is the whole item if enough of it agrees, or else a stretch that begins and ends with agreeing tokens.
    """
    if same.sum() >= least_share * len(same) - 1e-9:
        return 0, len(same)
    at = np.flatnonzero(same)
    if not len(at):
        return 0, 0
    # A stretch is good enough if this balance doesn't fall from its start to its end.
    before = np.arange(len(at)) - least_share * at
    after = before + 1 - least_share
    first = np.searchsorted(-np.minimum.accumulate(before), -after - 1e-9)
    best = np.argmax(at - at[first])
    return int(at[first[best]]), int(at[best]) + 1


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, least_quote: int = LEAST_QUOTE, least_item: int = LEAST_ITEM
) -> DataFrame:
    """Benchmark items found in documents, whole or in part: doc_id, item_id, share, position and words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. One row per pair, with the longest stretch of
    the item in which at least ``least_share`` of the words agree: that share, where the stretch starts in the
    document (in words, from 0) and its number of words. Parts of an item count from ``least_quote`` words on.
    Of equally long stretches the one with the larger share counts, then the one that starts first in the document.
    Items count from ``least_item`` words on; under TOLERANT words all of an item's words must stand there as they
    are. Null texts match nothing; repeated rows change nothing.
    """
    spark = docs.sparkSession
    storage_root(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = (
        benchmark.select("item_id", "text")
        .mapInArrow(_items, f"item_id {item_type}, item long, wanted array<long>, seeds array<struct<hash:long,at:int>>")
        .where(F.size("wanted") >= least_item)
        .checkpoint()
    )
    # Documents are searched for short items of the lengths that occur, fewer than TOLERANT.
    short = items.where(F.size("wanted") < TOLERANT).select(F.size("wanted").alias("n")).distinct().collect()
    masks = [*MASKS, *sorted(masks_for(r.n)[0] for r in short)]
    seeds = items.select("item", F.explode("seeds").alias("s")).select("item", "s.hash", F.col("s.at").alias("seed_at"))
    table = spark.sparkContext.broadcast(benchmark_filter(seeds))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TokenHashes()
        for batch in batches:
            rows = _regions(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), known, table.value, masks)
            yield pa.RecordBatch.from_pylist(list(rows), schema=pa.schema([
                ("doc_id", batch.schema.field("doc_id").type), ("region", pa.int64()), ("start", pa.int32()), ("tokens", pa.list_(pa.int64())),
                ("seeds", pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())]))),
            ]))

    regions = docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, region long, start int, tokens array<long>, seeds array<struct<hash:long,at:int>>"
    ).checkpoint()
    found = regions.select("region", F.explode("seeds").alias("s")).select("region", "s.hash", "s.at")
    aligned = (
        found.join(seeds, "hash")
        .select("region", "item", (F.col("at") - F.col("seed_at")).alias("shift"))
        .distinct()
        .checkpoint()
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            tokens, wanted = batch.column("tokens"), batch.column("wanted")
            for i, (shift, start) in enumerate(zip(batch.column("shift").to_pylist(), batch.column("start").to_pylist())):
                there, item = (c[i].values.to_numpy() for c in (tokens, wanted))
                # Where the item begins among the region's tokens; a long item may begin before them or end after them.
                offset = shift + AROUND
                a, b = max(0, -offset), min(len(item), len(there) - offset)
                same = np.zeros(len(item), bool)
                same[a:b] = there[a + offset : b + offset] == item[a:b]
                first, end = longest_stretch(same, least_share)
                whole = end - first == len(item)
                rows.append((float(same[first:end].mean()), start + shift + first, end - first) if whole or end - first >= least_quote else (None, None, None))
            share, position, words = zip(*rows) if rows else ((), (), ())
            found = pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("item_id"), pa.array(share, pa.float64()), pa.array(position, pa.int32()), pa.array(words, pa.int32()),
            ], ["doc_id", "item_id", "share", "position", "words"])
            yield found.filter(found.column("share").is_valid())

    return (
        aligned.join(regions.drop("seeds").distinct(), "region")
        .join(items.drop("seeds").distinct(), "item")
        .select("doc_id", "item_id", "start", "shift", "tokens", "wanted")
        .mapInArrow(verify, f"doc_id {id_type}, item_id {item_type}, share double, position int, words int")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("words", "share", (-F.col("position")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", "best.share", (-F.col("best.back")).alias("position"), "best.words")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, least_quote: int = LEAST_QUOTE) -> DataFrame:
    """The rows of docs, with all their columns, whose texts hold no benchmark item or part of one; null ids stay."""
    leaked = leaked_passages(docs, benchmark, least_share, least_quote).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
