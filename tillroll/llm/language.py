"""Language identification by compression.

Each language has a dictionary of raw text from a bounded random sample of its
documents. A text is compressed with every dictionary, piece by piece, so that its own
words don't take the dictionary's place in long texts; the language with the
smallest output wins. The relative distance to the second smallest is the margin,
and a text whose margin is too narrow is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes of a text compressed at a time.
PIECE = 4000
#: Sampled documents of each language, and characters read of each. With very many languages excerpts get shorter,
#: so that all dictionaries together stay under TOGETHER characters.
SAMPLED, EXCERPT, TOGETHER = 96, 1500, 1 << 26
SETTINGS = dict(window_log=18, hash_log=17, chain_log=16, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
                write_content_size=False, write_checksum=False, write_dict_id=False)


def learn(docs: DataFrame) -> dict[str, bytes]:
    """One dictionary per language from docs (doc_id, text, lang), the most frequent language first.

    Every language that occurs is learned. Null languages and texts without letters teach nothing. Each language's
    documents are dealt into SAMPLED groups by hash of doc_id, and an excerpt of one document of each group is read,
    from a place in the text that the hash picks.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    mixed = F.xxhash64("doc_id", F.lit("language"))
    slots = usable.groupBy("lang", F.pmod(mixed, F.lit(SAMPLED)).alias("slot")).agg(F.min_by("doc_id", mixed).alias("doc_id"), F.count("*").alias("n"))
    slots = slots.toPandas()  # at most SAMPLED rows per language
    if not len(slots):
        return {}
    slots["n"] = slots.groupby("lang")["n"].transform("sum")
    size = max(1, min(EXCERPT, TOGETHER // len(slots)))
    chosen = usable.sparkSession.createDataFrame(slots[["lang", "doc_id", "slot", "n"]])
    start = F.pmod(mixed, F.greatest(F.lit(1), F.length("text") - size + 1)).cast("int") + 1
    excerpt = F.lower(F.substring(F.col("text"), start, F.lit(size))).alias("text")
    rows = usable.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "n", "slot", excerpt).toPandas()
    rows = rows.drop_duplicates().sort_values(["n", "lang", "slot", "text"], ascending=[False, True, True, True])
    return {lang: "\n".join(part["text"]).encode("utf-8", "replace") for lang, part in rows.groupby("lang", sort=False)}


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    """Bytes that each compressor needs for the whole text."""
    data = text.lower().encode("utf-8", "replace")
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
    return [sum(len(c.compress(p)) for p in pieces) for c in compressors]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(**SETTINGS)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def language(text: Column, dictionaries: dict[str, bytes], least_margin: float = 0.002) -> Column:
    """struct(lang string, score double, accepted boolean) of each text.

    ``score`` is the margin, from 0 to 1; with a single language it is 1. A text that all dictionaries
    shorten alike gets the most frequent language and isn't accepted. A text that is null or has no letters,
    and any text if no language was learned, is ``und`` with score 0 and isn't accepted.
    """
    names = list(dictionaries)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = [compressor(d) for d in dictionaries.values()]

        def one(text: str | None) -> tuple[str, float, bool]:
            if not names or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, False
            sizes = compressed_sizes(text, compressors)
            best, *others = sorted(sizes)
            margin = 1 - best / others[0] if others else 1.0
            return names[sizes.index(best)], margin, margin >= least_margin

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "accepted"])

    return classify(text)


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and accepted of every row of docs (doc_id, text); repeated rows and null ids stay."""
    return docs.select("doc_id", language(F.col("text"), dictionaries).alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
