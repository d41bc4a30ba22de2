"""Write documents as token-id files in a byte-aligned variable-length code, and read them back.

Token ids are replaced by their rank in the whole collection, the most frequent token
first, so that common tokens take one byte. The lengths of four numbers share one control
byte, and control bytes stand apart from data bytes; a table of 256 rows turns control
bytes into lengths, and numpy places all data bytes at once.

A token table is a folder on shared storage with two Parquet tables: ``ranks`` maps ranks
to token ids, and ``documents`` holds one row per document in ascending doc_id order, with
the document's control and data bytes. ``part`` numbers the files in that order and
``before`` counts the ids of the documents before it in the same part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

END = 1
#: Words whose ids a Python worker remembers, words handed to the tokenizer as one text, and texts split at a time.
REMEMBERED, TOGETHER, TEXTS = 1 << 21, 256, 2000
#: A letter and the punctuation after it. Some other letters turn into a letter and a mark, which joins the punctuation.
PUNCTUATED = r"([a-zÀ-ÖØ-öø-ÿ])([.,|!?;:*&%#$])"
#: Lengths in bytes of the four numbers under each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space, each distinct word once."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # special tokens' names in a text are ordinary text
        # Lower-case ASCII letters need neither the normalizer nor the split pattern.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.type = np.dtype("<u2" if len(self.ends) <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _one_by_one(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((word, np.array(e.ids, self.type).tobytes()) for word, e in zip(words, encoded))

    def _together(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Words of letters only: each is one run of tokens that closes with a word-end token."""
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for group, e in zip(groups, tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, self.type)
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.known.update((word, data[a:b]) for word, a, b in zip(group, [0, *ends], ends))
            else:
                self._one_by_one(group)

    def learn(self, words: set[str]) -> None:
        """Make sure that all words are known."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted(words.difference(self.known))
        self._together([w for w in new if w.isascii() and w.isalpha()], self.plain)
        self._together([w for w in new if w.isalpha() and not w.isascii()], self.tokenizer)
        self._one_by_one([w for w in new if not w.isalpha()])

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Ids of each text in the tokenizer's number type, closed by END; a null text has only that.

        Each distinct word is looked up once per TEXTS texts, and numpy lays out the ids. Spaces cut off the punctuation
        after a letter, which the tokenizer encodes apart, and A-Z become lower-case, as it makes them.
        """
        end = np.array([END], self.type).tobytes()
        for at in range(0, len(texts), TEXTS):
            lower = pc.ascii_lower(pc.fill_null(texts.slice(at, TEXTS), ""))
            spaced = pc.replace_substring_regex(pc.replace_substring(lower, "\n", " "), PUNCTUATED, r"\1 \2")
            split = pc.split_pattern(spaced.cast(pa.large_string()), " ")
            bounds, words = split.offsets.to_numpy(), split.values.dictionary_encode()
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            self.learn(set(distinct))
            pieces = [*map(self.known.__getitem__, distinct), end]
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.type.itemsize
            starts = np.cumsum(sizes) - sizes
            order = np.insert(words.indices.to_numpy(), bounds[1:], len(distinct))
            after = np.cumsum(sizes[order])
            source = np.repeat(starts[order] - after + sizes[order], sizes[order]) + np.arange(after[-1])
            ids = np.frombuffer(b"".join(pieces), self.type)[source]
            ends = np.append(0, after[bounds[1:] + np.arange(len(bounds) - 1)]) * self.type.itemsize
            yield pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    lengths = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n numbers that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    numbers = np.zeros((n, 4), np.uint8)
    numbers[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every row of docs (doc_id, text), each closed by END, and write a token table at ``path``.

    ``path`` is a new folder. Null texts are empty. Null ids come first; rows that repeat an id stay, in the
    order of their tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        # A worker process keeps a broadcast's value, so later tasks find the words that earlier ones have encoded.
        shared_words = spark.sparkContext.broadcast({"definition": file.read()})
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared_words.value
        words = kept.get("tokenizer") or WordTokenizer(kept["definition"])
        kept["tokenizer"] = words
        for batch in batches:
            at = 0
            for ids in words.encode(batch.column("text")):
                width = pa.array(np.full(len(ids), words.type.itemsize, np.int32))
                columns = [batch.column("doc_id").slice(at, len(ids)), width, ids.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "width", "ids"])
                at += len(ids)

    docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {id_type}, width int, ids binary").write.option(
        "compression", "zstd"
    ).parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for width, ids in zip(batch.column("width").to_pylist(), batch.column("ids")):
                found = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=len(total))
                found[: len(total)] += total
                total = found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64)), pa.array(total[at])], ["id", "n"])

    # One row per token of the vocabulary at most.
    counts = tokens.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ranked = counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)
    spark.createDataFrame(list(enumerate(ranked.tolist())), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(ranked.max(initial=0) + 1, np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, width, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "width", "ids"))):
                numbers = shared.value[np.frombuffer(ids, f"<u{width}")]
                control, data = pack(numbers)
                rows.append({"doc_id": doc_id, "part": part, "before": before, "n_tokens": len(numbers), "control": control, "data": data})
                before += len(numbers)
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", batch.schema.field("doc_id").type), ("part", pa.int32()), ("before", pa.int64()),
                ("n_tokens", pa.int64()), ("control", pa.binary()), ("data", pa.binary()),
            ]))

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(
        encode, f"doc_id {id_type}, part int, before long, n_tokens long, control binary, data binary"
    ).write.option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    ranked = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")["id"].to_numpy(np.uint32)
    documents = spark.read.parquet(f"{path}/documents")
    totals = sorted(documents.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row per file
    starts = dict(zip([part for part, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))
    shared = spark.sparkContext.broadcast((ranked, starts))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, first = shared.value
        for batch in batches:
            column = {c: batch.column(c).to_pylist() for c in ("part", "before", "n_tokens", "control", "data")}
            start = [first[p] + b for p, b in zip(column["part"], column["before"])]
            texts = [ids[unpack(c, d, n)].astype("<u4").tobytes() for c, d, n in zip(column["control"], column["data"], column["n_tokens"])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(start, pa.int64()), batch.column("n_tokens"), pa.array(texts, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(decode, f"doc_id {id_type}, start long, n_tokens long, ids binary")
