"""Count which tokens of two tokenizers stand for the same bytes in a collection of texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at one byte, a
group ends; within a group every pair of tokens that share bytes is a link. Most groups hold
one token of either vocabulary with the same bytes. For those, an array from A's ids to
B's ids with equal bytes is made once, and their links are counted in a vector as long as
A's vocabulary. Only other pairs are shuffled, and only once per chunk of documents.

1. ``chunks``: documents are gathered into chunks, cut at single spaces between words, and
   each distinct piece is encoded once. Neither tokenizer joins characters across such a
   space. A chunk keeps its documents as numbers of pieces, and its pieces as numbers of pairs.
2. ``pairs``: the counts of all chunks are added up; each pair is one entry per chunk, however
   often it occurs, so no frequent pair makes a task large.
3. Each chunk gets the totals of its pairs and adds them up for its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.sources.sinks import LARGE_ROWS, new_location

#: A space between two characters that aren't white space.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: Pieces from which a chunk is closed, and pieces encoded at a time. Documents are never split.
CHUNK, TOGETHER = 1 << 20, 20_000
#: A pair is one number: A's id in the upper half, B's in the lower.
HALF = 32
LOWER = (1 << HALF) - 1
#: Documents and their results; pieces of each document and spots of each piece; counts of equal tokens by A's id, other pairs and their counts.
CHUNK_COLUMNS = ["chunk", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "groups", "sizes", "pieces", "n_spots", "spots", "same", "pairs", "counts"]


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others in turn for the characters from 256 on.
    """
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    own = [c for c in alphabet if c < 256]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(c): b for c, b in chain(zip(own, own), zip(alphabet[len(own) :], others))}


@dataclass
class Pieces:
    """Encoded pieces, one row each: numbers of tokens, groups and links, the groups as text, whether the bytes agree; and all links as pairs."""

    a: np.ndarray
    b: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    texts: list[str]
    sound: np.ndarray
    pairs: np.ndarray


@dataclass
class Alignment:
    """What ``align_texts`` finds, as two tables.

    ``documents``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is B's id's most
    frequent one, ties included), count_sum (over the links, how often their pair occurs anywhere) and groups
    (SHA-256 of the groups as decimal ids, like ``a1,a2|b1;a3|b2``; empty without tokens).
    ``pairs``: a, b and n, the number of links between two ids in all texts.
    """

    documents: DataFrame
    pairs: DataFrame


class Aligner:
    """Two tokenizers with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True  # special tokens' names in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        characters = byte_characters()
        self.a_bytes = [b""] * (max(self.a.get_vocab().values()) + 1)
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(map(characters.get, token)) if all(c in characters for c in token) else token.encode()
        spelled = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)
        ]
        by_bytes = {token: i for i, token in reversed([*enumerate(self.b_bytes)])}
        #: B's id with the same bytes for each id of A, or -1.
        self.same = np.array([by_bytes.get(token, -1) for token in self.a_bytes])
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        self.decimal = np.array([*map(str, range(max(len(self.a_bytes), len(self.b_bytes))))], object)

    def encode(self, pieces: list[str]) -> Pieces:
        """Encode a space and each piece with A, and the piece with B, which adds the space itself."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]
        b = self.b.encode(pieces, num_threads=1)
        whole = lambda ids, tokens: b"".join([tokens[i] for i in ids])
        sound = np.array([(" " + p).encode() == whole(i, self.a_bytes) == whole(j, self.b_bytes) for p, i, j in zip(pieces, a, b)], bool)
        if not sound.all():
            a, b = ([ids if ok else [] for ids, ok in zip(side, sound)] for side in (a, b))
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(pieces)) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        # Sound pieces have the same bytes on both sides, so their ends stay together when all are laid end to end.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends, joint = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        piece = np.repeat(np.arange(len(pieces)), n_a)
        per_piece = lambda tokens: np.bincount(piece[tokens], minlength=len(pieces))
        last = np.zeros(len(joint), bool)
        last[np.searchsorted(joint, a_ends[np.cumsum(n_a)[sound] - 1])] = True
        return Pieces(
            n_a, n_b, per_piece(np.searchsorted(a_ends, joint)), per_piece(a_at),
            self._texts(a, b, np.searchsorted(joint, a_ends), np.searchsorted(joint, b_ends), last, sound), sound, a[a_at] << HALF | b[b_at],
        )

    def _texts(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last: np.ndarray, sound: np.ndarray) -> list[str]:
        """Each piece's groups as decimal ids, like ``a1,a2|b1;a3|b2``."""
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        step = np.diff(side, append=-1)
        marks = np.where(step == 0, ",", np.where(side % 2 == 0, "|", np.where(last[side // 2], "\n", ";")))
        written = np.empty(2 * len(order), object)
        written[::2], written[1::2] = self.decimal[np.concatenate([a, b])[order]], marks
        texts = iter("".join(written.tolist()).split("\n"))
        return [next(texts) if ok else "" for ok in sound]


class Numbers(dict):
    """Numbers pieces in the order in which they are met."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of the given sizes."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _chunk(aligner: Aligner, key: int, ids: pa.Array, texts: list[np.ndarray], pieces: list[str]) -> pa.RecordBatch:
    """One row with a chunk's documents, pieces and pairs, and with all results that need no totals."""
    parts = [aligner.encode(pieces[i : i + TOGETHER]) for i in range(0, len(pieces), TOGETHER)]
    join = lambda name: np.concatenate([np.zeros(0, np.int64), *(getattr(p, name) for p in parts)])
    flat, sizes = np.concatenate(texts), np.array([*map(len, texts)])
    known = (sizes > 0) & (sums(join("sound")[flat], sizes) == sizes)
    flat, sizes = flat[np.repeat(known, sizes)], np.where(known, sizes, 0)
    counts = [sums(join(name)[flat], sizes) for name in ("a", "b", "groups", "links")]
    written = [*chain.from_iterable(p.texts for p in parts)]
    digest = lambda text: hashlib.sha256(";".join([written[i] for i in text]).encode()).hexdigest()
    digests = [digest(text.tolist()) if ok else "" for text, ok in zip(texts, known)]

    links, n_links = join("pairs"), join("links")
    times = np.repeat(np.bincount(flat, minlength=len(pieces)), n_links)
    a = links >> HALF
    equal = aligner.same[a] == links & LOWER
    others, place = np.unique(links[~equal], return_inverse=True)
    # Pairs of equal tokens are numbered by A's id, the others after them.
    spots = a.copy()
    spots[~equal] = len(aligner.same) + place
    tally = lambda at, n, chosen: np.bincount(at, weights=times[chosen], minlength=n).astype(np.int64)
    rows = lambda values, kind=pa.int64(): pa.array([values], pa.list_(kind))
    packed = lambda values: pa.array([values.astype(np.uint32).tobytes()], pa.binary())
    return pa.RecordBatch.from_arrays([
        pa.array([key], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *map(rows, counts), rows(digests, pa.string()),
        packed(sizes), packed(flat), packed(n_links), packed(spots),
        rows(tally(a[equal], len(aligner.same), equal)), rows(others), rows(tally(place, len(others), ~equal)),
    ], CHUNK_COLUMNS)


def align_texts(docs: DataFrame, a_file: str, b_file: str) -> Alignment:
    """Align the tokens of every row of docs (doc_id, text).

    ``a_file`` is a byte-level tokenizer's definition, ``b_file`` a sentencepiece model that adds a space in
    front, so A gets one as well. Null and empty texts have no tokens, nor have texts whose bytes either
    tokenizer doesn't give back. Repeated rows and null ids stay and count as often as they occur.
    """
    spark = docs.sparkSession
    path = new_location(spark, "token-alignment")
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        files = {"definition": a.read(), "model": b.read()}
    same = Aligner(**files).same
    shared = spark.sparkContext.broadcast(files)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part, chunk = Aligner(**shared.value), TaskContext.get().partitionId(), 0
        ids, texts, numbers, size = [], [], Numbers(), 0
        for batch in batches:
            first = 0
            for at, text in enumerate(batch.column("text").to_pylist(), 1):
                cut = CUT.split(text) if text else []
                texts.append(np.fromiter(map(numbers.__getitem__, cut), np.uint32, len(cut)))
                size += len(cut)
                if size >= CHUNK:
                    ids.append(batch.column("doc_id").slice(first, at - first))
                    yield _chunk(aligner, part << 32 | chunk, pa.concat_arrays(ids), texts, list(numbers))
                    ids, texts, numbers, size, chunk, first = [], [], Numbers(), 0, chunk + 1, at
            ids.append(batch.column("doc_id").slice(first))
        if texts:
            yield _chunk(aligner, part << 32 | chunk, pa.concat_arrays(ids), texts, list(numbers))

    longs = "array<long>"
    kinds = ["long", f"array<{id_type}>", *[longs] * 4, "array<string>", *["binary"] * 4, *[longs] * 3]
    docs.select("doc_id", "text").mapInArrow(gather, ", ".join(map(" ".join, zip(CHUNK_COLUMNS, kinds)))).write.options(
        **LARGE_ROWS
    ).parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")

    equal = np.zeros(len(same), np.int64)
    for r in chunks.select(F.posexplode("same")).where("col > 0").groupBy("pos").agg(F.sum("col").alias("n")).collect():
        equal[r.pos] = r.n  # one row per id of A at most
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "counts"))).select("chunk", F.col("pos").alias("at"), "col.pairs", "col.counts")
    asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("n")).write.parquet(f"{path}/pairs")
    totals = spark.read.parquet(f"{path}/pairs")
    highest = np.zeros(1 << max(1, int(same.max(initial=0)).bit_length()), np.int64)
    b_id = F.col("pair").bitwiseAND(F.lit(LOWER))
    for r in totals.groupBy(b_id.alias("b")).agg(F.max("n").alias("n")).collect():  # one row per id of B at most
        if r.b >= len(highest):
            highest = np.concatenate([highest, np.zeros(r.b + 1 - len(highest), np.int64)])
        highest[r.b] = r.n
    np.maximum.at(highest, same[equal > 0], equal[equal > 0])

    def finish(own: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = own.drop_columns("doc_ids").to_pylist()
        others = np.array(row["pairs"], np.int64)
        counts = np.concatenate([equal, np.zeros(len(others), np.int64)])
        counts[len(equal) + answers["at"].to_numpy()] = answers["n"].to_numpy()
        best = counts == highest[np.concatenate([same, others & LOWER])]
        sizes, flat, n_spots, spots = (np.frombuffer(row[c], np.uint32).astype(np.int64) for c in ("sizes", "pieces", "n_spots", "spots"))
        per_text = lambda values: sums(sums(values[spots], n_spots)[flat], sizes)
        results = {c: pa.array(row[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")}
        results |= {"n_best": pa.array(per_text(best)), "count_sum": pa.array(per_text(counts)), "groups": pa.array(row["groups"], pa.string())}
        return pa.table({"doc_id": own["doc_ids"].combine_chunks().flatten(), **results})

    answers = asked.join(totals, F.col("pairs") == F.col("pair")).select("chunk", "at", "n")
    documents = spark.read.parquet(f"{path}/chunks").drop("same", "counts").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        finish, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
    found = [(int(i), int(same[i]), int(equal[i])) for i in np.flatnonzero(equal)]
    pairs = totals.select(F.shiftright("pair", HALF).alias("a"), b_id.alias("b"), "n").unionByName(spark.createDataFrame(found, "a long, b long, n long"))
    return Alignment(documents, pairs)
