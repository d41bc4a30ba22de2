"""Score texts with a Katz backoff language model learned from the same collection.

A word is predicted from the ``order - 1`` words before it. An n-gram seen in training has
its Good-Turing discounted relative frequency; any other takes the probability given one
word less, times the backoff weight of its history, and so on down to single words. A word
never seen gets the mass that discounting left over. Weights are exact: after any history
the probabilities of all known words, the end and "any unknown word" add up to one. The end
of a text is a token, and stands before the first word as well; no history reaches further.

Nearly every n-gram of a text is rare, so the tables of counts are as large as the corpus
and can't be sent to its readers. Instead documents are gathered into chunks of some
millions of tokens, and each chunk asks for what it needs, each distinct n-gram once:

1. ``chunks``: the tokens of each chunk, as numbers into the chunk's own vocabulary.
2. ``counts``, partitioned by order: every chunk sends its distinct n-grams as sorted
   64-bit hashes with their training counts, dealt by hash range. A range adds them up and
   answers each chunk in the order of its question. One chunk is told to own an n-gram,
   and a chunk learns which n-grams no other chunk holds.
3. ``sums``: each chunk evaluates its tokens up to the backoff weights. A history that no
   other chunk holds is settled there. For others the chunk adds up the probabilities of
   the n-grams it owns, and ranges of histories combine these.
4. Those backoff weights come back, and each document's score is complete.

A frequent n-gram is one entry per chunk, however often it occurs, so no key makes a
task large. All tables are Parquet on shared storage, so a lost executor repeats one step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import LARGE_ROWS, new_location

#: Tokens from which a chunk is closed. Documents are never split.
CHUNK = 3 << 19
#: Counts up to this are discounted; larger ones are reliable.
RELIABLE = 5
#: The end of a text has number 0 in each chunk; no word hashes to its value.
END = 0
#: Probabilities that chunks add up are sent as whole multiples of 1 / UNIT. They take less room than doubles, and add up the same in any order.
UNIT = 1 << 40


@dataclass(frozen=True)
class Discounts:
    """Factors of the counts 0 to RELIABLE + 1 (which stands for all larger ones), and the corpus totals."""

    factors: np.ndarray
    tokens: int
    types: int
    kept: float

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, RELIABLE + 1)]

    def lost(self, rare: np.ndarray) -> np.ndarray:
        """What discounting takes off, from how many n-grams occur once, twice and so on up to RELIABLE times."""
        times = np.arange(1, RELIABLE + 1)
        return (times * (1 - self.factors[times])) @ rare


def good_turing(frequencies: np.ndarray, tokens: int) -> Discounts:
    """Katz's discounts from how many n-grams occur r times, for r up to RELIABLE + 1 and then for all larger r.

    Where the frequencies are too irregular for a factor between 0 and 1, half a count is taken off instead.
    """
    n = np.asarray(frequencies, np.float64)
    factors = np.ones(RELIABLE + 2)
    common = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        estimate = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        factors[r] = estimate if 0 < estimate < 1 else 1 - 0.5 / r
    lost = sum(r * n[r] * (1 - factors[r]) for r in range(1, RELIABLE + 1))
    return Discounts(factors, int(tokens), int(n[1:].sum()), tokens - lost)


class Vocabulary(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, chunk = TaskContext.get().partitionId(), 0
    ids, learns, texts, size, words = [], [], [], 0, Vocabulary()
    id_type = None

    def closed() -> pa.RecordBatch:
        hashes = np.array([END, *(xxhash.xxh64_intdigest(w) | 1 for w in words)], np.uint64)
        return pa.RecordBatch.from_arrays([
            pa.array([part << 32 | chunk], pa.int64()), pa.array([ids], pa.list_(id_type)), pa.array([learns], pa.list_(pa.bool_())),
            pa.array([[len(t) for t in texts]], pa.list_(pa.int32())), pa.array([hashes.tobytes()], pa.binary()),
            pa.array([_packed(np.concatenate(texts))], pa.binary()),
        ], ["chunk", "doc_ids", "learns", "sizes", "words", "tokens"])

    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for doc_id, text, learn in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "learns"))):
            split = (text or "").encode("utf-8", "replace").lower().split()
            tokens = np.zeros(len(split) + 1, np.uint32)
            tokens[:-1] = np.fromiter(map(words.__getitem__, split), np.uint32, len(split))
            ids.append(doc_id), learns.append(bool(learn)), texts.append(tokens)
            size += len(tokens)
            if size >= CHUNK:
                yield closed()
                ids, learns, texts, size, words, chunk = [], [], [], 0, Vocabulary(), chunk + 1
    if ids:
        yield closed()


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte: first bytes first, compressed. Small values leave long runs of zeros, which take no room."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as the gaps between them."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


@dataclass(frozen=True)
class Grams:
    """The distinct n-grams of one order in a chunk.

    ``keys`` are their sorted hashes and ``at`` gives the one that ends in each token, where ``fits`` holds.
    ``history`` and ``shorter`` are those without the last and the first word, among the order below.
    """

    keys: np.ndarray
    at: np.ndarray
    fits: np.ndarray
    history: np.ndarray | None = None
    shorter: np.ndarray | None = None


class Chunk:
    """The tokens of a chunk. Its n-grams are made order by order, so that no more than two orders are in memory."""

    def __init__(self, row: dict, order: int) -> None:
        self.words, self.tokens, self.order = np.frombuffer(row["words"], np.uint64), _unpacked(row["tokens"], np.uint32), order
        self.sizes = np.array(row["sizes"])
        self.learns = np.repeat(np.array(row["learns"], bool), self.sizes)
        self.by_hash = np.argsort(self.words, kind="stable")

    def document(self) -> np.ndarray:
        """The number of each token's document."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def hashes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Of each order from 2 on, the hash of the n-gram that ends in each token, and whether the text reaches that far back."""
        place = np.arange(len(self.tokens), dtype=np.int32) - np.repeat((np.cumsum(self.sizes) - self.sizes).astype(np.int32), self.sizes)
        hashes = self.words[self.tokens]
        padded = np.concatenate([np.full(self.order, END, np.uint64), hashes])
        for n in range(2, self.order + 1):
            hashes = _mixed(padded[self.order - n + 1 :][: len(hashes)], hashes)
            yield hashes, place >= n - 2

    def learned(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Of each order, the sorted hashes of the distinct n-grams and how often each occurs in the texts to learn from."""
        yield self.words[self.by_hash], np.bincount(self.tokens[self.learns], minlength=len(self.words))[self.by_hash]
        for hashes, fits in self.hashes():
            keys, own = np.unique(hashes[fits]), np.sort(hashes[fits & self.learns])
            yield keys, np.diff(np.searchsorted(own, keys), append=len(own))

    def grams(self) -> Iterator[Grams]:
        """The distinct n-grams of each order."""
        rank = np.empty(len(self.words), np.int32)
        rank[self.by_hash] = np.arange(len(self.words))
        below = Grams(self.words[self.by_hash], rank[self.tokens], np.ones(len(self.tokens), bool))
        yield below
        for hashes, fits in self.hashes():
            keys, first, inverse = np.unique(hashes[fits], return_index=True, return_inverse=True)
            first, at = np.flatnonzero(fits)[first], np.zeros(len(self.tokens), np.int32)
            at[fits] = inverse
            del inverse
            below = Grams(keys, at, fits, self.before(below)[first], below.at[first])
            yield below

    @staticmethod
    def before(grams: Grams) -> np.ndarray:
        """The n-gram that ends before each token. Each text ends with END, the first of all hashes."""
        return np.concatenate([np.zeros(1, np.int32), grams.at[:-1]])


def _ranges(keys: np.ndarray, n: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of those of n equal hash ranges in which sorted keys lie."""
    limits = np.array([(i << 64) // n for i in range(1, n)], np.uint64)
    ends = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]]).tolist()
    return ((part, a, b) for part, (a, b) in enumerate(zip(ends, ends[1:])) if b > a)


def _count(table: pa.Table) -> pa.Table:
    """Add up one range's counts and answer each chunk with 4 * total, + 1 if it owns the n-gram; or with 3 if no other chunk asked.

    What no other chunk holds has the count that the chunk itself has sent.
    """
    sent = [_unpacked_keys(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([_unpacked(c, np.int64) for c in table["counts"].to_pylist()])
    _, first, at = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
    totals = np.bincount(at, weights=counts).astype(np.int64)
    answers = np.where(np.bincount(at) == 1, 3, 4 * totals)[at]
    answers[first] |= 1
    totals = totals[at]
    rows, ends = [], np.cumsum([0, *map(len, sent)])
    for gram, part, chunk, a, b in zip(*(table[c].to_pylist() for c in ("gram", "part", "chunk")), ends, ends[1:]):
        own = totals[a:b][answers[a:b] % 2 == 1]
        frequencies = np.bincount(np.minimum(own, RELIABLE + 2), minlength=RELIABLE + 3).tolist()
        rows.append({"gram": gram, "part": part, "chunk": chunk, "totals": _packed(answers[a:b]), "frequencies": [*frequencies, int(own.sum())]})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("gram", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("totals", pa.binary()), ("frequencies", pa.list_(pa.int64())),
    ]))


def _log_weights(lost: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Backoff weights times (count of the history + 1): the mass that its seen n-grams leave by their own order and by the one below.

    Each history is followed by a token wherever it occurs, so its n-grams leave what discounting took off them, and 1.
    """
    return np.log10((1 + lost) / (1 - lower))


def _weigh(table: pa.Table, discounts: list[Discounts]) -> pa.Table:
    """Combine one range's sums over seen n-grams and answer each chunk with the logarithms of the weights that it wants."""
    sent = [_unpacked_keys(k) for k in table["keys"].to_pylist()]
    _, at = np.unique(np.concatenate(sent), return_inverse=True)
    lost = np.concatenate([discounts[table["gram"][0].as_py() - 1].lost(_unpacked(r, np.int32).reshape(RELIABLE, -1)) for r in table["rare"].to_pylist()])
    lower = np.concatenate([_unpacked(v, np.int64) for v in table["lower"].to_pylist()]) / UNIT
    weights = _log_weights(np.bincount(at, weights=lost), np.bincount(at, weights=lower))[at]
    ends = np.cumsum([0, *map(len, sent)])
    rows = []
    for g, p, c, wanted, a, b in zip(*(table[c].to_pylist() for c in ("gram", "part", "chunk", "wanted")), ends, ends[1:]):
        chosen = weights[a:b][_unpacked(wanted, np.bool_)]
        if len(chosen):
            rows.append({"gram": g, "part": p, "chunk": c, "weights": _packed(chosen)})
    return pa.Table.from_pylist(rows, schema=pa.schema([("gram", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("weights", pa.binary())]))


def _in_order(answers: pa.Table, column: str) -> dict[int, list[bytes]]:
    """A chunk's answers by order, each list by hash range."""
    found: dict[int, list[bytes]] = {}
    for gram, _, data in sorted(zip(*(answers[c].to_pylist() for c in ("gram", "part", column)))):
        found.setdefault(gram, []).append(data)
    return found


def score_texts(docs: DataFrame, learns: Column, order: int = 3) -> DataFrame:
    """Score every row of docs (doc_id, text) with a model of the rows for which ``learns`` holds.

    ``order`` is the length of the longest n-grams, 2 or more. Words are what white space of ASCII separates,
    with A-Z as a-z, and each text has one end token. Returns doc_id, learned, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by add-half word frequencies) and score (by the
    backoff model). A null text is empty: only its end is scored. Repeated rows stay and count as often as they
    occur. Without any text to learn from, every token is unknown and both scores are 0.
    """
    spark = docs.sparkSession
    path = new_location(spark, "language-model")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns")).mapInArrow(
        _chunks, f"chunk long, doc_ids array<{id_type}>, learns array<boolean>, sizes array<int>, words binary, tokens binary"
    ).write.options(**LARGE_ROWS).parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    # A range holds about as many n-grams of one order as two chunks.
    parts = max(chunks.count() // 2, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in chain.from_iterable(batch.slice(i, 1).to_pylist() for i in range(len(batch))):
                for n, (keys, counts) in enumerate(Chunk(row, order).learned(), 1):
                    rows = [
                        {"gram": n, "part": part, "chunk": row["chunk"], "keys": _packed_keys(keys[a:b]), "counts": _packed(counts[a:b])}
                        for part, a, b in _ranges(keys, parts)
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                        ("gram", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                    ]))

    questions = chunks.mapInArrow(ask, "gram int, part int, chunk long, keys binary, counts binary")
    questions.repartition(parts, "gram", "part").groupBy("gram", "part").applyInArrow(
        _count, "gram int, part int, chunk long, totals binary, frequencies array<long>"
    ).write.options(**LARGE_ROWS).partitionBy("gram").parquet(f"{path}/counts")
    counts = spark.read.schema("part int, chunk long, totals binary, frequencies array<long>, gram int").parquet(f"{path}/counts")
    found = {(r.gram, r.pos): r.n for r in counts.select("gram", F.posexplode("frequencies")).groupBy("gram", "pos").agg(F.sum("col").alias("n")).collect()}
    discounts = []
    for n in range(1, order + 1):
        *frequencies, tokens = [found.get((n, i), 0) for i in range(RELIABLE + 4)]
        discounts.append(good_turing(np.array(frequencies), tokens))
    single = discounts[0]

    def evaluate(own: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = own.to_pylist()
        chunk, rows = Chunk(row, order), []
        orders = chunk.grams()
        grams = next(orders)
        sent = _in_order(answers, "totals")
        told = {n: np.concatenate([np.zeros(0, np.int64), *(_unpacked(t, np.int64) for t in sent.get(n, []))]) for n in range(1, order + 1)}
        answered = lambda grams, answer: np.where(answer == 3, np.bincount(grams.at[grams.fits & chunk.learns], minlength=len(answer)), answer // 4)
        totals = answered(grams, told[1])
        known = totals[grams.at]
        base = np.log10((known + 0.5) / (single.tokens + 0.5 * (single.types + 1)))
        chances = single.discounted(totals) / (single.tokens + 1)
        chances[totals == 0] = 1 - single.kept / (single.tokens + 1)
        with np.errstate(divide="ignore"):
            scores = np.log10(chances)[grams.at]
        waiting, asked_before = [], 0
        for n in range(2, order + 1):
            below, grams = grams, next(orders)
            answer, histories, alone = told[n], totals, told.pop(n - 1) == 3
            totals = answered(grams, answer)
            higher = discounts[n - 1].discounted(totals) / (histories[grams.history] + 1)
            owned = (answer & 1 > 0) & (totals > 0)
            lower = np.bincount(grams.history[owned], weights=chances[grams.shorter[owned]], minlength=len(below.keys))
            rare = np.stack([
                np.bincount(grams.history[owned & (totals == r)], minlength=len(below.keys)).astype(np.int32) for r in range(1, RELIABLE + 1)
            ])
            # Where an n-gram is seen, what shorter ones gave no longer counts, weights included.
            direct = grams.fits.copy()
            direct[grams.fits] = totals[grams.at[grams.fits]] > 0
            scores[direct] = np.log10(higher[grams.at[direct]])
            waiting = [(at[~direct[at]], places[~direct[at]]) for at, places in waiting]
            history = chunk.before(below)
            backs_off = np.flatnonzero(grams.fits & ~direct)
            backs_off = backs_off[histories[history[backs_off]] > 0]
            scores[backs_off] -= np.log10(histories[history[backs_off]] + 1)
            here = alone[history[backs_off]]
            local = history[backs_off[here]]
            scores[backs_off[here]] += _log_weights(discounts[n - 1].lost(rare[:, local]), lower[local])
            later = backs_off[~here]
            wanted, used = np.zeros((2, len(below.keys)), bool)
            wanted[history[later]] = True
            used[grams.history[owned]] = True
            asked = np.flatnonzero((used | wanted) & ~alone)
            place = np.cumsum(wanted) - 1 + asked_before
            waiting.append((later, place[history[later]]))
            asked_before += int(wanted.sum())
            for part, a, b in _ranges(below.keys[asked], parts):
                at = asked[a:b]
                rows.append({
                    "gram": n, "part": part, "chunk": row["chunk"], "keys": _packed_keys(below.keys[at]),
                    "rare": _packed(rare[:, at].ravel()), "lower": _packed(np.rint(lower[at] * UNIT).astype(np.int64)), "wanted": _packed(wanted[at]),
                })
            chances = higher
        document = chunk.document()
        per_text = lambda values: np.bincount(document, weights=values, minlength=len(chunk.sizes))
        at, places = (np.concatenate(arrays) for arrays in zip(*waiting))
        rows.append({
            "gram": 0, "part": 0, "chunk": row["chunk"], "doc_ids": row["doc_ids"], "learned": row["learns"], "n_tokens": row["sizes"],
            "n_known": per_text(known > 0).astype(np.int64).tolist(), "base": per_text(base).tolist(), "score": per_text(scores).tolist(),
            "keys": _packed(document[at].astype(np.int64)), "rare": _packed(places),
        })
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("gram", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("doc_ids", own.schema.field("doc_ids").type),
            ("learned", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int64())), ("n_known", pa.list_(pa.int64())),
            ("base", pa.list_(pa.float64())), ("score", pa.list_(pa.float64())), ("keys", pa.binary()), ("rare", pa.binary()), ("lower", pa.binary()),
            ("wanted", pa.binary()),
        ]))

    chunks.groupBy("chunk").cogroup(counts.drop("frequencies").groupBy("chunk")).applyInArrow(
        evaluate,
        f"gram int, part int, chunk long, doc_ids array<{id_type}>, learned array<boolean>, n_tokens array<long>, n_known array<long>, "
        "base array<double>, score array<double>, keys binary, rare binary, lower binary, wanted binary",
    ).write.options(**LARGE_ROWS).partitionBy("gram").parquet(f"{path}/sums")
    sums = spark.read.schema(
        f"part int, chunk long, doc_ids array<{id_type}>, learned array<boolean>, n_tokens array<long>, n_known array<long>, "
        "base array<double>, score array<double>, keys binary, rare binary, lower binary, wanted binary, gram int"
    ).parquet(f"{path}/sums")
    asked = sums.where("gram > 0").select("gram", "part", "chunk", "keys", "rare", "lower", "wanted")
    weights = asked.repartition(parts, "gram", "part").groupBy("gram", "part").applyInArrow(lambda table: _weigh(table, discounts), "gram int, part int, chunk long, weights binary")

    def finish(own: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = own.to_pylist()
        sent = _in_order(answers, "weights")
        backoff = np.concatenate([np.zeros(0), *(_unpacked(w, np.float64) for n in sorted(sent) for w in sent[n])])
        document, history = _unpacked(row["keys"], np.int64), _unpacked(row["rare"], np.int64)
        score = np.array(row["score"]) + np.bincount(document, weights=backoff[history], minlength=len(row["score"]))
        ids = pa.array(row["doc_ids"], own.schema.field("doc_ids").type.value_type)
        return pa.table({
            "doc_id": ids, "learned": pa.array(row["learned"], pa.bool_()), "n_tokens": pa.array(row["n_tokens"], pa.int64()),
            "n_known": pa.array(row["n_known"], pa.int64()), "train_tokens": pa.array([single.tokens] * len(score), pa.int64()),
            "base_score": pa.array(row["base"], pa.float64()), "score": pa.array(score, pa.float64()),
        })

    return sums.where("gram = 0").drop("lower", "wanted").groupBy("chunk").cogroup(weights.groupBy("chunk")).applyInArrow(
        finish, f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
