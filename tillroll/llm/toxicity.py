"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist per document, so tokens are labelled first: a stem (a word's beginning or
the whole word) is toxic if toxic documents hold it significantly more often than clean
ones. In toxic documents the words with such a stem are tagged, in clean ones none. The random
field has a weight for each stem, one for all other words, and two for what follows a toxic
word. They maximise the penalised conditional likelihood of the tags; forward and backward
messages give its gradient. The same messages give each token's marginal probability, and a
logistic model turns the expected number of toxic tokens into the document's score.

Training uses a bounded random sample of labelled documents. Stems are counted by Spark, and
the driver gets the sample as numbers of stems, never as text. Scoring reads whole texts: all
texts of a batch form one token stream with a mark between texts that is clean for
certain, so no text touches another. The stream is cut into blocks that overlap for as
long as messages take to fade below double precision.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.samples import sampled
from tillroll.sources.sinks import storage_root

WORD = re.compile(r"\w+")
#: Least tokens of a block, and of the overlap of blocks.
BLOCK, HALO = 256, 48
#: Characters of a stem, and words whose stems a task remembers.
SHORTEST, LONGEST, REMEMBERED = 4, 8, 1 << 18
#: Least z-value at which a stem counts as toxic, and least number of toxic documents that hold it. There is no
#: least share, so that the words of a rare language or topic are learned too.
SIGNIFICANT, LEAST_DOCS = 5.0, 4
#: Tokens that the random field is trained on at most, and tokens of one text among them.
TOKENS, LONGEST_TEXT = 1 << 20, 1 << 16
#: Precision of the weights' normal prior, and most steps of the training.
PENALTY, STEPS = 0.1, 60

Moves = tuple[tuple[float, float], tuple[float, float]]


def stems(word: str) -> list[str]:
    """Beginnings of the lower-case word from SHORTEST to LONGEST characters, and the whole word with an end mark."""
    return [*(word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1)), word + "$"]


class Longest(dict):
    """The value of a word's longest known stem, or ``other``; remembers up to REMEMBERED words."""

    def __init__(self, known: dict, other) -> None:
        super().__init__()
        self.known, self.other = known, other

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED:
            self.clear()
        stem = next((s for s in reversed(stems(word.lower())) if s in self.known), None)
        self[word] = value = self.known.get(stem, self.other)
        return value


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per stem and for all other words, weights of moves between tags and the document model's weights."""

    stems: dict[str, float]
    other: float
    moves: Moves
    document: tuple[float, float]


def fading(moves: Moves) -> int:
    """Tokens after which an earlier message no longer changes the current one in double precision; HALO at least.

    Whatever the tokens are, each one shrinks the log-ratio of two messages by the factor tanh(spread / 4) or more,
    and after the first token it is at most ``spread``.
    """
    (cc, ct), (tc, tt) = moves
    spread = max(abs(np.log(cc * tt / (ct * tc))), 1e-16)
    return max(HALO, 2 + int(np.log(1e-16 / spread) / np.log(np.tanh(spread / 4))))


def messages(odds: np.ndarray, moves: Moves) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of each token of the stream, as ratios of toxic to clean.

    ``odds`` are emission ratios per token; moves[i][j] is the weight of state i before j. The forward message
    includes the token's own odds. Blocks start from a neutral message, early enough for it to fade.
    """
    n, halo = len(odds), fading(moves)
    block = max(BLOCK, 5 * halo)
    rows = max(1, -(-n // block))
    stream = np.ones(rows * block + 2 * halo)
    stream[halo : halo + n] = odds
    view = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(stream, block + 2 * halo)[::block].T)
    steps, width = view.shape
    (cc, ct), (tc, tt) = moves
    forward, backward = np.empty((block, width)), np.empty((block, width))
    message = np.ones(width)
    for i in range(steps - halo):
        message = view[i] * (ct + tt * message) / (cc + tc * message)
        if i >= halo:
            forward[i - halo] = message
    message = np.ones(width)
    for i in range(steps - 1, halo - 1, -1):
        if i < steps - halo:
            backward[i - halo] = message
        ahead = view[i] * message
        message = (tc + tt * ahead) / (cc + ct * ahead)
    return forward.T.reshape(-1)[:n], backward.T.reshape(-1)[:n]


def marginals(odds: np.ndarray, moves: Moves) -> np.ndarray:
    """Probability that each token is toxic."""
    forward, backward = messages(odds, moves)
    ratio = forward * backward
    return ratio / (1 + ratio)


def likelihood(weights: np.ndarray, stem: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the tags given the stems, its gradient, and the variance of each feature.

    ``stem`` numbers each token's weight; -1 marks the limits of texts, which are clean, and begins and ends the
    stream. The last two weights are those of a clean and of a toxic token after a toxic one.
    """
    inner, (after_clean, after_toxic) = stem >= 0, weights[-2:]
    moves = ((1.0, 1.0), (np.exp(after_clean), np.exp(after_toxic)))
    odds = np.where(inner, np.exp(weights[stem]), 0.0)
    forward, backward = messages(odds, moves)
    p = forward * backward / (1 + forward * backward)
    before, ahead = forward[:-1], odds[1:] * backward[1:]
    clean, toxic = moves[1][0] * before, moves[1][1] * before * ahead
    total = 1 + ahead + clean + toxic
    pairs = np.array([clean / total, toxic / total])
    seen = np.array([tags[:-1] & ~tags[1:], tags[:-1] & tags[1:]])
    value = weights[stem[tags]].sum() + seen.sum(axis=1) @ weights[-2:] - np.log1p(moves[1][0] * before).sum()
    per_stem = lambda x: np.bincount(stem[inner], weights=x[inner], minlength=len(weights) - 2)
    gradient = np.concatenate([per_stem(tags - p), (seen - pairs).sum(axis=1)])
    return value, gradient, np.concatenate([per_stem(p * (1 - p)), (pairs * (1 - pairs)).sum(axis=1)])


def fit_field(stem: np.ndarray, tags: np.ndarray, n: int) -> np.ndarray:
    """The n stem weights and two move weights with the highest penalised likelihood, by scaled gradient steps."""
    objective = lambda w: (lambda value, *rest: (value - PENALTY / 2 * w @ w, *rest))(*likelihood(w, stem, tags))
    weights, size = np.zeros(n + 2), 1.0
    value, gradient, variance = objective(weights)
    for _ in range(STEPS):
        step = (gradient - PENALTY * weights) / (variance + PENALTY)
        step *= min(1.0, 3 / max(np.abs(step).max(), 1e-12))
        while size > 1e-6:
            found = objective(weights + size * step)
            if found[0] >= value:
                break
            size /= 2
        else:
            break
        gain = found[0] - value
        weights, (value, gradient, variance), size = weights + size * step, found, min(1.0, 2 * size)
        if gain < 1e-7 * abs(value):
            break
    return weights


def _stream(texts: list[np.ndarray], limit: float) -> tuple[np.ndarray, np.ndarray]:
    """All texts' values with ``limit`` before, between and after them, and where each text begins."""
    parts, starts = [np.array([limit])], np.cumsum([1, *(len(t) + 1 for t in texts)])
    for text in texts:
        parts += [text, parts[0]]
    return np.concatenate(parts), starts


def _tagged(texts: list[np.ndarray], moves: Moves) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected number of toxic tokens of each text, given its log-odds; marginals of all tokens; where each text begins."""
    stream, starts = _stream(texts, -np.inf)
    p = marginals(np.exp(stream), moves)
    return np.add.reduceat(p, starts[:-1]) if texts else np.zeros(0), p, starts


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Intercept and slope of a logistic model by Newton's method; only the slope is penalised."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(2), np.diag([1e-6, penalty])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def train(lexicon: list[str], texts: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Fit the random field on labelled tokens, then the document model on its output.

    Each text is given as one number per token: 0, or 1 + the place of its longest toxic stem in ``lexicon``.
    Without both kinds of texts all scores equal the smoothed share of toxic ones.
    """
    stem, starts = _stream([t.astype(np.int64) for t in texts], -1)
    stem = stem.astype(np.int64)
    in_toxic = np.zeros(len(stem), bool)
    in_toxic[1:] = np.repeat(np.asarray(toxic, bool), np.diff(starts))
    weights = fit_field(stem, in_toxic & (stem > 0), len(lexicon) + 1)
    moves = ((1.0, 1.0), (float(np.exp(weights[-2])), float(np.exp(weights[-1]))))
    expected, _, _ = _tagged([weights[t] for t in texts], moves)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    document = _logistic(np.log1p(expected), toxic) if 0 < toxic.sum() < len(toxic) else (np.log(share / (1 - share)), 0.0)
    return ToxicityModel(dict(zip(lexicon, weights[1:].tolist())), float(weights[0]), moves, tuple(map(float, document)))


def holders(sample: DataFrame, known: set[str] | None = None) -> DataFrame:
    """``stem, n``: in how many texts each stem occurs, of the stems in ``known`` only if that is given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = {s for w in set(WORD.findall(text)) for s in stems(w.lower())}
                held.update(found if known is None else found & known)
        yield pa.RecordBatch.from_arrays([pa.array([*held], pa.string()), pa.array([*held.values()], pa.int64())], ["stem", "n"])

    return sample.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def toxic_stems(sample: DataFrame) -> list[str]:
    """Stems that toxic texts hold significantly more often than clean ones (two-proportion z-test).

    ``sample`` has text and toxic. At most a LEAST_DOCS-th of the stems of its toxic texts reach the driver.
    """
    sizes = {r.toxic: r.n for r in sample.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    n1, n0 = max(1, sizes.get(True, 0)), max(1, sizes.get(False, 0))
    held = {r.stem: r.n for r in holders(sample.where("toxic > 0")).where(F.col("n") >= LEAST_DOCS).collect()}
    clean = {r.stem: r.n for r in holders(sample.where("toxic = 0"), set(held)).collect()} if held else {}
    found = []
    for stem, k1 in held.items():
        k0 = clean.get(stem, 0)
        p = (k1 + k0) / (n1 + n0)
        if k1 / n1 - k0 / n0 > SIGNIFICANT * np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0) + 1e-12):
            found.append(stem)
    return sorted(found)


def learn(docs: DataFrame, labels: DataFrame, size: int = 8000) -> ToxicityModel:
    """Train on at most ``size`` labelled documents of docs (doc_id, text), chosen by hash of doc_id.

    ``labels`` (doc_id, toxic) names the documents to learn from; null labels and texts are left out, and equal
    texts count once, as toxic if any of them is. All of them show which stems are toxic. The random field learns
    from the first TOKENS tokens of them, in the order of a hash, in texts of up to LONGEST_TEXT tokens.
    """
    storage_root(docs.sparkSession)
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.join(sampled(known, "doc_id", size), "doc_id")
    # At most ``size`` ids and labels.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.groupBy("text").agg(F.max("toxic").alias("toxic")).repartition(slots, "text").checkpoint()
    lexicon = toxic_stems(sample)
    numbers = {stem: i for i, stem in enumerate(lexicon, 1)}

    @F.pandas_udf("binary")
    def numbered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        longest = Longest(numbers, 0)
        for texts in batches:
            yield pd.Series([np.array([*map(longest.__getitem__, WORD.findall(t))], np.int32).tobytes() for t in texts])

    tokens = sample.select(F.xxhash64("text").alias("place"), "toxic", numbered("text").alias("tokens")).checkpoint()
    fitting = tokens.where(F.length("tokens") <= 4 * LONGEST_TEXT)
    total, last = 0, None
    for r in fitting.select("place", (F.length("tokens") / 4).alias("n")).orderBy("place").collect():  # at most ``size`` rows
        total += r.n
        if total > TOKENS:
            break
        last = r.place
    learned = fitting.where(F.col("place") <= F.lit(last)).orderBy("place").collect() if last is not None else []
    return train(lexicon, [np.frombuffer(r.tokens, np.int32) for r in learned], np.array([r.toxic for r in learned], np.float64))


def _spans(text: str, p: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges of runs of tokens that are toxic with a probability of one half or more."""
    spans, joined = [], False
    for m, toxic in zip(WORD.finditer(text), p >= 0.5):
        if toxic and joined:
            spans[-1] = (spans[-1][0], m.end())
        elif toxic:
            spans.append(m.span())
        joined = toxic
    return spans


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """struct(score double, spans array<struct<begin, end>>) of each text.

    Spans are character offsets, the end exclusive. A null or empty text has no spans and the score of a
    text without toxic words.
    """
    base, slope = model.document

    @F.pandas_udf("score double, spans array<struct<begin:int,end:int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds = Longest(model.stems, model.other)
        for texts in batches:
            whole = [t or "" for t in texts]
            expected, p, starts = _tagged([np.array([*map(odds.__getitem__, WORD.findall(t))]) for t in whole], model.moves)
            score = 1 / (1 + np.exp(-(base + slope * np.log1p(expected))))
            spans = [_spans(t, p[a : b - 1]) if n >= 0.5 else [] for t, a, b, n in zip(whole, starts, starts[1:], expected)]
            yield pd.DataFrame({"score": score, "spans": [[{"begin": a, "end": b} for a, b in s] for s in spans]})

    return tag(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and spans of every row of docs (doc_id, text); repeated rows and null ids stay."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("found")).select("doc_id", "found.score", "found.spans")
