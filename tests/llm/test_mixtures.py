"""Source mixing, token alignment and clustering against brute force. All rows are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import alignment, clustering, mixing

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(5)
    for n, seats in [(1, 7), (6, 3), (9, 100), (30, 11), (4, 0)]:
        shares = {i: rng.choice([0.0, 5.0, 5.0, rng.random() * 90]) for i in range(1, n + 1)} | {n + 1: 5.0}
        ranked = sorted((-share / (2 * k - 1), i) for i, share in shares.items() if share for k in range(1, seats + 1))
        want = Counter(i for _, i in ranked[:seats])
        got = mixing.apportion(spark.createDataFrame([*shares.items()], "number long, share double"), seats).collect()
        assert {r.number: r.seats for r in got if r.seats} == want


def _targets(sizes, weights):
    """Share the total by weight and pass on what is above three times a source's size, until nothing is."""
    full = set()
    while True:
        free = sum(weights[s] for s in sizes if s not in full)
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        over = {s for s in sizes if s not in full and rest * weights[s] > 3 * sizes[s] * free}
        if not over:
            return {s: 3 * sizes[s] if s in full else rest * weights[s] / free for s in sizes}
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    text = lambda: " ".join(["wörd x"] * rng.randrange(1, 400))
    rows = [(i, text(), rng.choice(["a", "a", "a", "b", "C", None])) for i in range(1500)]
    rows += [(9000, "one two", "tiny"), (9001, None, "a"), (9002, " \t", "empty"), (9003, "x " * 30_000, "b")]
    rows += [(7, "same words here", "a")] * 1200 + [(None, "no id", "é")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mixing.mix(docs.repartition(5)).collect()
    sizes, taken, count = Counter(), Counter(), lambda t: len((t or "").encode().split())
    for i, t, source in rows:
        sizes[source] += count(t)
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((i, s, count(t)) for i, t, s in rows)
    turns = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), [5, 2, 1] * 3))
    targets = _targets(sizes, turns)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.01 * target + 2
    again = mixing.mix(docs.repartition(3)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.mix(docs.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix(docs.where("doc_id in (9001, 9002)")).collect()} == {0}


def _aligned(rows):
    """Alignment of whole texts, token by token."""
    tools = alignment.Aligner(open(A_FILE, encoding="utf-8").read(), open(B_FILE, "rb").read())
    found, pairs = [], Counter()
    for doc_id, text in rows:
        a, b = tools.a.encode(" " + (text or ""), add_special_tokens=False).ids, tools.b.encode(text or "")
        sides = [(i, tools.a_bytes) for i in [a]] + [(i, tools.b_bytes) for i in [b]]
        if not text or any(b"".join(names[i] for i in ids) != (" " + text).encode() for ids, names in sides):
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        spans = [np.cumsum([0, *(len(names[i]) for i in ids)]) for ids, names in sides]
        links, j = [], 0
        for i in range(len(a)):
            while spans[1][j + 1] <= spans[0][i]:
                j += 1
            k = j
            while k < len(b) and spans[1][k] < spans[0][i + 1]:
                links.append((a[i], b[k]))
                k += 1
        ends = sorted(set(spans[0][1:].tolist()) & set(spans[1][1:].tolist()))
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, s[1:]) if start < e <= end) for ids, s in zip((a, b), spans)))
            start = end
        pairs.update(links)
        found.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    rank = lambda links: (len(links), sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links))
    return Counter((i, a, b, g, *rank(links), text) for i, a, b, g, links, text in found), pairs


def test_token_alignment_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 40)
    rng = random.Random(3)
    odd = ["", None, " ", "  two  spaces ", "tail ", "\n\n a\t b \r\n", "▁ lower ▁one", "<s> <|endoftext|> </s> <0x41>", "日本語 テキスト、😀", "é ÀÉ İ\x00\x1c x", "a" * 3000, "  　 x  y", "don't 12345 ----- ....."]
    pool = ["The", "cats", "unbelievably", "sat.", "12,50", "naïve", "\n", "", "Zürich", "x=y;"]
    rows = [*enumerate(odd), *((100 + i, " ".join(rng.choices(pool, k=25))) for i in range(30)), (None, "no id"), (100, "again again"), (100, "again again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("chunk", F.lit("clash")).repartition(3)
    got = alignment.align_texts(docs, A_FILE, B_FILE)
    want, pairs = _aligned(rows)
    assert Counter(map(tuple, got.documents.collect())) == want
    assert {(r.a, r.b): r.n for r in got.pairs.collect()} == pairs
    assert alignment.align_texts(docs.limit(0), A_FILE, B_FILE).documents.count() == 0


@pytest.mark.parametrize("scale", [1, 1 << 40])
def test_nearest_centroid_equals_all_distances(scale):
    rng = np.random.default_rng(1)
    kind = np.int64 if scale == 1 else object
    vectors, centroids = (rng.integers(-9, 9, (n, 7)).astype(kind) * scale for n in (900, 30))
    centroids[20] = centroids[4]  # ties
    number, distance = clustering.nearest(vectors, centroids)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(7)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.integers(-50, 50, (400, 6)))] + [(3, [1] * 6), (3, [1] * 6)]
    odd = [(900, None), (901, [1, 2]), (902, [1, None, 3, 4, 5, 6]), (None, [9] * 6)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>").withColumn("cluster", F.lit("clash")).repartition(4)
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"4:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = np.array([v for _, v in order[:12]])
    values = np.array([v for _, v in vectors] + [[9] * 6])
    for _ in range(3):
        near = ((values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([values[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centroids[c] for c in range(12)])
    found = clustering.fit(rows, 6, 12, rounds=3, seed=4)
    assert found == centroids.tolist()
    distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
    want = Counter(zip([i for i, _ in vectors] + [None], distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()))
    assert Counter(map(tuple, clustering.assign(rows, 6, found).collect())) == want
    assert clustering.fit(rows.limit(0), 6, 12) == [] and clustering.assign(rows, 6, []).count() == 0
    assert len(clustering.fit(rows.where("vec_id < 2"), 6, 12)) == 2
