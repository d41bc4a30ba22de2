"""Language model, token files and BPE: brute force and exact round trips. All texts are made up."""

import math
import os
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import byte_bpe, katz, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", None, "'s don't\n\n  x", "ÀÉ İstanbul ΣΟΦΟΣ e\u0301 \u1100\u1161", "a.b,c... 12,5%", "İ&# \u0958. é!", "<|endoftext|> x", "\x1c\x85 \u3000y", "日本語、テキスト 😀", "word " * 9000, "a" * 20_000]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["The", "cat", "sat", "on", "mats", "dog", f"rare{i}"], k=30))) for i in range(60)]
    rows += [(100 + i, t) for i, t in enumerate(ODD)] + [(3, rows[3][1]), (None, "no id")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash")).repartition(3)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_brute_force_and_adds_up(spark, texts, monkeypatch, order):
    monkeypatch.setattr(katz, "CHUNK", 500)
    rows, docs = texts
    split = lambda t: (t or "").encode().lower().split() + [None]
    train = [split(t) for i, t in rows if i is not None and i % 3]
    single = Counter(w for t in train for w in t)
    count = {1: Counter((w,) for w in single.elements())}
    for n in range(2, order + 1):
        count[n] = Counter(tuple(t[i : i + n]) for t in ([None, *t] for t in train) for i in range(len(t) - n + 1))
    frequencies = lambda c: np.bincount([min(v, katz.RELIABLE + 2) for v in c.values()], minlength=katz.RELIABLE + 3)
    models = {n: katz.good_turing(frequencies(c), c.total()) for n, c in count.items()}
    cut = lambda gram: float(models[len(gram)].discounted(np.array([count[len(gram)][gram]]))[0])
    unknown = 1 - sum(cut(g) for g in count[1]) / (single.total() + 1)
    after = {}
    for n in range(2, order + 1):
        for gram in count[n]:
            after.setdefault(gram[:-1], []).append(gram[-1])

    @lru_cache(None)
    def weight(history):
        return (1 - sum(p(history, w) for w in after[history])) / (1 - sum(p(history[1:], w) for w in after[history]))

    def p(history, w):
        gram = (*history, w)
        if not history:
            return cut(gram) / (single.total() + 1) if count[1][gram] else unknown
        if count[len(gram)][gram]:
            return cut(gram) / (count[len(history)][history] + 1)
        return p(history[1:], w) * (weight(history) if count[len(history)][history] else 1)

    for history in [(None,), (b"cat",), (b"rare1",), (None, b"the"), (b"cat", b"sat"), (b"never", b"cat"), (b"the", b"cat", b"sat")]:
        if len(history) < order:
            assert sum(p(history, w) for w in [*single, b"never seen"]) == pytest.approx(1)
    got = katz.score_texts(docs, F.col("doc_id") % 3 != 0, order).collect()
    assert len(got) == len(rows)
    texts_of = dict(rows)
    for r in got:
        words = split(texts_of[r.doc_id])
        before = [None, *words]
        assert r.score == pytest.approx(sum(math.log10(p(tuple(before[max(0, i + 2 - order) : i + 1]), w)) for i, w in enumerate(words)))
        assert r.base_score == pytest.approx(sum(math.log10((single[w] + 0.5) / (single.total() + 0.5 * (len(single) + 1))) for w in words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in single for w in words), single.total())
    assert {(r.score, r.base_score) for r in katz.score_texts(docs, F.lit(False), order).collect()} == {(0.0, 0.0)}
    assert katz.score_texts(docs.limit(0), F.lit(True), order).count() == 0


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
@settings(max_examples=200, deadline=None)
def test_packed_numbers_come_back(numbers):
    numbers = np.array(numbers, np.uint32)
    control, data = token_files.pack(numbers)
    assert len(control) == -(-len(numbers) // 4)
    assert (token_files.unpack(control, data, len(numbers)) == numbers).all()


def test_token_files_hold_the_tokenizers_ids(spark, texts, scratch):
    rows, docs = texts
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/table", file)
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [token_files.END] for i, t in rows}
    got = sorted(token_files.read_token_files(spark, f"{scratch}/table").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == [None, *sorted(i for i, _ in rows if i is not None)]
    start = 0
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] and (r.start, r.n_tokens) == (start, len(want[r.doc_id]))
        start += r.n_tokens
    token_files.write_token_files(docs.limit(0), f"{scratch}/empty", file)
    assert token_files.read_token_files(spark, f"{scratch}/empty").count() == 0


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))


@given(st.text(alphabet="ab's té\n 1,.漢\u0301", max_size=80) | st.text(max_size=60))
@settings(max_examples=400, deadline=None)
def test_any_tree_gives_the_tokens_of_the_whole_text(text):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")) if not TREES else None
    trees = TREES or TREES.extend(byte_bpe.Tree(ranks, leaf) for leaf in (1, 3, 10)) or TREES
    whole = trees[0].coder.encode_ordinary(text)
    for tree in trees:
        assert tree.encode(text) == whole and tree.decode(whole) == text.encode()


TREES: list[byte_bpe.Tree] = []


def test_documents_encode_and_decode(spark, texts, ranks):
    import hashlib

    rows, docs = texts
    encoded = byte_bpe.encode_documents(docs, ranks)
    plain, by = byte_bpe.encoding(ranks), dict(rows)
    assert all(r.ids == plain.encode_ordinary(by[r.doc_id] or "") for r in encoded.collect()) and encoded.count() == len(rows)
    for r in byte_bpe.encoding_digests(encoded, ranks).collect():
        ids = plain.encode_ordinary(by[r.doc_id] or "")
        digest = lambda data: hashlib.sha256(data).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids)).encode()), digest((by[r.doc_id] or "").encode()))
    assert byte_bpe.encoding_digests(byte_bpe.encode_documents(docs.limit(0), ranks), ranks).count() == 0
