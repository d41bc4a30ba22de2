"""URL verdicts, toxicity and language. All URLs and texts are made up for the tests."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language, toxicity
from tillroll.llm.url_filter import Rule, judge_urls

RULES = [Rule("net", "/", "block"), Rule("good.net", "/en/", "allow"), Rule("org", "/", "allow")]


def test_url_rules_and_model(spark):
    rows = [
        (1, "http://WWW.Good.NET/en/a?x=/"), (2, "http://good.net/de"), (3, "http://notgood.net/en/"), (4, "http://good.net"),
        (5, None), (6, ""), (7, "no scheme/x"), (8, "ftp://a.b/c#d://e"), (8, "ftp://a.b/c#d://e"), (9, "http://É.com/" + "x" * 50_000),
    ]
    rows += [(100 + i, f"http://spam{i}.net/casino-{i}") for i in range(60)] + [(200 + i, f"http://home{i}.org/library/{i}") for i in range(60)]
    rows += [(301, "http://new.com/casino-77"), (302, "http://new.com/library/78")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))
    got = judge_urls(pages, RULES)
    by = {r.page_id: r for r in got.collect()}
    assert got.count() == len(rows)
    assert (by[1].host, by[1].path, by[1].rule, by[1].verdict) == ("www.good.net", "/en/a", "good.net/en/", "allow")
    assert by[2].rule == by[3].rule == "net/" and by[4].rule is None  # an empty path starts with no rule's path
    assert all((by[i].host, by[i].path, by[i].rule) == ("", "", None) for i in (5, 6, 7))
    assert (by[8].host, by[8].path) == ("a.b", "/c") and by[9].host == "É.com"
    assert by[301].verdict == "block" and by[302].verdict == "allow"
    assert judge_urls(pages.limit(0), RULES).count() == 0


@pytest.fixture(scope="module")
def toxic_model(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts, labels = [], []
    for i in range(300):
        words = [word() for _ in range(40)]
        if i % 5 == 0:
            words[7:9] = ["Vilestuff", "nastyword"]
        texts.append(" ".join(words))
        labels.append(i % 5 == 0)
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1] * 90 + [(600, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(label)) for i, label in enumerate(labels)] * 2 + [(1, None), (600, 1)], "doc_id long, toxic int")
    return toxicity.learn(docs, marks), texts, labels


def test_toxicity_scores_and_spans(spark, toxic_model):
    model, texts, labels = toxic_model
    rows = [(i, t) for i, t in enumerate(texts[:50])] + [(900, None), (901, ""), (902, "abcd " * 30_000 + "vilestuff nastyword"), (None, "abcd"), (903, "Vilestuff, nastyword!")]
    rows += [(904, "İstanbul is big vilestuff ok now")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = toxicity.score_documents(docs, model).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all((got[i].score >= 0.3) == labels[i] for i in range(50))
    assert got[900].score == got[901].score < 0.3 and got[900].spans == []
    assert [tuple(s) for s in got[903].spans] == [(0, 20)] and got[902].spans[0].begin == 150_000
    assert [tuple(s) for s in got[904].spans] == [(16, 25)]  # a letter that grows in lower case moves nothing
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_toxic_words_of_a_rare_language_are_learned(spark):
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choices(letters, k=5))
    common = [" ".join([word("abcdefgh") for _ in range(20)] + ["vilestuff"] * (i < 300)) for i in range(1500)]
    rare = [" ".join([word("stuvwxyz") for _ in range(20)] + ["foulthing"] * (i < 8)) for i in range(80)]
    toxic = [int(i < 300) for i in range(1500)] + [int(i < 8) for i in range(80)]
    sample = spark.createDataFrame([*zip(common + rare, toxic)], "text string, toxic int")
    assert {"vilestuff$", "foulthing$"} <= set(toxicity.toxic_stems(sample))


def _by_enumeration(weights, stem):
    """Every way to tag the tokens, with its log-weight: stem weights of toxic tokens, and a weight for each token after a toxic one."""
    inner = [i for i, s in enumerate(stem) if s >= 0]
    for chosen in itertools.product([False, True], repeat=len(inner)):
        tags = np.zeros(len(stem), bool)
        tags[inner] = chosen
        moves = sum(weights[-1] if after else weights[-2] for before, after in zip(tags, tags[1:]) if before)
        yield tags, sum(weights[s] for s, t in zip(stem, tags) if t) + moves


def test_field_equals_enumeration():
    rng = np.random.default_rng(3)
    stem = np.array([-1, 0, 2, 1, 0, -1, 2, 2, 0, 1, -1])
    weights = rng.normal(size=5)
    every = [*_by_enumeration(weights, stem)]
    total = np.log(sum(np.exp(w) for _, w in every))
    share = np.array([np.exp(w - total) for _, w in every])
    moves = ((1.0, 1.0), tuple(np.exp(weights[-2:])))
    want = share @ np.array([t for t, _ in every])
    odds = np.where(stem >= 0, np.exp(weights[stem]), 0)
    assert np.allclose(toxicity.marginals(odds, moves), want)
    tags, weight = every[37]
    value, gradient, _ = toxicity.likelihood(weights, stem, tags)
    assert np.isclose(value, weight - total)
    nudged = [weights + 1e-5 * np.eye(5)[k] for k in range(5)]
    assert np.allclose(gradient, [(toxicity.likelihood(w, stem, tags)[0] - value) / 1e-5 for w in nudged], atol=1e-3)


def test_training_finds_the_highest_likelihood():
    rng = np.random.default_rng(4)
    stem = rng.integers(0, 3, 400)
    stem[::40] = stem[-1] = -1
    tags = (stem == 2) & (rng.random(400) < 0.8) | (stem == 1) & (rng.random(400) < 0.2)
    weights = toxicity.fit_field(stem, tags, 3)
    worth = lambda w: toxicity.likelihood(w, stem, tags)[0] - toxicity.PENALTY / 2 * w @ w
    assert all(worth(weights) > worth(weights + sign * 0.2 * np.eye(5)[k]) for k in range(5) for sign in (-1, 1))


def test_long_toxic_runs_ignore_block_limits_and_other_texts(monkeypatch):
    moves = ((0.98, 0.02), (0.02, 0.98))
    odds = np.random.default_rng(1).lognormal(sigma=0.1, size=30_000)
    found = []
    for block in (64, 20_000):
        monkeypatch.setattr(toxicity, "BLOCK", block)
        found.append(toxicity.marginals(odds, moves))
    assert np.allclose(*found, rtol=0, atol=1e-12)
    plain, vile = np.zeros(3), np.full(200, 3.0)
    assert toxicity._tagged([plain], moves)[0][0] == pytest.approx(toxicity._tagged([vile, plain, vile], moves)[0][1], abs=1e-12)


def test_training_on_one_kind_of_label_gives_its_share(spark):
    docs = spark.createDataFrame([(i, f"a b {i}") for i in range(3)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "0 toxic")
    model = toxicity.learn(docs, labels)
    assert model.stems == {} and model.document == (pytest.approx(np.log(0.125 / 0.875)), 0.0)
    assert toxicity.learn(docs.limit(0), labels).document[0] == 0


def test_language_by_compression(spark):
    rng = random.Random(2)
    syllables = {"xx": ["tor", "mek", "lun", "dra"], "yy": ["sia", "oui", "bel", "née"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 80), lang) for i in range(120) for lang in [("xx", "yy", "yy")[i % 3]]]
    docs = spark.createDataFrame(rows + [(500, None, "xx"), (501, "123 !?", "xx"), (502, text("xx", 9), None)], "doc_id long, text string, lang string")
    dictionaries = language.learn(docs)
    assert list(dictionaries) == ["yy", "xx"]
    fresh = [(i, text(("xx", "yy")[i % 2], 60)) for i in range(40)]
    asked = spark.createDataFrame(fresh + [(90, None), (91, " 12 ?"), (92, text("xx", 40_000)), (None, "q")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(asked, dictionaries).collect()}
    assert all(got[i].lang_pred == ("xx", "yy")[i % 2] and got[i].accepted for i in range(40)) and got[92].lang_pred == "xx"
    assert [tuple(got[i])[1:] for i in (90, 91)] == [("und", 0.0, False)] * 2 and not got[None].accepted
    assert [r.lang_pred for r in language.identify(spark.createDataFrame([(1, "½ ² Ⅷ ①"), (1, "½ ² Ⅷ ①")], "doc_id long, text string"), dictionaries).collect()] == ["und"] * 2
    assert language.learn(docs.limit(0)) == {} and language.identify(asked, {}).first().lang_pred == "und"


def test_every_language_is_learned_from_all_over_its_texts(spark):
    rng = random.Random(8)
    rows = [(i, f"word{i % 250} " * 3, f"l{i % 250:03}") for i in range(750)]
    menu = "menu home contact " * 200
    rows += [(1000 + i, menu + " ".join("".join(rng.choices("klmnop", k=5)) for _ in range(900)), "long") for i in range(200)] * 2
    dictionaries = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(dictionaries) == 251 and next(iter(dictionaries)) == "long"
    assert dictionaries["long"].count(b"menu") * len("menu home contact ") < 0.6 * len(dictionaries["long"])


def test_one_language_and_equal_sizes(spark):
    texts = spark.createDataFrame([(1, "abc def")], "doc_id long, text string").withColumn("lang", F.lit("clash"))
    same = {"first": b"other words", "second": b"other words"}
    (tied,), (alone,) = (language.identify(texts, d).collect() for d in (same, {"only": b"abc"}))
    assert (tied.lang_pred, tied.score, tied.accepted) == ("first", 0.0, False)
    assert (alone.lang_pred, alone.score, alone.accepted) == ("only", 1.0, True)
    assert language.identify(texts.limit(0), same).count() == 0
