"""Near duplicates, benchmark passages, revisits and vector search against brute force. All rows are made up."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import components, decontamination, revisits, simhash, topk


def _groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_links_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(63) for _ in range(40)]
    prints = {0, -1} | {b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4) for _ in range(3)}
    prints = sorted(p - (1 << 64) if p >= 1 << 63 else p for p in prints)
    rows = spark.createDataFrame([(p,) for p in prints], "bits long")
    for distance in (0, 1, 2, 4):
        want = {(a, b) for b in prints for a in prints if a > b and 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert {tuple(r) for r in simhash.links(rows, distance).collect()} == want


def test_components_of_chains_and_stars(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.node: r.root for r in components.roots(spark.createDataFrame(pairs, "a long, b long")).collect()}
    nodes = {n for p in pairs for n in p}
    assert got == {n: r for n, r in _groups(pairs, nodes).items() if n != r}


def test_near_duplicate_documents(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    text = " ".join(words)
    near = " ".join([*words[:1500], "other", *words[1501:]])
    rows = [(5, text), (3, text.upper()), (9, near), (7, None), (8, " \t"), (6, "one two"), (6, "one two"), (None, "one two"), (4, " ".join(reversed(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit("clash"))
    got = simhash.near_duplicates(docs)
    by = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows)
    assert {i: by[i].component_id for i in (3, 4, 5, 6, 7, 8)} == {3: 3, 4: 4, 5: 3, 6: 6, 7: 7, 8: 7}
    assert by[7].fingerprint == "0" * 16 and by[None].component_id == 6
    bits = bin(int(by[9].fingerprint, 16) ^ int(by[5].fingerprint, 16)).count("1")
    assert (by[9].component_id == 3) == (bits <= 2)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.where("doc_id != 9 or doc_id is null").collect()) == [0, 3, 4, 6, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_with_substitutions(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = {i: [word() for _ in range(n)] for i, n in enumerate((8, 15, 40, 160))}
    changed = [w if k % 6 else "changed" for k, w in enumerate(items[2])]
    spoiled = [w if k % 3 else "changed" for k, w in enumerate(items[2])]
    fill = lambda n: [word() for _ in range(n)]
    docs = {1: items[0], 2: fill(30) + items[1], 3: fill(9) + changed + fill(9), 4: fill(5) + spoiled, 5: fill(20_000) + items[3][40:130] + fill(3), 6: fill(50)}
    rows = [(i, ", ".join(w).upper() + ".") for i, w in docs.items()] + [(2, ", ".join(docs[2])), (7, None), (8, ""), (None, " ".join(items[1]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "too short"), (52, ""), (1, " ".join(items[1]))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.leaked_passages(table, tests).collect()}
    assert set(got) == {(1, 0), (2, 1), (3, 2), (5, 3), (None, 1)}
    assert got[2, 1].position == 30 and got[3, 2].share == 33 / 40
    assert sorted(r.doc_id or 0 for r in decontamination.without_leaks(table, tests).collect()) == [0, 4, 6, 7, 8]
    assert decontamination.leaked_passages(table, tests.limit(0)).count() == decontamination.leaked_passages(table.limit(0), tests).count() == 0


def test_parts_of_benchmark_items_are_found_wherever_they_start(spark):
    rng = random.Random(9)
    fill = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    items = {1: fill(160), 2: fill(50)}
    quotes = {1: (1, 12, 62), 2: (1, 37, 77), 3: (2, 9, 44), 4: (1, 147, 160), 5: (2, 20, 32), 6: (1, 0, 160)}
    docs = [(i, " ".join(fill(7) + items[item][a:b] + fill(70))) for i, (item, a, b) in quotes.items()]
    found = decontamination.leaked_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"),
    )
    want = {(i, item, 1.0, 7, b - a) for i, (item, a, b) in quotes.items() if b - a >= decontamination.LEAST_QUOTE}
    assert {tuple(r) for r in found.collect()} == want


def test_short_items_count_as_whole_sequences(spark):
    items = spark.createDataFrame([(1, "five little words stand here"), (2, "only four words here"), (3, "these seven words are one short item")], "item_id long, text string")
    texts = {1: "so five little words stand here.", 2: "so five little words stood here", 3: "only four words here", 4: "These seven words, are one short item", 5: "these seven words are one short thing"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = lambda **options: {(r.doc_id, r.item_id, r.position, r.words) for r in decontamination.leaked_passages(docs, items, **options).collect()}
    assert found() == {(1, 1, 1, 5), (4, 3, 0, 7)}
    assert found(least_item=4) == {(1, 1, 1, 5), (4, 3, 0, 7), (3, 2, 0, 4)}
    assert found(least_item=6) == {(4, 3, 0, 7)}


def test_of_equal_stretches_the_first_counts(spark):
    words = " ".join(f"w{i}" for i in range(9))
    docs = spark.createDataFrame([(1, f"x {words} y {words}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, words)], "item_id long, text string")
    assert [(r.position, r.words) for r in decontamination.leaked_passages(docs, items).collect()] == [(1, 9)]


def test_revisits_of_one_response_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    pages = spark.range(9000, numPartitions=6).selectExpr(
        "id record_id", "concat('http://a.b/', if(id % 2 = 0, 0, id % 900)) url", "timestamp_seconds(id) fetched_at",
        "if(id < 900, 'response', 'revisit') kind", "string(null) etag", "string(null) last_modified", "map('Date', uuid()) headers", "string(id) body",
    )
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = revisits.resolve_revisits(pages)
        assert len(got.collect()) == 8100
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan[: plan.index("== Initial Plan ==")]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_longest_stretch_equals_all_stretches():
    rng = np.random.default_rng(2)
    for n in [*range(1, 30)] * 8:
        same = rng.random(n) < rng.choice([0.3, 0.7, 0.9])
        good = [b - a for a in range(n) for b in range(a + 1, n + 1) if same[a] and same[b - 1] and 5 * same[a:b].sum() >= 4 * (b - a)]
        first, end = decontamination.longest_stretch(same, 0.8)
        assert end - first == (n if 5 * same.sum() >= 4 * n else max(good, default=0))
        assert 5 * same[first:end].sum() >= 4 * (end - first)


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hours: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    full = lambda i, url, h, tag, body: (i, url, at(h), "response", tag, None, {"ETag": tag or "", "Content-Length": "9"}, body)
    again = lambda i, url, h, tag: (i, url, None if h is None else at(h), "revisit", tag, None, {"Date": "now", "content-length": "0"}, None)
    rows = [
        full(1, "http://a.b/x", 0, "t1", "one"), full(2, "https://www.A.b:443/x/#top", 5.2, "t2", "two"), full(3, "http://a.b/x", 5.4, "t3", "three"),
        again(10, "http://a.b/x", 5.3, "t2"), again(11, "http://a.b/x", 5.2, "t1"), again(12, "http://a.b/x", 90, "W/t3"), again(13, "http://a.b/x", 91, "t1"),
        again(14, "http://a.b/x", 0, "t1"), again(15, None, 7, "t1"), again(16, "http://a.b/x", None, "t1"), again(17, "http://a.b/y", 7, None), again(10, "http://a.b/x", 5.3, "t2"),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, kind string, etag string, last_modified string, headers map<string,string>, body string")
    got = revisits.resolve_revisits(captures.withColumn("key", F.lit("clash")))
    by = {r.record_id: r for r in got.collect()}
    assert got.count() == 9
    assert {i: (r.refers_to, r.outcome, r.body) for i, r in by.items()} == {
        10: (2, "resolved", "two"), 11: (1, "resolved", "one"), 12: (3, "resolved", "three"), 13: (3, "changed", None),
        14: (None, "missing", None), 15: (None, "missing", None), 16: (None, "missing", None), 17: (None, "missing", None),
    }
    assert by[10].headers == {"etag": "t2", "content-length": "9", "date": "now"}


def test_revisits_see_responses_of_the_same_second(spark):
    at = lambda micros: dt.datetime(2024, 1, 1, 5, 0, 0, micros)
    rows = [(1, at(100), "response", "old"), (2, at(500_000), "response", "new"), (3, at(500_001), "revisit", None), (4, at(500_000), "revisit", None), (5, at(100), "revisit", None)]
    captures = spark.createDataFrame(rows, "record_id long, fetched_at timestamp, kind string, body string").selectExpr(
        "*", "'http://a.b/x' url", "cast(null as string) etag", "cast(null as string) last_modified", "cast(null as map<string,string>) headers"
    )
    assert {r.record_id: r.body for r in revisits.resolve_revisits(captures).collect()} == {3: "new", 4: "old", 5: None}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (700, 20))
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (900, None), (901, [1, None]), (None, [1] * 20), (902, [5, 6])]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0, 5)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    scores = vectors @ vectors.T
    assert found == {q: sorted(((int(s), i) for i, s in enumerate(scores[q]) if i != q), key=lambda x: (-x[0], x[1]))[:5] for q in range(0, 700, 10)}


def test_top_k_of_huge_numbers_few_rows_and_none(spark):
    rows = [(0, [2**40, 1]), (1, [2**20, 1]), (2, [2**20, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in topk.top_k(frame, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 + 1)]
    assert topk.top_k(frame.limit(0), F.lit(True)).count() == 0
