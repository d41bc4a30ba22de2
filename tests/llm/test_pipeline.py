"""The corpus pipeline over made-up documents whose fate is known."""

import os
import random

import pytest

import corpus_pipeline
from tillroll.llm import byte_bpe, simhash


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents in two invented languages; some toxic, copied, without letters, or with a benchmark item in them."""
    rng = random.Random(11)
    syllables = {"xx": ["tor", "mek", "lun", "dra", "pim"], "yy": ["sia", "oui", "bel", "née", "qua"]}
    words = lambda lang, n: ["".join(rng.choices(syllables[lang], k=3)) for _ in range(n)]
    item = words("xx", 40)
    rows, toxic, gone = [], [], {}
    for i in range(400):
        lang = ("xx", "yy")[i % 2]
        text = words(lang, 120)
        if i % 10 in (2, 3):  # both languages
            text[50:52] = ["Vilestuff", "nastyword"]
            gone[i] = "toxicity"
        rows.append((i, " ".join(text), lang, "a"))
        toxic.append((i, int(i % 10 in (2, 3))))
    long = words("yy", 3000)
    near = " ".join([*long[:1500], "changed", *long[1501:]])
    assert (simhash.fingerprint(" ".join(long)) ^ simhash.fingerprint(near)).bit_count() <= 2
    extra = {
        500: None, 501: "", 502: "12 34 !? " * 9, 503: rows[0][1], 504: rows[0][1].upper(), 505: " ".join(long), 506: near,
        507: " ".join([*words("xx", 60), *item[:13], "changed", *item[14:], *words("xx", 60)]), 508: " ".join(words("xx", 60)),
    }
    gone |= {500: "language", 501: "language", 502: "language", 503: "near duplicates", 504: "near duplicates", 506: "near duplicates", 507: "benchmark leaks"}
    rows += [(i, text, None, None) for i, text in extra.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    write("documents", rows, "doc_id long, text string, lang string, source string")
    write("labels", toxic, "doc_id long, toxic int")
    write("benchmark", [(1, " ".join(item)), (2, None)], "item_id long, text string")
    return folder, {r[0]: r[1] for r in rows}, gone


def test_each_stage_drops_its_documents_and_no_others(spark, corpus, scratch):
    folder, texts, gone = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), set(texts)
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        left -= {doc_id for doc_id, at in gone.items() if at == name}
        assert {r.doc_id for r in docs.collect()} == left, name


def test_the_whole_pipeline_returns_the_ids_of_what_is_left(spark, corpus):
    folder, texts, gone = corpus
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == set(texts) - set(gone)
    coder = byte_bpe.encoding(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    assert all(coder.decode_bytes(ids) == texts[i].encode() for i, ids in got.items())
