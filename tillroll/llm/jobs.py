"""The training-data jobs over the tables of a data folder.

Each takes (spark, data_dir). Models learn from a fixed part of the documents, told by a
checksum of doc_id, so that the rest can measure them; the results say which part a row
belongs to.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import alignment, byte_bpe, clustering, decontamination, katz, language, mixing, simhash, token_files, topk, toxicity, url_filter
from tillroll.llm.samples import remainder
from tillroll.sources.sinks import new_location, storage_root
from tillroll.sources.tables import table_path

URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]
#: From this score a document counts as toxic.
TOXIC = 0.3
#: The share of rows that ask for their nearest neighbours: ids divisible by this.
QUERY_STEP = 50
#: Components of a vector that is clustered, number of clusters, and rounds in which centroids move.
DIMENSIONS, CLUSTERS, ROUNDS = 64, 40, 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, matching rule and verdict: page_id, host, path, rule, verdict, score."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group: doc_id, fingerprint, component_id."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model learned from labelled documents whose checksum modulo 4 isn't 2."""
    labels = _table(spark, data_dir, "labels").where(remainder(F.col("doc_id"), 4) != 2)
    return toxicity.learn(_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted (1 from TOXIC on) and toxic spans."""
    scored = toxicity.score_documents(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans",
    )


def language_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, bytes]:
    """Dictionaries learned from documents whose checksum modulo 3 isn't 1."""
    return language.learn(_table(spark, data_dir, "documents").where(remainder(F.col("doc_id"), 3) != 1))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language: doc_id, held_out, lang_pred, score (the margin) and accepted."""
    found = language.identify(_table(spark, data_dir, "documents"), language_dictionaries(spark, data_dir))
    return found.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, whole or in part: doc_id, item_id, share of matching words, position, words."""
    return decontamination.leaked_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _whole_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """vec_id and vector (whole numbers) of all embeddings without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sound = _table(spark, data_dir, "embeddings").where(F.forall("embedding", finite))
    return sound.select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every QUERY_STEP-th vector with all others: query_id, rank, vec_id, score.

    Vectors that are null or have null or non-finite components take no part.
    """
    return topk.top_k(_whole_vectors(spark, data_dir), F.col("vec_id") % QUERY_STEP == 0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a backoff model of documents whose checksum modulo 5 isn't 1.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    scored = katz.score_texts(_table(spark, data_dir, "documents"), remainder(F.col("doc_id"), 5) != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back: doc_id, start, n_tokens, ids_crc32."""
    path = new_location(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encoding_digests(byte_bpe.encode_documents(_table(spark, data_dir, "documents"), ranks), ranks)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document: doc_id, size, source_size, target, taken, source."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer overlap in each document.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.
    """
    found = alignment.align_texts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return found.documents.withColumnRenamed("groups", "groups_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's nearest of CLUSTERS centroids: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256."""
    vectors = _whole_vectors(spark, data_dir)
    centroids = clustering.fit(vectors, DIMENSIONS, CLUSTERS, ROUNDS, seed=2)
    storage_root(spark)
    placed = clustering.assign(vectors, DIMENSIONS, centroids).checkpoint()
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return placed.select(
        "vec_id", "cluster", "distance", of_cluster([inertia.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"),
    )
