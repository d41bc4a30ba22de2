"""Turn raw documents into token ids for training.

Five stages run in order, each over all that the one before kept, and each result is
written to shared storage and read again, so a lost executor never repeats an earlier
stage. The first four drop documents and keep their columns; the last returns token ids.

A null or empty text counts as clean in the toxicity stage and goes in the language stage, as it
has no letters. The later stages would take it for an empty text: one copy stays, it holds no
benchmark item, and its ids are empty. Repeated rows are near duplicates of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, jobs, language, simhash, toxicity
from tillroll.sources.sinks import new_location
from tillroll.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    score = toxicity.toxicity(F.col("text"), jobs.toxicity_model(spark, sf_dir))["score"]
    return docs.where(score < jobs.TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language stands out clearly; texts without letters or with a narrow margin go."""
    return docs.where(language.language(F.col("text"), jobs.language_dictionaries(spark, sf_dir))["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and byte-level BPE token ids."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns doc_id and ids of what remains."""
    docs, path = spark.read.parquet(table_path(sf_dir, "documents")), new_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/stage-{number}")
        docs = spark.read.parquet(f"{path}/stage-{number}")
    return docs
