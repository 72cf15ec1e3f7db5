"""Turns raw documents into token ids for training, stage by stage.

Each stage takes what the one before it kept. ``run`` writes every stage's result as
Parquet into the session's shared folder and reads it again, so a lost executor
costs at most the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homematch.llm import byte_bpe, decontamination, near_duplicates, quality_rules, substring_dedup
from homematch.llm.queries import RANKS_FILE, read_corpus_table
from homematch.session import new_work_dir, shared_root, ship_package


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a rule of the current quality policy."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    ship_package(spark)
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that a document with a smaller id already holds."""
    ship_package(spark)
    return substring_dedup.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    shared_root(spark)
    return decontamination.without_benchmark(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ship_package(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks, release=True), ranks).select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("quality rules", reject_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
