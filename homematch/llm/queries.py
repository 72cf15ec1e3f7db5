"""Corpus queries over a folder of Parquet tables: documents, pages, benchmark, labels and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homematch.llm import (byte_bpe, decontamination, hard_negatives, html_extraction, language_id, lm_scoring,
                           near_duplicates, nearest_vectors, quality_rules, substring_dedup, target_resampling,
                           toxicity, url_filter)
from homematch.session import shared_root, ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    shared_root(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and return digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, RANKS_FILE))
    return byte_bpe.token_digests(read_corpus_table(spark, tables_dir, "documents"), ranks)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's url by the default rule list."""
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, url_filter.RULE_TYPE)
    return url_filter.judge_urls(read_corpus_table(spark, tables_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, record the rules it fails, and apply the current policy."""
    return quality_rules.quality_verdicts(read_corpus_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_extraction.page_texts(read_corpus_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from the others' labels."""
    return language_id.document_languages(read_corpus_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learned from the labels."""
    return toxicity.document_toxicity(read_corpus_table(spark, tables_dir, "documents"),
                                      read_corpus_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group that stays."""
    return near_duplicates.near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut the passages of every document that an earlier document already holds."""
    return substring_dedup.repeated_passages(read_corpus_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold a passage of a benchmark item."""
    return decontamination.contaminated(read_corpus_table(spark, tables_dir, "documents"),
                                        read_corpus_table(spark, tables_dir, "benchmark"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learned from nine tenths of them."""
    return lm_scoring.score_texts(read_corpus_table(spark, tables_dir, "documents"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th vector, find rows of other labels that are almost as near as its own label's nearest.

    Every seventh vector counts under the next of the ten labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_corpus_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, is_anchor="id % 50 = 0")


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of all documents that most resembles the benchmark's texts."""
    return target_resampling.resample(read_corpus_table(spark, tables_dir, "documents"),
                                      read_corpus_table(spark, tables_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest others of every 50th vector."""
    rows = read_corpus_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors.nearest_vectors(rows, is_query="id % 50 = 0").withColumnRenamed("id", "vec_id")
