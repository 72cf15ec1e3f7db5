"""Draws documents that resemble a target corpus, by importance resampling.

Every run of one to ``max_words`` words is a feature, and its CRC-32 puts it into one of
a fixed number of buckets. A bucket's gain says how much more often the target has
it than the corpus. A document's weight is its mean gain; seeded Gumbel noise on top
turns "the highest scores" into a draw without replacement in proportion to the
exponential of the weight.

Texts are read as UTF-8. Letters A-Z are lower-cased, and all other ASCII characters
but letters and digits separate words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homematch.session import shared_root

BUCKETS = 10_000
MAX_WORDS = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Each ASCII byte as it counts in a word, or a space if it separates words; others stay.
_IN_WORDS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))


def word_runs(size: int) -> regex.Pattern:
    """Matches every run of ``size`` words in a text whose words one space separates."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (size - 1))


def bucketed_features(docs: DataFrame, text: str = "text", max_words: int = MAX_WORDS,
                      buckets: int = BUCKETS) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` (null if it has none), ``n_words`` and the buckets of its features.

    ``features`` holds one 32-bit number for each feature, repeats included.
    """
    patterns = [word_runs(size) for size in range(1, max_words + 1)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = [], []
            for value in batch.column(1):
                line = b" ".join((value.as_py() or b"").translate(_IN_WORDS).split())
                runs = [np.array([crc32(run[0]) % buckets for run in pattern.finditer(line, overlapped=True)], np.int32)
                        for pattern in patterns]
                words.append(len(runs[0]))
                found.append(np.concatenate(runs).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(found, pa.binary())],
                ["doc_id", "n_words", "features"])

    doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None)
    return docs.select(doc_id.cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary")).mapInArrow(
        read, "doc_id bigint, n_words bigint, features binary")


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows lie in each bucket. Each task sends one count a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_py(), np.int32), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    rows = featured.select("features").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much likelier each bucket is in the target, with one more feature a bucket."""
    in_corpus, in_target = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    return np.array([floor(1000 * log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(features.as_py(), np.int32) for features in batch.column(2)]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(f) for f in found], pa.int64()),
                 pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return featured.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def with_ranks(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Adds ``rank`` to the ``percent`` of documents with the highest scores, ties to smaller ids.

    Documents with fewer than ``least_words`` words are not drawn from. Scores are whole
    thousandths of a logarithm, so there are at most about 100,000 different ones,
    however many documents. How many documents lie above each score is all that has to be sorted in one place.
    """
    scored = scored.withColumn("open", F.col("score").isNotNull() & (F.col("n_words") >= least_words))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = scored.where("open").groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.lit(True).alias("open"), (F.sum("n").over(higher) - F.col("n")).alias("above"))
    drawn = scored.where("open").count() * percent // 100
    place = F.row_number().over(Window.partitionBy("score", "open").orderBy("doc_id")) + F.col("above")
    return scored.join(F.broadcast(levels), ["score", "open"], "left").withColumn("place", place).withColumn(
        "rank", F.when(F.col("place") <= drawn, F.col("place")).cast("long"))


def resample(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text",
             max_words: int = MAX_WORDS, buckets: int = BUCKETS, percent: int = DRAWN_PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw, null if not drawn.

    A text that is null or has no word has no features, weight 0, and is never drawn
    unless ``least_words`` is 0. A row without ``doc_id`` has no score and is never drawn. Rows that repeat a ``doc_id`` are drawn from one by one, each with the
    same noise. An empty corpus gives no rows; with an empty target, all weights come from the
    corpus alone. Other columns of ``docs`` are ignored, whatever their names.
    """
    shared_root(docs.sparkSession)
    featured = bucketed_features(docs, text, max_words, buckets).checkpoint()
    wanted = bucket_counts(bucketed_features(target, target_text, max_words, buckets), buckets)
    rows = weighted(featured, bucket_gains(bucket_counts(featured, buckets), wanted))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = rows.withColumn("score", F.col("weight") + noise).checkpoint()
    return with_ranks(scored, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
