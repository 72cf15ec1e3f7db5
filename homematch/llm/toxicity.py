"""Toxicity scores from boosted trees over dense text features.

A lexicon of words that mark toxic texts is learned from labelled documents. Each
text then becomes a few densities: lexicon words, disguised lexicon words, lexicon
words near a second-person word, capitals, digits and punctuation. Gradient-boosted
trees score them, and an isotonic fit turns scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homematch.llm.samples import bounded_sample, fold
from homematch.llm.words import split_bytes, split_words, text_bytes, text_slices
from homematch.session import shared_root

TRAINING_DOCUMENTS = 20_000
LEXICON_SIZE = 2_000
LEXICON_SHARE = 0.01  # of toxic documents that hold the word
LEXICON_ODDS = 20  # times as frequent in toxic documents as in others
NEAR_WORDS = 5
THRESHOLD = 0.3
FEATURES = ["lexicon_density", "lexicon_words", "disguised_density", "near_person", "person_density",
            "capitals", "digits", "exclamations", "punctuation", "log_words"]
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine deinen euch euer ihr tu te toi ton ta tes vous "
                 "votre vos ti tus usted ustedes vosotros").split()

# Everything but letters of ASCII text parts words; bytes over 127 stay, as they spell other letters.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32
# Digits and signs that stand for letters; other signs inside words are dropped.
_DISGUISE = dict(zip("013457@$!|", "oieastasil"))
_DROPPED = np.array([33 <= b < 127 and not chr(b).isalpha() and chr(b) not in _DISGUISE for b in range(256)])
_UNMASKED = np.arange(256, dtype=np.uint8)
for _sign, _letter in _DISGUISE.items():
    _UNMASKED[ord(_sign)] = ord(_letter)


def _word_set(words: list[str]) -> np.ndarray:
    return np.unique(split_words(pa.array(words, pa.string()), lower=True).hashes)


def text_features(texts: pa.Array, lexicon: np.ndarray, persons: np.ndarray) -> np.ndarray:
    """rows x FEATURES. A null or empty text has only zeros."""
    data, offsets = text_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)

    def per_row(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    words = split_bytes(_PLAIN[data], offsets, lower=True)
    rows, total = words.rows, np.maximum(words.counts, 1)
    hit, person = np.isin(words.hashes, lexicon), np.isin(words.hashes, persons)
    before = np.concatenate([[0], np.cumsum(person)])
    at = np.flatnonzero(hit)
    first = np.maximum(at - NEAR_WORDS, words.first[rows[at]])
    last = np.minimum(at + NEAR_WORDS + 1, words.first[rows[at] + 1])
    near = np.bincount(rows[at][before[last] > before[first]], minlength=len(texts))
    hits = np.bincount(rows[at], minlength=len(texts))
    kept = ~_DROPPED[data]
    bare = split_bytes(_UNMASKED[data[kept]], np.concatenate([[0], np.cumsum(kept)])[offsets], lower=True)
    unmasked = np.bincount(bare.rows[np.isin(bare.hashes, lexicon)], minlength=len(texts))
    letters = np.maximum(per_row((_PLAIN[data] != 32)), 1)
    return np.column_stack([
        hits / total, np.minimum(hits, 20), np.maximum(unmasked - hits, 0) / total, near / total,
        np.bincount(rows[person], minlength=len(texts)) / total,
        per_row((data >= 65) & (data <= 90)) / letters, per_row((data >= 48) & (data <= 57)) / sizes,
        per_row(data == 33) / total, per_row((data > 32) & (data < 127) & (_PLAIN[data] == 32)) / sizes,
        np.log1p(words.counts)])


def with_features(docs: DataFrame, lexicon: list[str], text: str = "text") -> DataFrame:
    """Adds ``toxicity_features``, an array in the order of FEATURES."""
    known, persons = _word_set(lexicon), _word_set(SECOND_PERSON)

    def features(texts: pa.Array) -> pa.Array:
        parts = [text_features(some, known, persons).ravel() for _, some in text_slices(texts)]
        flat = np.concatenate(parts) if parts else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), pa.array(flat))

    features.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("toxicity_features", F.arrow_udf(features, "array<double>")(F.col(text).cast("string")))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """The words far more frequent in toxic than in other documents, at most LEXICON_SIZE of them.

    ``labelled`` holds ``text`` and ``toxic``. Texts that occur several times count once.
    """
    toxic, total = labelled.groupBy(F.xxhash64("text")).agg(F.max("toxic").alias("toxic")).agg(
        F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    words = F.explode(F.array_distinct(F.split(F.lower("text"), "[^\\p{L}]+")))
    found = (labelled.select("toxic", F.xxhash64("text").alias("copy"), words.alias("word"))
             .where("word <> ''").groupBy("word", "copy").agg(F.max("toxic").alias("toxic"))
             .groupBy("word").agg(F.sum("toxic").alias("n_toxic"), F.count("*").alias("n")))
    odds = (F.col("n_toxic") / max(toxic, 1)) / ((F.col("n") - F.col("n_toxic") + 1) / max(total - toxic, 1))
    marked = found.where((F.col("n_toxic") >= max(2, LEXICON_SHARE * toxic)) & (odds >= LEXICON_ODDS))
    return [r.word for r in marked.orderBy(F.desc(odds), "word").limit(LEXICON_SIZE).collect()]


@dataclass
class ToxicityModel:
    """What ``score`` needs; without trees, every text gets ``base_rate``."""

    lexicon: list[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS, seed: int = 7) -> ToxicityModel:
    """Learn from rows of ``doc_id``, ``text`` and ``toxic``, about ``max_documents`` of them if there are more.

    Trees learn from four fifths of the rows and the calibration from the rest.
    Rows without a label or text are left out. If either part lacks one of the two
    labels, the model knows only the share of toxic documents (0 without any row).
    """
    spark = labelled.sparkSession
    shared_root(spark)
    rows = bounded_sample(labelled.where("toxic IS NOT NULL AND text IS NOT NULL"), max_documents)
    lexicon = learn_lexicon(rows)
    features = (with_features(rows, lexicon)
                .select((F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates"),
                        F.col("toxic").cast("double").alias("label"),
                        array_to_vector("toxicity_features").alias("features"))
                .coalesce(spark.sparkContext.defaultParallelism).checkpoint())
    seen = {(r.calibrates, r.label): r["count"] for r in features.groupBy("calibrates", "label").count().collect()}
    toxic = sum(n for (_, label), n in seen.items() if label)
    base_rate = toxic / max(sum(seen.values()), 1)
    if len(seen) < 4:
        return ToxicityModel(lexicon, base_rate)
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=seed).fit(features.where("NOT calibrates"))
    judged = _raw_scores(trees, features.where("calibrates")).select("label", "raw")
    return ToxicityModel(lexicon, base_rate, trees,
                         IsotonicRegression(featuresCol="raw", predictionCol="toxicity").fit(judged))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic; a column of that name is replaced.

    The isotonic fit has steps, so a hundredth of the trees' own score is mixed in
    to keep the order of texts within a step. A null text scores as an empty one.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(model.base_rate))
    rows = with_features(docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text")), model.lexicon, "_text")
    judged = model.calibration.transform(_raw_scores(
        model.trees, rows.select("_doc", array_to_vector("toxicity_features").alias("features"))))
    mixed = 0.99 * F.col("toxicity") + 0.01 * F.col("raw")
    return judged.select("_doc", mixed.alias("_score")).select("_doc.*", "_score").withColumn(
        "toxicity", F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0))).drop("_score")


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its toxicity, learned from the labels of three quarters of the documents.

    Labels are sampled before their texts are fetched, so at most about
    TRAINING_DOCUMENTS short rows are broadcast and no text but theirs is moved.
    """
    shared_root(docs.sparkSession)
    learned = bounded_sample(labels.where((fold(4) != 2) & F.col("toxic").isNotNull()), TRAINING_DOCUMENTS)
    model = train(docs.select("doc_id", "text").join(F.broadcast(learned.select("doc_id", "toxic")), "doc_id").checkpoint())
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
