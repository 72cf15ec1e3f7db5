"""Language identification of whole and of mixed-language texts.

Every word gets a score per language from hashed byte trigrams. The scripts that a
word is written in narrow its candidate languages first. A Viterbi path over the
words, which pays a penalty for each switch, then labels spans of one language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homematch.llm.samples import bounded_sample, fold
from homematch.llm.words import Words, split_bytes, text_bytes, text_slices

BUCKETS = 1 << 15
SWITCH_PENALTY = 30.0
FOREIGN_SCRIPT = -20.0
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]")

# The first byte of a UTF-8 letter tells its script: first and last byte of each range.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "greek": [(0xCE, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "armenian": [(0xD4, 0xD5)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDD)],
    "indic": [(0xE0, 0xE0)],
    "other": [(0xE1, 0xE2), (0xF0, 0xF4)],
    "chinese or japanese": [(0xE3, 0xE9)],
    "korean": [(0xEA, 0xED)],
}
_SCRIPT_BITS = np.zeros(256, np.uint16)
for _bit, _ranges in enumerate(SCRIPT_RANGES.values()):
    for _first, _last in _ranges:
        _SCRIPT_BITS[_first: _last + 1] = 1 << _bit


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes around each position, with A-Z as a-z."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int32)
    around = np.concatenate([[32], low, [32]]).astype(np.int32)
    return (around[:-2] * 7919 + around[1:-1] * 104729 + around[2:] * 1299709 >> 3) & (BUCKETS - 1)


def _word_scripts(data: np.ndarray, words: Words) -> np.ndarray:
    """The scripts of each word, as bits. Bytes between words have none."""
    if not len(words.starts):
        return np.zeros(0, np.uint16)
    return np.bitwise_or.reduceat(_SCRIPT_BITS[data], words.starts)


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets and the scripts in use, per language."""

    languages: list[str]
    scores: np.ndarray  # languages x BUCKETS
    scripts: np.ndarray  # bits per language

    def word_scores(self, data: np.ndarray, words: Words) -> np.ndarray:
        """languages x words."""
        buckets = _trigrams(data)
        out = np.empty((len(self.languages), len(words.starts)), np.float32)
        scripts = _word_scripts(data, words)
        for k, table in enumerate(self.scores):
            sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
            out[k] = sums[words.ends] - sums[words.starts]
            out[k] += np.where((scripts != 0) & (scripts & self.scripts[k] == 0), FOREIGN_SCRIPT, 0)
        return out


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path through ``scores`` (languages x words).

    If no other language gains half a penalty on the best single language over any
    stretch of words, no switch can pay, and the whole text has that language.
    """
    whole = int(scores.sum(axis=1).argmax())
    gains = np.cumsum(scores - scores[whole], axis=1, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=1), 0)
    if (gains - lowest).max(initial=0) < penalty / 2:
        return np.full(scores.shape[1], whole)
    total = np.zeros(len(scores))
    came_from = np.empty((scores.shape[1], len(scores)), np.int16)
    stay = np.arange(len(scores))
    for i, word in enumerate(scores.T):
        best = int(total.argmax())
        switches = total < total[best] - penalty
        came_from[i] = np.where(switches, best, stay)
        total = np.where(switches, total[best] - penalty, total) + word
    path = np.empty(scores.shape[1], np.int64)
    state = int(total.argmax())
    for i in range(len(path) - 1, -1, -1):
        path[i] = state
        state = came_from[i, state]
    return path


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the texts of documents with a language, from about ``max_documents`` if there are more.

    Trigram counts are summed per task and then per language, so what reaches the
    driver is at most BUCKETS numbers for each language. Without any labelled
    text, the model has no language and labels everything ``und``.
    """
    known = bounded_sample(docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()), max_documents, key)

    def count(batches):
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            codes, names = names.indices.to_numpy(), names.dictionary.to_pylist()
            counts = np.zeros((len(names), BUCKETS + len(SCRIPT_RANGES)), np.int64)
            for row, texts in text_slices(batch.column(0)):
                data, offsets = text_bytes(texts)
                words = split_bytes(data, offsets)
                rows = np.repeat(codes[row: row + len(texts)], np.diff(offsets))
                np.add.at(counts, (rows, _trigrams(data)), 1)
                scripts, language = _word_scripts(data, words), codes[row: row + len(texts)][words.rows]
                for bit in range(len(SCRIPT_RANGES)):
                    counts[:, BUCKETS + bit] += np.bincount(language[scripts >> bit & 1 == 1], minlength=len(names))
            language, feature = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in language], pa.string()), pa.array(feature, pa.int64()),
                 pa.array(counts[language, feature], pa.int64())], ["lang", "feature", "n"])

    found = (known.select(F.col(text).cast("string"), F.col(lang).cast("string"))
             .mapInArrow(count, "lang string, feature bigint, n bigint")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found.column("lang").to_pylist()))
    order = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), BUCKETS + len(SCRIPT_RANGES)))
    counts[[order[n] for n in found.column("lang").to_pylist()], found.column("feature").to_numpy()] = (
        found.column("n").to_numpy())
    seen, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    common = scripts > 0.01 * scripts.sum(axis=1, keepdims=True)
    return LanguageModel(names, np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32),
                         (common << np.arange(len(SCRIPT_RANGES))).sum(axis=1).astype(np.uint16))


_SPANS = "array<struct<lang: string, first_word: int, n_words: int>>"


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` and ``lang_spans``, replacing columns of these names.

    ``lang_spans`` are the runs of words of one language. ``lang_pred`` is the
    language of most of the text's bytes in words (the first in order of name on a
    tie), ``lang_score`` its share of them. A text that is null or has no letter
    gets ``und``, 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> pa.Array:
        model, out = shared.value, []
        for _, some in text_slices(texts):
            data, offsets = text_bytes(some)
            words = split_bytes(data, offsets)
            scores = model.word_scores(data, words)
            sizes = words.ends - words.starts
            for row, whole in enumerate(some.to_pylist()):
                if not model.languages or not any(m[0].isalpha() for m in _LETTERS.finditer(whole or "")):
                    out.append((UNKNOWN, 0.0, []))
                    continue
                own = slice(words.first[row], words.first[row + 1])
                path = best_path(scores[:, own])
                shares = np.bincount(path, sizes[own], len(model.languages))
                edges = np.flatnonzero(np.diff(path, prepend=-1))
                runs = zip(edges.tolist(), np.diff(edges, append=len(path)).tolist())
                out.append((model.languages[shares.argmax()], float(shares.max() / shares.sum()),
                            [{"lang": model.languages[path[i]], "first_word": i, "n_words": n} for i, n in runs]))
        kinds = (pa.string(), pa.float64(), pa.list_(pa.struct(
            [("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])))
        columns = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                          ["lang_pred", "lang_score", "lang_spans"])

    label.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    found = F.arrow_udf(label, f"struct<lang_pred: string, lang_score: double, lang_spans: {_SPANS}>")
    parts = ("lang_pred", "lang_score", "lang_spans")
    return docs.withColumn("lang_pred", found(F.col(text).cast("string"))).withColumns(
        {name: F.col("lang_pred").getField(name) for name in parts})


def document_languages(docs: DataFrame) -> DataFrame:
    """Per document: its predicted language and score, learned from two thirds of the documents."""
    model = train(docs.where(fold(3) != 1))
    labelled = label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
