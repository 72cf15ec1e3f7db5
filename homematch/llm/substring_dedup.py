"""Removal of word passages that an earlier document already holds.

A window is a run of WINDOW words. Documents are dealt into blocks, which are
ranges of their ids. Each block sends the hashes of its distinct windows once, to a
task for each range of hashes, and learns which of them an earlier block has. What
travels is one hash per window and block, however many documents repeat a passage,
and what returns is one bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homematch.llm.words import Words, hash_ranges, split_words, text_bytes, text_slices, window_hashes

WINDOW = 13
BLOCK_BYTES = 8 << 20
IDS_PER_BLOCK = 50


def _block_bounds(docs: DataFrame, text: str, block_bytes: int) -> np.ndarray:
    """Ids that part the documents into blocks of about ``block_bytes`` of text.

    They come from a sample of IDS_PER_BLOCK ids a block, taken by a hash of the id.
    """
    count, size = docs.agg(F.count("doc_id"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    blocks = size // block_bytes + 1
    share = min(1.0, IDS_PER_BLOCK * blocks / max(count, 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30))
    ids = docs.where(chosen).select(F.col("doc_id").cast("long").alias("doc_id")).toArrow().column(0).to_numpy()
    return np.unique(np.quantile(ids, np.arange(1, blocks) / blocks, method="nearest")) if len(ids) else ids


def _windows(texts: pa.Array, size: int) -> Iterator[tuple[int, pa.Array, Words, np.ndarray, np.ndarray]]:
    for row, some in text_slices(texts):
        words = split_words(some)
        yield row, some, words, *window_hashes(words, size)


def _distinct(texts: pa.Array, size: int) -> np.ndarray:
    found = [np.unique(hashes) for *_, hashes, _ in _windows(texts, size)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _owned_earlier(rows: pa.Table) -> pa.Table:
    """For one range of hashes: per block, a bit for each of its hashes that an earlier block has, too."""
    rows = rows.sort_by("block")
    hashes = [np.frombuffer(h, np.uint64) for h in rows.column("hashes").to_pylist()]
    order = np.argsort(np.concatenate(hashes), kind="stable")
    merged = np.concatenate(hashes)[order]
    later = np.zeros(len(merged), bool)
    later[order[1:]] = merged[1:] == merged[:-1]
    parts = np.split(later, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"block": rows.column("block"), "part": rows.column("part"),
                     "later": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def _covered(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window that starts at one of the words ``at``."""
    change = np.zeros(len(words.hashes) + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def join_words(texts: pa.Array, words: Words, kept: np.ndarray) -> list[str]:
    """Each row's kept words, joined by one space."""
    data, _ = text_bytes(texts)
    picked = np.flatnonzero(kept)
    sizes = words.ends[picked] - words.starts[picked] + 1
    ends = np.cumsum(sizes)
    out = np.full(int(sizes.sum()), 32, np.uint8)
    source = np.repeat(words.starts[picked] - (ends - sizes), sizes) + np.arange(len(out))
    letters = np.ones(len(out), bool)
    letters[ends - 1] = False
    out[letters] = data[source[letters]]
    first = np.concatenate([[0], ends])[np.searchsorted(picked, words.first)]
    return [out[a: max(a, b - 1)].tobytes().decode() for a, b in zip(first[:-1], first[1:])]


def _judged(docs: DataFrame, text: str, size: int, block_bytes: int) -> DataFrame:
    """Per row: ``_rest``, its columns but the text, ``_text``, ``n_words``, ``n_removed`` and ``kept_text``."""
    bounds = docs.sparkSession.sparkContext.broadcast(_block_bounds(docs, text, block_bytes))
    parts = len(bounds.value) + 1

    def block_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds.value, ids.to_numpy(zero_copy_only=False)), pa.int32())

    def send(rows: pa.Table) -> pa.Table:
        hashes = _distinct(rows.column("_text").combine_chunks(), size)
        edges = hash_ranges(hashes, parts)
        full = np.flatnonzero(np.diff(edges))
        return pa.table({"block": pa.array(np.full(len(full), rows.column("_block")[0].as_py()), pa.int32()),
                         "part": pa.array(full, pa.int32()),
                         "hashes": pa.array([hashes[edges[k]: edges[k + 1]].tobytes() for k in full], pa.binary())})

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts, ids = rows.column("_text").combine_chunks(), rows.column("_id").to_numpy()
        hashes = _distinct(texts, size)
        edges, later = hash_ranges(hashes, parts), np.zeros(len(hashes), bool)
        for part, bits in zip(answers.column("part").to_pylist(), answers.column("later").to_pylist()):
            own = slice(edges[part], edges[part + 1])
            later[own] = np.unpackbits(np.frombuffer(bits, np.uint8), count=own.stop - own.start)
        first_id = np.full(len(hashes), np.iinfo(np.int64).max)
        for row, _, words, found, at in _windows(texts, size):
            np.minimum.at(first_id, np.searchsorted(hashes, found), ids[row + words.rows[at]])
        counts, removed, kept_texts = [], [], []
        for row, some, words, found, at in _windows(texts, size):
            place = np.searchsorted(hashes, found)
            gone = _covered(words, at[later[place] | (first_id[place] < ids[row + words.rows[at]])], size)
            counts.append(words.counts)
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
            kept_texts += join_words(some, words, ~gone)
        return pa.table({"_rest": rows.column("_rest"), "_text": texts, "n_words": np.concatenate(counts).astype(np.int64),
                         "n_removed": np.concatenate(removed).astype(np.int64),
                         "kept_text": pa.array(kept_texts, pa.string())})

    block_of.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    dealt = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("_rest"),
                        F.col("doc_id").cast("long").alias("_id"), F.col(text).cast("string").alias("_text")
                        ).withColumn("_block", F.arrow_udf(block_of, "int")("_id"))
    sent = dealt.groupBy("_block").applyInArrow(send, "block int, part int, hashes binary")
    answers = sent.groupBy("part").applyInArrow(_owned_earlier, "block int, part int, later binary")
    result = T.StructType([dealt.schema["_rest"], dealt.schema["_text"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return dealt.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(remove, result)


def remove_repeats(docs: DataFrame, text: str = "text", size: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text``, replacing columns of these names.

    Every word goes that lies in a window of ``size`` words which also occurs in a
    document with a smaller ``doc_id``. Windows are judged on the texts as they
    come. ``kept_text`` has the other words, joined by one space. A null text has no
    words; texts shorter than a window lose nothing. Rows that share a ``doc_id`` do
    not remove each other's words. Memory is bounded by the block, or by one text.
    """
    new = ("n_words", "n_removed", "kept_text")
    columns = [F.col("_text").alias(text) if c == text else F.col("_rest")[c].alias(c)
               for c in docs.columns if c not in new]
    return _judged(docs, text, size, block_bytes).select(*columns, *new)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many are removed as repeats, and a digest of the others."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``. Texts without any stay as they are, also null ones."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("_text"))
    return _judged(docs, "text", WINDOW, BLOCK_BYTES).select(
        *(text.alias(c) if c == "text" else F.col("_rest")[c].alias(c) for c in docs.columns))
