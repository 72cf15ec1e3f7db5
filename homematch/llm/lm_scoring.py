"""Log-probabilities of texts under a word model with backoff.

The model is a weighted automaton. Its root has an arc for every training word.
Every word is also a state, with arcs to all words that follow it in training and
a failure arc to the root. A text is read once from left to right: each word takes
its state's arc, or the failure arc and then the root's, and the weights add up.

States and arcs grow with the corpus, so no task holds them all. Each block of
documents asks for the counts of its own words and word pairs, and builds the part of
the automaton that its texts can pass through.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homematch.llm.samples import fold
from homematch.llm.words import Words, combined, hash_ranges, split_words, text_slices
from homematch.session import shared_root

BLOCK_BYTES = 8 << 20
NEW_FOLLOWERS, FOLLOWER_GROWTH = 4, 0.8  # a word seen n times leaves the root a weight of 4 * n ** 0.8 beside its n
END = np.uint64(0x5851F42D4C957F2D)  # the token after each text's last word, and the state before its first
_RESULT = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
           "base_score double, score double")


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each row's word hashes followed by END, and where each row begins."""
    first = words.first + np.arange(len(words.first))
    out = np.insert(words.hashes, words.first[1:], END)
    return out, first


def _contexts(values: np.ndarray, first: np.ndarray, end) -> np.ndarray:
    """The token before each token; the first of a row follows ``end``."""
    before = np.roll(values, 1)
    before[first[:-1]] = end
    return before


@dataclass
class Block:
    """The tokens of some texts, with their distinct words and word pairs.

    ``pairs`` are places in ``words``: that of the earlier word * len(words) + that of the later one.
    """

    tokens: np.ndarray
    first: np.ndarray
    words: np.ndarray
    word: np.ndarray  # each token's place in ``words``
    pairs: np.ndarray
    pair: np.ndarray  # the place in ``pairs`` of each token and the one before it

    def pair_hashes(self) -> np.ndarray:
        """A hash of each pair that depends only on its words."""
        before, after = np.divmod(self.pairs, len(self.words))
        return combined(self.words[before], self.words[after])


def _compressed(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.compress(text or b"", 1) for text in texts.to_pylist()], pa.binary())


_compressed.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def read_block(compressed: pa.ChunkedArray) -> Block:
    texts = pa.array([zlib.decompress(text) for text in compressed.to_pylist()], pa.binary())
    found = [_tokens(split_words(some, lower=True)) for _, some in text_slices(texts)]
    tokens = np.concatenate([t for t, _ in found])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(f) for _, f in found])))
    words, word = np.unique(tokens, return_inverse=True)
    pairs, pair = np.unique(_contexts(word, first, np.searchsorted(words, END)) * len(words) + word, return_inverse=True)
    return Block(tokens, first, words, word, pairs, pair)


def pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit values. Their highest bytes, which are mostly zero, lie together."""
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(content: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(content), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


@dataclass
class Automaton:
    """States with their arcs, and the root's smoothing. ``pairs`` are state * n_states + word, sorted."""

    tokens: int
    words: int
    discount: float
    states: np.ndarray
    pairs: np.ndarray
    arcs: np.ndarray  # probability beyond the backed-off one
    backoff: np.ndarray  # per state; the last entry is the root's own, 1

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these training counts; all unknown words together are one word."""
        if not self.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - self.discount, self.discount * self.words) / self.tokens

    def log_probabilities(self, tokens: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        number = state_numbers(self.states, tokens)
        state = _contexts(number, first, state_numbers(self.states, np.array([END]))[0])
        chance = self.backoff[state] * self.root(counts)
        pair = np.where((state < len(self.states)) & (number < len(self.states)),
                        state * len(self.states) + number, -1)
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            chance += np.where(self.pairs[at] == pair, self.arcs[at], 0)
        return np.log10(chance)


def state_numbers(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token's place in the sorted ``states``, or their number for other tokens."""
    if not len(states):
        return np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(states, tokens), len(states) - 1)
    return np.where(states[at] == tokens, at, len(states))


def _sum_counts(rows: pa.Table) -> pa.Table:
    """For one range of hashes: each block's counts summed over all blocks, and one row of totals."""
    hashes = [np.cumsum(unpack(h, np.uint64), dtype=np.uint64) for h in rows.column("hashes").to_pylist()]
    counts = np.concatenate([unpack(c, np.int64) for c in rows.column("counts").to_pylist()])
    known, place = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.zeros(len(known), np.int64)
    np.add.at(total, place, counts)
    parts = np.split(total[place], np.cumsum([len(h) for h in hashes])[:-1])
    totals = [int(total.sum()), int((total > 0).sum()), int((total == 1).sum()), int((total == 2).sum())]
    n = rows.num_rows
    return pa.table({
        "block": pa.array([*rows.column("block").to_pylist(), -1], pa.int32()),
        "part": pa.array([*rows.column("part").to_pylist(), rows.column("part")[0].as_py()], pa.int32()),
        "counts": pa.array([*(pack(p) for p in parts), None], pa.binary()),
        "totals": pa.array([None] * n + [totals], pa.list_(pa.int64()))})


def block_automaton(block: Block, word_counts: np.ndarray, pair_counts: np.ndarray, tokens: int, words: int,
                    discount: float) -> Automaton:
    """The states and arcs that the texts of ``block`` can take, from their counts in training.

    A word that was seen more often has been followed by more different words, but not in proportion.
    """
    reserved = np.where(word_counts > 0, NEW_FOLLOWERS * word_counts ** FOLLOWER_GROWTH, 1)
    seen = np.flatnonzero(pair_counts)
    pairs = block.pairs[seen]
    arcs = pair_counts[seen] / (word_counts + reserved)[pairs // max(len(block.words), 1)]
    return Automaton(tokens, words, discount, block.words, pairs, arcs, np.append(reserved / (word_counts + reserved), 1))


def score_texts(docs: DataFrame, text: str = "text", held_out_folds: int = 10,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row: the log10 probability of its text, and of the same words drawn one by one.

    The model learns from the documents outside fold 0 of ``held_out_folds``. Words
    are runs without ASCII white space, with A-Z as a-z; an end token follows them.
    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word frequencies with 0.1 added)
    and ``score``. A null text counts as empty and has only the end token. Memory is
    bounded by the block, or by one text.
    """
    spark = docs.sparkSession
    shared_root(spark)
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    # The texts are shuffled twice, which takes most of the disk space.
    content = F.arrow_udf(_compressed, "binary")(F.col(text).cast("string").cast("binary"))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("_text"),
                        (fold(held_out_folds) == 0).alias("held_out"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("_block"))

    def send(rows: pa.Table) -> pa.Table:
        block, own = read_block(rows.column("_text")), rows.column("_block")[0].as_py()
        learned = np.repeat(~np.array(rows.column("held_out").to_pylist()), np.diff(block.first))
        pair_hashes = block.pair_hashes()
        order = np.argsort(pair_hashes)
        word_counts = np.bincount(block.word, learned, len(block.words)).astype(np.int64)
        pair_counts = np.bincount(block.pair, learned, len(block.pairs)).astype(np.int64)[order]
        out = []
        for start, hashes, counts in ((0, block.words, word_counts), (blocks, pair_hashes[order], pair_counts)):
            edges = hash_ranges(hashes, blocks)
            for k in np.flatnonzero(np.diff(edges)):
                some = slice(edges[k], edges[k + 1])
                out.append((own, start + k, pack(np.diff(hashes[some], prepend=np.uint64(0))), pack(counts[some])))
        kinds = {"block": pa.int32(), "part": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()}
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*out))})

    # Words have the parts below ``blocks``, word pairs those from there on.
    answers = (dealt.groupBy("_block").applyInArrow(send, "block int, part int, hashes binary, counts binary")
               .groupBy("part").applyInArrow(_sum_counts, "block int, part int, counts binary, totals array<bigint>")
               .checkpoint())
    totals = answers.where(F.col("part") < blocks).select(
        *(F.coalesce(F.sum(F.col("totals")[k]), F.lit(0)) for k in range(4)))
    trained, distinct, once, twice = totals.first()
    discount = once / (once + 2 * twice) if once else 0.5

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        block = read_block(rows.column("_text"))
        pair_hashes = block.pair_hashes()
        order = np.argsort(pair_hashes)
        edges = [hash_ranges(block.words, blocks), hash_ranges(pair_hashes[order], blocks)]
        word_counts, pair_counts = np.zeros(len(block.words), np.int64), np.zeros(len(block.pairs), np.int64)
        for part, content in zip(known.column("part").to_pylist(), known.column("counts").to_pylist()):
            kind, k = divmod(part, blocks)
            found, some = unpack(content, np.int64), slice(edges[kind][k], edges[kind][k + 1])
            if kind:
                pair_counts[order[some]] = found
            else:
                word_counts[some] = found
        seen = word_counts[block.word]
        base = np.log10((seen + 0.1) / (trained + 0.1 * (distinct + 1)))
        model = block_automaton(block, word_counts, pair_counts, trained, distinct, discount)
        score = model.log_probabilities(block.tokens, block.first, seen)
        n_known, base, score = (np.add.reduceat(v, block.first[:-1]) for v in ((seen > 0).astype(np.int64), base, score))
        return pa.table({"doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"),
                         "n_tokens": np.diff(block.first), "n_known": n_known,
                         "train_tokens": np.full(len(score), trained), "base_score": base, "score": score})

    asked = answers.where("block >= 0").select("block", "part", "counts")
    return dealt.groupBy("_block").cogroup(asked.groupBy("block")).applyInArrow(score, _RESULT)
