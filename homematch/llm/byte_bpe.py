"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into chunks at spaces and newlines, where the byte-level split pattern
always starts a new match. A chunk is known by the hash of its bytes and is encoded by the
tokenizers library once; then its token ids are gathered from a table of fixed size, so common
words cost no Python object.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homematch.llm.words import hash_spans, text_bytes, text_offsets, text_slices

MEMO_BITS = 20  # The memo has a place for each value of a hash's first bits.
MEMO_CHUNK_BYTES = 64  # Longer chunks hardly ever come again.
ENCODED_BYTES = 512 << 10  # of text are encoded at once, or one text
DECODED_IDS = 128 << 10  # are decoded at once, or one text's
JOINED_CHUNKS = 1_000
# The UTF-8 bytes, as numbers, of white space beyond ASCII.
_WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0xD800)) if c.isspace()]


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Encoder:
    """Token ids of text chunks, kept in flat arrays so that a batch is gathered in one step."""

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer, models, pre_tokenizers

        chars = byte_characters()
        spell = lambda token: "".join(map(chars.__getitem__, token))
        merges = [(spell(t[:i]), spell(t[i:])) for t in sorted(ranks, key=ranks.get)
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.tokenizer = Tokenizer(models.BPE(vocab={spell(t): r for t, r in ranks.items()}, merges=merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_sizes[list(ranks.values())] = list(map(len, ranks))
        self.hashes = np.zeros(1 << MEMO_BITS, np.uint64)
        self.starts, self.sizes = np.zeros((2, 1 << MEMO_BITS), np.int32)
        self.ids = np.zeros(0, np.int32)

    def tokenized(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks end to end, and how many each has.

        Chunks are encoded many at a time where they can stand side by side, else one at a time.
        """
        joins = np.array([c[0] in " \n" and not c[-1].isspace() for c in chunks])
        order = np.argsort(~joins, kind="stable")
        ordered, n = [chunks[i] for i in order], int(joins.sum())
        runs = ["".join(ordered[i: min(i + JOINED_CHUNKS, n)]) for i in range(0, n, JOINED_CHUNKS)] + ordered[n:]
        found = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
        lengths = np.fromiter((len(c.encode()) for c in ordered), np.int64, len(chunks))
        ends = np.searchsorted(np.cumsum(self.token_sizes[ids]), np.cumsum(lengths)) + 1
        sizes, starts = np.empty((2, len(chunks)), np.int64)
        sizes[order] = np.diff(ends, prepend=0)
        starts[order] = ends - sizes[order]
        return ids[_places(starts, sizes)], sizes

    def remember(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep chunks whose place in the memo is free. The commonest come early, so they stay."""
        place, new = np.unique(hashes >> np.uint64(64 - MEMO_BITS), return_index=True)
        free = self.hashes[place] == 0
        place, new = place[free], new[free]
        kept = sizes[new]
        self.hashes[place], self.sizes[place] = hashes[new], kept
        self.starts[place] = len(self.ids) + np.cumsum(kept) - kept
        self.ids = np.concatenate([self.ids, ids[_places((np.cumsum(sizes) - sizes)[new], kept)]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts end to end, and how many each text has."""
        data, offsets = text_bytes(texts)
        first = chunk_starts(data, offsets)
        last = np.append(first[1:], len(data))
        hashes = hash_spans(data, first, last)
        place = hashes >> np.uint64(64 - MEMO_BITS)
        starts, sizes, ids = self.starts[place].astype(np.int64), self.sizes[place].astype(np.int64), self.ids
        long = last - first > MEMO_CHUNK_BYTES
        missing = np.flatnonzero((self.hashes[place] != hashes) & ~long)
        new, at, same = np.unique(hashes[missing], return_index=True, return_inverse=True)
        # Long chunks are encoded each time, so that no hash has to tell them apart.
        at, missing = np.append(missing[at], np.flatnonzero(long)), np.append(missing, np.flatnonzero(long))
        same = np.append(same, np.arange(len(new), len(at)))
        if len(at):
            content = data.tobytes()
            found, held = self.tokenized([content[i:j].decode() for i, j in zip(first[at].tolist(), last[at].tolist())])
            starts[missing], sizes[missing] = (len(ids) + np.cumsum(held) - held)[same], held[same]
            ids = np.concatenate([ids, found])
            self.remember(new, found, held[: len(new)])
        ends = np.append(0, np.cumsum(sizes))
        return ids[_places(starts, sizes)], np.diff(ends[np.searchsorted(first, offsets)])


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its size, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start: with each text, and at a space or newline after a character other than white space."""
    starts = np.zeros(len(data), bool)
    starts[1:] = ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)
    wide = np.flatnonzero(starts[1:] & (data[:-1] > 127)) + 1
    before = [data[np.maximum(wide - k, 0)].astype(np.int64) for k in (1, 2, 3)]
    two = before[0] + (before[1] << 8)
    starts[wide[np.isin(two, _WIDE_SPACES) | np.isin(two + (before[2] << 16), _WIDE_SPACES)]] = False
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> _Encoder:
    return _Encoder(parse_ranks(content))


@lru_cache(maxsize=2)
def _token_table(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end, and by rank where each token starts and its size, -1 for an unused rank."""
    ranks = parse_ranks(content)
    sizes = np.full(max(ranks.values()) + 1, -1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    held = np.maximum(sizes, 0)
    return np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8), np.cumsum(held) - held, sizes


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                    pa.array(values, pa.int32()))


def _character_starts(texts: pa.Array, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each token, the index in its text of the character that holds the token's first byte."""
    data, offsets = text_bytes(texts)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    starts = np.cumsum(sizes) - sizes
    rows = np.repeat(np.arange(len(counts)), counts)
    return character[starts] - character[offsets[rows]]


def encode(docs: DataFrame, ranks: bytes, text: str = "text", offsets: bool = False,
           release: bool = False) -> DataFrame:
    """Adds ``token_ids``, the text's ids as an array, without special tokens.

    With ``offsets``, also adds ``token_starts``: the character at which each
    token begins. A token that begins inside a character has that character's
    index. A null or empty text has empty arrays. Columns of these names are
    replaced; all others stay. Python workers outlive their tasks and keep the encoder
    with its remembered chunks for the next one; with ``release``, each task frees them
    at its end, which leaves the memory to other jobs of the session but costs time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = "struct<ids: array<int>, starts: array<int>>" if offsets else "array<int>"

    def encoded(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int32()))]
        starts = [pa.array([], pa.list_(pa.int32()))]
        for _, some in text_slices(texts, ENCODED_BYTES):
            ids, counts = _encoder(shared.value).encode(some)
            parts.append(_lists(ids, counts))
            if offsets:
                found = _character_starts(some, _encoder(shared.value).token_sizes[ids], counts)
                starts.append(_lists(found, counts))
        if not offsets:
            return pa.concat_arrays(parts)
        return pa.StructArray.from_arrays([pa.concat_arrays(parts), pa.concat_arrays(starts)], ["ids", "starts"])

    def encoded_and_released(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            yield from map(encoded, batches)
        finally:
            _encoder.cache_clear()

    encoded.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    encoded_and_released.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(encoded_and_released if release else encoded, kind)(F.col(text).cast("string"))
    if not offsets:
        return docs.withColumn("token_ids", found)
    return docs.withColumn("token_ids", found).withColumns(
        {"token_starts": F.col("token_ids.starts"), "token_ids": F.col("token_ids.ids")})


def decode(tokens: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids in column ``ids`` stand for.

    Any run of ids can be decoded, also one that begins or ends inside a
    character; ``decoded_text`` turns the bytes into a string. A null array
    decodes to no bytes. An id that the ranks lack fails the job.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decoded(rows: pa.Array) -> pa.Array:
        data, starts, sizes = _token_table(shared.value)
        parts = [pa.array([], pa.binary())]
        for _, some in text_slices(rows, DECODED_IDS):
            ends = text_offsets(some)
            found = some.values[ends[0]: ends[-1]].to_numpy()
            held = sizes[found]
            if (held < 0).any() or (found < 0).any():
                raise ValueError("a token id is not among the ranks")
            upto = np.append(0, np.cumsum(held))[ends - ends[0]].astype(np.int32)
            content = data[_places(starts[found], held)]
            parts.append(pa.Array.from_buffers(
                pa.binary(), len(some), [None, pa.py_buffer(upto), pa.py_buffer(content)]))
        return pa.concat_arrays(parts)

    decoded.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return tokens.withColumn("decoded", F.arrow_udf(decoded, "binary")(F.col(ids)))


def decoded_text(content: Column) -> Column:
    """Decoded bytes as a string, where a split character's lone bytes become U+FFFD."""

    def text(rows: pa.Array) -> pa.Array:
        return pa.array([None if r is None else r.decode("utf-8", "replace") for r in rows.to_pylist()], pa.string())

    text.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(text, "string")(content)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document, its token count and SHA-256 digests of its ids and of the bytes they decode to."""
    encoded = encode(docs.select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    spelled = F.translate(F.col("token_ids").cast("string"), "[],", "")
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(spelled, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
