import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from homematch.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})


def odd_texts():
    made = random.Random(5)
    alphabet = "ab 's\t\n\r\x1c\x85\xa0　é漢🙂!12  <|endoftext|>"
    return [None, "", " ", "\n\n", "word", "x" * 3000, "naïve 漢字 🙂 text  with   gaps \n end ",
            *("".join(made.choices(alphabet, k=made.randrange(40))) for _ in range(400))]


def test_ids_equal_the_reference_and_decode_to_the_text(spark, documents, ranks, reference):
    texts = odd_texts()
    docs = documents(list(enumerate(texts))).withColumnRenamed("lang", "decoded")
    encoded = byte_bpe.encode(docs, ranks, offsets=True)
    for row in byte_bpe.decode(encoded, ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        assert row.token_starts == reference.decode_with_offsets(row.token_ids)[1]


def test_a_full_memo_gives_the_same_ids(monkeypatch, ranks, reference):
    monkeypatch.setattr(byte_bpe, "MEMO_BITS", 5)
    encoder, texts = byte_bpe._Encoder(byte_bpe.parse_ranks(ranks)), odd_texts()
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        found = np.split(ids, np.cumsum(counts)[:-1])
        assert [part.tolist() for part in found] == [reference.encode_ordinary(text or "") for text in texts]
    assert len(encoder.hashes) == 32 and encoder.hashes.all()


def test_known_words_are_only_looked_up(monkeypatch, ranks):
    encoder, texts = byte_bpe._Encoder(byte_bpe.parse_ranks(ranks)), pa.array(["two common words", None, "two words"])
    first = encoder.encode(texts)
    monkeypatch.setattr(encoder, "tokenized", None)
    assert all(map(np.array_equal, encoder.encode(texts), first))


def test_an_unknown_id_is_not_decoded(spark, ranks):
    df = spark.createDataFrame([([1, -1],)], "token_ids array<int>")
    with pytest.raises(Exception, match="not among the ranks"):
        byte_bpe.decode(df, ranks).collect()


def test_part_of_a_character_decodes(spark, ranks, reference):
    ids = reference.encode_ordinary("🙂")
    assert len(ids) > 1
    df = spark.createDataFrame([(ids[:1],), (None,)], "token_ids array<int>")
    rows = byte_bpe.decode(df, ranks).select(byte_bpe.decoded_text("decoded").alias("t")).collect()
    assert [r.t for r in rows] == ["�", ""]


def test_digests(spark, documents, ranks, reference):
    texts = ["Two words", None, "Two words"]
    rows = byte_bpe.token_digests(documents(list(enumerate(texts))), ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        ids = reference.encode_ordinary(text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.token_digests(documents([]), ranks).count() == 0
