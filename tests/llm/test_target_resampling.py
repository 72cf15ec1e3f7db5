import hashlib
import math
import re
from zlib import crc32

import numpy as np
from made_texts import prose

from homematch.llm import target_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, max_words, buckets):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    runs = [" ".join(words[i: i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def drawn(rows, target, max_words, buckets, percent, least_words):
    """The same draw, document by document."""
    found = {i: features(text, max_words, buckets) for i, text in rows}
    s = np.bincount([b for _, f in found.values() for b in f], minlength=buckets)
    t = np.bincount([b for text in target for b in features(text, max_words, buckets)[1]], minlength=buckets)
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.sum() + buckets) / ((s[b] + 1.0) * (t.sum() + buckets))))
            for b in range(buckets)]
    out = {}
    for i, (_, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    order = sorted((i for i in out if found[i][0] >= least_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[: percent * len(order) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def corpus():
    texts = [None, "", " -- ", "one", "Ärger, ÄRGER! été's 42nd", "\x00\x7f", prose(1, 30_000), "x" * 200_000]
    texts += [prose(k, 15 + k % 20, 50) for k in range(150)] + ["Tie. tie TIE " * 10] * 60
    return [(3 * i, text) for i, text in enumerate(texts)]


def test_draw_equals_one_made_document_by_document(spark, documents):
    rows, wanted = corpus(), [prose(500, 300, 10), None, "tie", ""]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(wanted)], "rank int, text string")
    for options in ({"max_words": 1, "buckets": 10_000}, {"max_words": 3, "buckets": 97}):
        found = target_resampling.resample(documents(rows), target, percent=30, least_words=20, **options).collect()
        want = drawn(rows, wanted, percent=30, least_words=20, **options)
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == want


def test_empty_tables_and_missing_ids(spark, documents):
    nothing = documents([])
    assert target_resampling.resample(nothing, nothing).count() == 0
    rows = target_resampling.resample(documents([(None, prose(1, 50)), (1, prose(1, 50))]), nothing, percent=100).collect()
    assert {(r.doc_id, r.score is None, r["rank"]) for r in rows} == {(None, True, None), (1, False, 1)}


def test_word_runs_overlap():
    runs = [m[0] for m in target_resampling.word_runs(2).finditer(b"a bc d e", overlapped=True)]
    assert runs == [b"a bc", b"bc d", b"d e"]
