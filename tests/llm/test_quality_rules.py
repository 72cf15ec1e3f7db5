import random
import re

from pyspark.sql import functions as F

from homematch.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    """The measurements, by counting in plain Python."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def texts():
    made = random.Random(3)
    return [None, "", " \t\n", "one", "a b c a b c", "a a a a a", "x\ny\nx\n x\n\n", "é漢 # * $ % & | < >\r\n",
            "a b c d " * 40, *(" ".join(made.choices("ab\ncd#", k=made.randrange(60))) for _ in range(60)),
            " ".join(map(str, range(60))), " ".join(f"{i} |" for i in range(60)), "\x0bw\x0cw\x1cw\xa0w"]


def test_measurements_match_plain_counting(documents):
    rows = rules.ledger(documents(list(enumerate(texts())))).collect()
    assert len(rows) == len(texts())
    for row in rows:
        assert tuple(row[m] for m in rules.MEASURES) == measured(texts()[row.doc_id]), texts()[row.doc_id]


def test_verdicts_follow_the_policy(documents):
    for row in rules.quality_verdicts(documents(list(enumerate(texts())))).collect():
        n_words, _, symbols, _, _, repeated = measured(texts()[row.doc_id])
        assert row.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert row.kept == (not row.base_failed and 10 * symbols <= n_words)


def test_kept_documents_keep_their_columns(documents):
    docs = documents(list(enumerate(texts()))).withColumn("n_words", F.lit("clashing name"))
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.n_words for r in kept.collect()] == ["clashing name"]
    assert rules.keep_good(documents([])).count() == 0


def test_ablation_counts_rules_alone_and_together(documents):
    ledger = rules.ledger(documents(list(enumerate(texts()))))
    bits = [r.failed_rules & rules.policy_mask(rules.POLICIES["v1"]) for r in ledger.collect()]
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in rules.ablation(ledger).collect()}
    for name in rules.POLICIES["v1"]:
        bit = rules.policy_mask((name,))
        assert found[name] == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))
