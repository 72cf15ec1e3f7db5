import collections
import math
import random
import zlib

import numpy as np
from made_texts import WORD, prose

from homematch.llm import language_id, lm_scoring, toxicity


def test_word_scores_match_plain_counting(documents):
    rows = [(i, prose(i % 50, 80)) for i in range(300)] + [(300, None), (301, ""), (302, "W1 w1 unseen")]
    tokens = {i: WORD.findall((text or "").lower()) + ["\n"] for i, text in rows}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = collections.Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = sum(counts.values())
    found = lm_scoring.score_texts(documents(rows), block_bytes=9_000).collect()
    assert len(found) == len(rows)
    for row in found:
        words = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert lm_scoring.score_texts(documents([])).count() == 0


def test_scores_use_every_word_pair_of_the_training_texts(documents):
    # Words that occur once or twice among many, and pairs that occur once.
    rows = [(i, f"left{i} right{i} left{i} end{i} " + prose(i, 60)) for i in range(400)]
    rows += [(i + 1000, None if i == 7 else f"left{i} right{i}") for i in range(400)]
    tokens = {i: WORD.findall((text or "").lower()) + ["\n"] for i, text in rows}
    trained = [words for i, words in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    counts = collections.Counter(w for words in trained for w in words)
    pairs = collections.Counter(p for words in trained for p in zip(["\n", *words], words))
    total, seen = sum(counts.values()), collections.Counter(counts.values())
    discount = seen[1] / (seen[1] + 2 * seen[2])

    def chance(before, word):
        root = (counts[word] - discount if counts[word] else discount * len(counts)) / total
        reserved = 4 * counts[before] ** 0.8 if counts[before] else 1
        return (pairs[before, word] + reserved * root) / (counts[before] + reserved)

    for block_bytes in (9_000, 1 << 23):
        found = lm_scoring.score_texts(documents(rows), block_bytes=block_bytes).collect()
        assert len(found) == len(rows)
        for row in found:
            words = tokens[row.doc_id]
            expected = sum(math.log10(chance(*p)) for p in zip(["\n", *words], words))
            assert math.isclose(row.score, expected, rel_tol=1e-9)


def test_probabilities_after_each_state_sum_to_one():
    states = np.array([3, 8, lm_scoring.END], np.uint64)
    model = lm_scoring.Automaton(10, 4, 0.5, np.sort(states), np.array([0, 5]), np.array([0.3, 0.2]),
                                 np.array([0.7, 0.8, 1.0, 1.0]))
    words = np.array([3, 8, lm_scoring.END, 77, 78], np.uint64)  # four known words and an unknown one
    counts = np.array([4, 3, 2, 1, 0])
    for state in range(2):
        pairs = np.column_stack([np.full(5, np.sort(states)[state]), words]).ravel()
        logs = model.log_probabilities(pairs, np.array([0, 10]), np.repeat(counts, 2))
        assert math.isclose((10 ** logs[1::2]).sum(), 1.0, rel_tol=1e-9)


def test_languages_and_switches(spark):
    # Three invented languages: two in Latin letters, one in Greek ones.
    sounds = {"aa": ["tho", "ing", "wha", "ea"], "bb": ["sch", "ung", "zu", "ke"], "cc": ["λο", "γος", "και", "τη"]}
    made = random.Random(1)
    say = lambda lang, n: " ".join("".join(made.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(list(sounds) * 30)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !? ²", None), (92, say("bb", 9), None),
                                         (93, f"{say('aa', 40)} {say('bb', 25)} {say('cc', 5)}", None)],
                                 "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.document_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert (found[90].lang_pred, found[91].lang_pred, found[92].lang_pred) == ("und", "und", "bb")
    mixed = language_id.label_languages(docs.where("doc_id = 93"), language_id.train(docs)).first()
    assert [(s.lang, s.first_word, s.n_words) for s in mixed.lang_spans] == [("aa", 0, 40), ("bb", 40, 25), ("cc", 65, 5)]
    assert {r.lang_pred for r in language_id.document_languages(docs.limit(0)).collect()} == set()


def test_best_path_equals_trying_every_path():
    made = np.random.default_rng(2)
    for _ in range(60):
        scores = made.normal(0, 3, (3, 6))
        value = lambda p: sum(scores[s, i] for i, s in enumerate(p)) - 4 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(value(p) for p in np.ndindex(*[3] * 6))
        assert math.isclose(value(language_id.best_path(scores, 4).tolist()), best)


def test_copies_of_a_toxic_text_leave_the_lexicon_as_it_is(spark):
    # "grunk", "blarg" and "snerd" are invented insults.
    rows = [(f"{prose(i, 40)} {['grunk', 'blarg'][i % 2] if i < 20 else ''}", int(i < 20)) for i in range(200)]
    rows.append((prose(500, 40) + " snerd", 1))
    learn = lambda some: toxicity.learn_lexicon(spark.createDataFrame(some, "text string, toxic int"))
    assert {"grunk", "blarg"} <= set(learn(rows))
    assert learn(rows + rows[-1:] * 3000) == learn(rows)


def test_toxicity_of_held_out_documents(spark, documents):
    # "grunk" and "blarg" are invented insults.
    rows = [(i, prose(i, 40) + (f" you {['grunk', 'blarg'][i % 2]}! " if i % 5 == 0 else " ") + prose(i + 999, 20))
            for i in range(600)]
    rows += [(600, None), (601, ""), (602, prose(3, 40) + " you gr.unk and bl@rg, gru-nk")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.document_toxicity(documents(rows), labels).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].predicted == int(i % 5 == 0) for i in range(600) if found[i].held_out)
    assert found[600].score == found[601].score < toxicity.THRESHOLD
    unlabelled = toxicity.document_toxicity(documents(rows[:5]), labels.limit(0)).collect()
    assert [r.score for r in unlabelled] == [0.0] * 5
