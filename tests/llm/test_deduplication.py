import itertools
import random

from made_texts import WORD, changed, prose

from homematch.llm import near_duplicates, substring_dedup
from homematch.llm.components import connected_components


def shingles(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def corpus():
    base = prose(1, 200)
    texts = [None, "", " \n", "one two", "One TWO", "one", base, base, base.upper(), prose(2, 20_000)]
    texts += [changed(base, [k * 3 + 5]) for k in range(40)]  # a dense group around one text
    texts += [changed(base, [k, k + 60, k + 120]) for k in range(10, 20)]
    texts += [prose(k, 60) for k in range(100, 130)] + [prose(k, 60) + " end" for k in range(100, 110)]
    return [(7 * i + 3, text) for i, text in enumerate(texts)]


def all_pairs_groups(sets):
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_those_of_comparing_all_pairs(documents):
    rows = corpus()
    sets = {i: shingles(text) for i, text in rows}
    group = all_pairs_groups(sets)
    found = near_duplicates.near_duplicate_groups(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    left = near_duplicates.without_near_duplicates(documents(rows))
    assert left.columns == documents(rows).columns
    assert {r.doc_id for r in left.collect()} == {i for i in group if group[i] == i}


def test_crowded_documents_meet_all_that_are_similar(documents):
    made, places = random.Random(6), range(5, 300, 6)
    reworded = lambda text, spots, name: " ".join(
        f"{name}{k}" if k in spots else w for k, w in enumerate(text.split()))
    base, form = prose(5, 304, 5000), prose(8, 304, 5000)
    rows = [(0, base)] + [(k, reworded(base, made.sample(places, 4), f"copy{k}x")) for k in range(1, 300)]
    for k in range(300, 500, 2):  # a form that is filled in twice almost alike each time
        spots = made.sample(places, 6)
        filled = reworded(form, spots[:3], f"both{k}x")
        rows += [(k, reworded(filled, spots[3:4], f"left{k}x")), (k + 1, reworded(filled, spots[4:], f"right{k}x"))]
    found = near_duplicates.near_duplicate_groups(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == all_pairs_groups({i: shingles(text) for i, text in rows})


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(99, 98), (98, 99), (70, 70)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {98: 98, 99: 98}


def repeats(rows, size=13):
    """Kept words and the number removed, by remembering where each window first occurs."""
    owner, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - size + 1):
            if owner.setdefault(tuple(words[k: k + size]), i) < i:
                gone.update(range(k, k + size))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_removed_passages_equal_those_found_one_by_one(documents):
    passage = prose(9, 30)
    rows = corpus() + [(1000 - k, f"{prose(200 + k, 15)}\n{passage}  {prose(300 + k, 9)} é") for k in range(25)]
    for block_bytes in (2_000, 1 << 23):
        found = substring_dedup.remove_repeats(documents(rows), block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == repeats(rows)


def test_documents_without_repeats_stay_as_they_are(documents):
    rows = [(1, "a  b\n"), (2, None), (3, prose(1, 20)), (4, prose(1, 20) + " tail")]
    cut = substring_dedup.without_repeats(documents(rows))
    assert cut.columns == documents(rows).columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "a  b\n", 2: None, 3: prose(1, 20), 4: "tail"}


def test_empty_tables(documents):
    assert near_duplicates.near_duplicate_groups(documents([])).count() == 0
    assert substring_dedup.remove_repeats(documents([])).count() == 0
