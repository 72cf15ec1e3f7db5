from itertools import combinations

from made_texts import changed, prose

from homematch.llm import decontamination


def test_exact_and_altered_passages_are_found(spark, documents):
    items = [prose(k, 30, 5000) for k in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (5, None), (6, "too short"), (0, items[0])],
                                      "item_id bigint, text string")
    around = lambda k, text: f"{prose(50 + k, 40)} {text} {prose(80 + k, 40)}"
    rows = [(1, around(1, items[0])), (2, around(2, changed(items[1], [3, 14, 25])).upper()), (3, prose(7, 3000)),
            (4, around(4, " ".join(items[2].split()[10:24]))), (5, items[3].replace(" ", ", ") + "!"), (6, None),
            (7, ""), (8, around(8, changed(items[4], range(0, 30, 2)))), (1, around(1, items[0]))]
    found = decontamination.contaminated(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1), (4, 2), (5, 3)]
    assert {r.doc_id: r.first_word for r in found} == {1: 40, 2: 40, 4: 30, 5: 0}
    clean = decontamination.without_benchmark(documents(rows), benchmark)
    assert clean.columns == documents(rows).columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 6, 7, 8]
    assert decontamination.contaminated(documents([]), benchmark).count() == 0
    assert decontamination.contaminated(documents(rows), benchmark.limit(0)).count() == 0


def test_every_accepted_change_is_found(spark, documents):
    """Tries all ways to change words of items of 5 to 13 words, up to one change more than accepted."""
    accepted = {5: 0, 6: 0, 7: 0, 8: 0, 9: 1, 10: 1, 11: 2, 12: 2, 13: 3}
    items = {n: " ".join(f"i{n}x{k}" for k in range(n)) for n in accepted}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    cases = [(n, places) for n, most in accepted.items() for k in range(most + 2) for places in combinations(range(n), k)]
    rows = [(i, f"before it {changed(items[n], places)} after it") for i, (n, places) in enumerate(cases)]
    found = {(r.doc_id, r.item_id, r.n_equal) for r in decontamination.contaminated(documents(rows), benchmark).collect()}
    assert found == {(i, n, n - len(places)) for i, (n, places) in enumerate(cases) if len(places) <= accepted[n]}


def test_very_long_texts_and_clashing_columns(spark):
    item = prose(1, 20, 5000)
    docs = spark.createDataFrame([(1, f"{prose(2, 200_000, 5000)} {item}", 7, 7), (2, prose(3, 50), 7, 7)],
                                 "doc_id bigint, text string, item_id int, seed int")
    benchmark = spark.createDataFrame([(0, item, "x")], "item_id bigint, text string, doc_id string")
    assert [r.first_word for r in decontamination.contaminated(docs, benchmark).collect()] == [200_000]
    assert [tuple(r)[2:] for r in decontamination.without_benchmark(docs, benchmark).collect()] == [(7, 7)]
