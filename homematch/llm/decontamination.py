"""Finds benchmark passages in training documents, also with words exchanged.

A mask names the word positions of a short span that are hashed; words at the other
positions may differ. Benchmark and documents are hashed with the same masks and
joined on the hashes. Around each hit, item and document are then compared word by
word. The masks together meet every way of changing as many words as the comparison
accepts. Items shorter than a span are hashed whole. Everything is built-in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 9
MASKS = ((0, 1, 3, 4, 8), (0, 2, 5, 6, 7), (0, 4, 6, 7, 8), (1, 2, 3, 5, 8))
WINDOW = 13
MIN_WORDS = 5  # of an item; shorter ones are common phrases
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 64  # more than one seed or hit takes in a broadcast
_WORD_BYTES = 16  # more than a word takes in an array beside its text


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def _seeds(words: str) -> Column:
    """The masked hashes of every span, one mask after the other; null for fewer than SPAN words."""
    hashes = (f"transform(sequence(0, size({words}) - {SPAN}), i -> xxhash64("
              + ", ".join(f"{words}[i + {k}]" for k in mask) + "))" for mask in MASKS)
    return F.expr(f"CASE WHEN size({words}) >= {SPAN} THEN concat({', '.join(hashes)}) END")


def _placed_seeds(rows: DataFrame, key: str, text: str, place: str) -> DataFrame:
    """(key, place, seed): a row for every span and mask, with the span's first word."""
    words = rows.select(key, _words(text).alias("_words"))
    spans = F.size("_words") - (SPAN - 1)
    hashed = words.select(key, spans.alias("_spans"), _seeds("_words").alias("_seeds"))
    # The outer form keeps the optimizer from testing the seeds ahead of time, which would hash them twice.
    return hashed.select(key, "_spans", F.posexplode_outer("_seeds").alias("_k", "seed")).select(
        key, "seed", (F.col("_k") % F.col("_spans")).alias(place))


def _placed_phrases(rows: DataFrame, key: str, text: str, place: str, lengths: list[int]) -> DataFrame:
    """(key, place, seed): a row for every run of as many words as one of ``lengths`` says."""
    runs = rows.select(key, _words(text).alias("_words"), F.explode(F.array(*map(F.lit, lengths))).alias("_n"))
    hashes = F.expr("""CASE WHEN size(_words) >= _n THEN transform(sequence(0, size(_words) - _n),
        i -> xxhash64(array_join(slice(_words, i + 1, _n), ' '))) END""")
    return runs.select(key, F.posexplode_outer(hashes).alias(place, "seed")).select(key, "seed", place)


def allowed_changes(n_words: str) -> str:
    """SQL for how many words may differ in a window, or in an item of ``n_words`` if it is shorter.

    3 of 13 words, 2 of 11 or 12, 1 of 9 or 10, and none of fewer.
    """
    return f"greatest(0, (least({WINDOW}, {n_words}) - 7) div 2)"


def _with_hint(rows: DataFrame, words: str | None = None) -> DataFrame:
    """``rows`` marked for broadcast if their number, and the text in the array ``words``, bound their size."""
    held = F.octet_length(F.array_join(words, "")) + F.size(words) * _WORD_BYTES if words else F.lit(0)
    size = rows.agg(F.coalesce(F.sum(held + F.lit(_ROW_BYTES)), F.lit(0))).first()[0]
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    Columns: ``doc_id``, ``item_id``, ``n_equal`` (the most equal words in a window)
    and ``first_word`` (where the item would begin in the document; negative if its
    beginning is cut off). A passage is a window of WINDOW words of the item, or the
    whole of a shorter one, in which at most ``allowed_changes`` words differ from the
    document's at the same places. Words are compared in lower case, without
    punctuation. Items of fewer than MIN_WORDS words, and null texts, match nothing.
    Repeated rows count once.
    """
    items = benchmark.select(F.col("item_id"), F.col("text").alias("_item"))
    item_words = items.select("item_id", "_item", _words("_item").alias("_item_words"))
    seeds = _placed_seeds(items, "item_id", "_item", "_item_at")
    texts = docs.select("doc_id", F.col(text).alias("_text"))
    placed = _placed_seeds(texts, "doc_id", "_text", "_at")
    short = item_words.where(F.size("_item_words").between(MIN_WORDS, SPAN - 1))
    lengths = [row[0] for row in short.select(F.size("_item_words")).distinct().collect()]  # SPAN - MIN_WORDS at most
    if lengths:
        whole = short.select("item_id", F.xxhash64(F.array_join("_item_words", " ")), F.lit(0))
        seeds = seeds.union(whole)
        placed = placed.union(_placed_phrases(texts, "doc_id", "_text", "_at", lengths))
    known = _with_hint(seeds.where("seed IS NOT NULL").distinct())
    hits = (placed.join(known, "seed")
            .select("doc_id", "item_id", (F.col("_at") - F.col("_item_at")).alias("first_word")).distinct().checkpoint())
    words = texts.join(_with_hint(hits.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", _words("_text").alias("_words"))
    equal = F.expr("transform(_item_words, (w, i) -> "
                   "CASE WHEN first_word + i >= 0 AND get(_words, first_word + i) = w THEN 1 ELSE 0 END)")
    best = F.expr(f"""array_max(transform(sequence(0, greatest(0, size(_equal) - {WINDOW})),
        i -> aggregate(slice(_equal, i + 1, {WINDOW}), 0, (a, e) -> a + e)))""")
    needed = F.expr(f"least({WINDOW}, size(_item_words)) - {allowed_changes('size(_item_words)')}")
    return (hits.join(_with_hint(item_words.drop("_item"), "_item_words"), "item_id").join(words, "doc_id")
            .withColumn("_equal", equal).withColumn("n_equal", best)
            .where(F.col("n_equal") >= needed)
            .groupBy("doc_id", "item_id")
            .agg(F.max("n_equal").alias("n_equal"), F.max_by("first_word", "n_equal").alias("first_word")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(_with_hint(found), "doc_id", "left_anti").select(*docs.columns)
