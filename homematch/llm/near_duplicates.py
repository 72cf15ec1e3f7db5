"""Near-duplicate documents through an LSH forest over MinHash signatures.

Each document's signature is read in several orders, the trees. Sorting a tree's
labels puts documents with long common prefixes next to each other, so a document's
neighbours in a tree are its candidates: where documents are dense, neighbours
agree to a greater depth than where they are sparse. Candidates whose sketches
agree are confirmed on their full shingle sets.

A document in a crowded place meets only some of the others there. Such documents
are also joined on their rarest shingles, which leaves out no pair that is similar
enough; pairs that are already in one group are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homematch.llm.components import connected_components
from homematch.llm.words import Words, constants, hash_ranges, split_words, text_slices, window_hashes
from homematch.session import shared_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
TREES = 16
DEPTH = 8
NEIGHBOURS = 4
SKETCH_BYTES = 64
# Sketches agree in this share of bytes at least; true links lie more than four deviations above it.
SKETCH_AGREEMENT = 0.65
BROADCAST_IDS = 2_000_000
BLOCK_SHINGLES = 1 << 20
_FACTORS = constants(TREES * DEPTH, seed=3)
_SIGNATURE = "doc_id bigint, n_shingles bigint, set_hash binary, signature binary"


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row in turn, and the start of each row's.

    A row with fewer than SHINGLE_WORDS words has its whole word sequence as its only shingle.
    """
    found, at = window_hashes(words, SHINGLE_WORDS)
    parts, rows = [found], [words.rows[at]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == size)
        sums = np.full(len(short), size, np.uint64)
        for k, factor in enumerate(constants(size, seed=4)):
            sums += words.hashes[words.first[short] + k] * factor
        parts.append(sums)
        rows.append(short)
    hashes, rows = np.concatenate(parts), np.concatenate(rows)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(words.first)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column(1)):
            ids = batch.column(0).slice(row, len(texts))
            hashes, first = shingles(split_words(texts, lower=True))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(texts), TREES * DEPTH), ">u4")
            digest = np.zeros((len(texts), 2), np.uint64)
            if len(full):
                for k, factor in enumerate(_FACTORS):
                    signature[full, k] = np.minimum.reduceat(hashes * factor, first[full]) >> np.uint64(32)
                digest[full, 0] = np.add.reduceat(hashes, first[full])
                digest[full, 1] = np.add.reduceat(hashes * (hashes >> np.uint64(17)), first[full])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array([d.tobytes() for d in digest], pa.binary()),
                 pa.array([s.tobytes() for s in signature], pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"])


def signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: the size of its shingle set, a hash of the set, and TREES * DEPTH MinHash values."""
    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(_signatures, _SIGNATURE)


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _neighbour_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sorted neighbours in one tree that share a prefix and whose sketches agree.

    A document that shares its prefix with one further away is paired with itself.
    """
    width = 1 + 4 * DEPTH
    kept_ids, kept_labels, kept_sketches = np.zeros(0, np.int64), np.zeros((0, width), np.uint8), np.zeros(
        (0, SKETCH_BYTES), np.uint8)
    reach = NEIGHBOURS + 1
    for batch in batches:
        ids = np.concatenate([kept_ids, batch.column(0).to_numpy()])
        labels = np.concatenate([kept_labels, _bytes(batch.column(1), width)])
        sketches = np.concatenate([kept_sketches, _bytes(batch.column(2), SKETCH_BYTES)])
        found = []
        for step in range(1, NEIGHBOURS + 1):
            later = np.arange(max(step, len(kept_ids)), len(ids))
            later = later[(labels[later, :5] == labels[later - step, :5]).all(axis=1)]
            agreement = (sketches[later] == sketches[later - step]).mean(axis=1)
            later, agreement = later[agreement >= SKETCH_AGREEMENT], agreement[agreement >= SKETCH_AGREEMENT]
            found.append((ids[later], ids[later - step], agreement))
        far = np.arange(reach, len(ids))
        far = far[(labels[far, :5] == labels[far - reach, :5]).all(axis=1)]
        crowded = ids[np.union1d(far, far - reach)]
        found.append((crowded, crowded, np.ones(len(crowded))))
        a, b, agreement = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(agreement)], ["a", "b", "agreement"])
        kept_ids, kept_labels, kept_sketches = ids[-reach:], labels[-reach:], sketches[-reach:]


def forest_candidates(signed: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that are near each other in some tree; (a, a) for a crowded document.

    ``signed`` has ``doc_id`` and ``signature``. Every tree is sorted over all
    partitions, so a large group of near copies spreads over as many as it needs,
    and a document meets NEIGHBOURS others on either side however large its group
    is. It is crowded if more than these share its prefix. Two neighbours that a partition edge parts meet in the other trees.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    sketch = F.concat(*(F.substring("signature", 8 * k + 4, 1) for k in range(SKETCH_BYTES)))
    label = F.concat(F.substring(F.to_binary(F.lpad(F.hex("tree"), 2, "0"), F.lit("hex")), 1, 1),
                     F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})"))
    rows = (signed.select("doc_id", "signature", sketch.alias("sketch")).select("*", tree)
            .select("doc_id", label.alias("label"), "sketch"))
    return (rows.repartitionByRange("label", "doc_id").sortWithinPartitions("label", "doc_id")
            .mapInArrow(_neighbour_pairs, "a bigint, b bigint, agreement double")
            .groupBy("a", "b").agg(F.max("agreement").alias("agreement")))


def _shingle_sets(texts: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.list_(pa.int64()))]
    for _, some in text_slices(texts):
        hashes, first = shingles(split_words(some, lower=True))
        parts.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64))))
    return pa.concat_arrays(parts)


_shingle_sets.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def only_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is in ``ids``. Up to BROADCAST_IDS ids go to the rows; beyond, both are shuffled."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def shingle_sets(docs: DataFrame, ids: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents whose ids are in ``ids``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    return only_ids(texts, ids).select("doc_id", F.arrow_udf(_shingle_sets, "array<bigint>")("text").alias("shingles"))


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The pairs (a, b) whose shingle sets share at least ``percent`` of their union. Only their sets are shuffled."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sized = only_ids(sets, ids).select("doc_id", "shingles", F.size("shingles").alias("n"))
    compared = (pairs.select("a", "b")
                .join(sized.toDF("a", "shingles_a", "n_a"), "a")
                .join(sized.toDF("b", "shingles_b", "n_b"), "b")
                .withColumn("shared", F.size(F.array_intersect("shingles_a", "shingles_b"))))
    return compared.where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b")


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are not in one group yet. A document without a group is one of its own."""
    placed = (pairs.join(groups.toDF("a", "component_a"), "a", "left")
              .join(groups.toDF("b", "component_b"), "b", "left"))
    return placed.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b")


def hub_candidates(pairs: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """New pairs for documents whose candidates failed but belong to another group.

    In a dense region, many copies of one text resemble it more than each other, and
    a copy may have met only other copies. It is compared with the hub of their
    group, the document with the most links.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
    hubs = groups.join(degrees, "node").groupBy("component").agg(F.max_by("node", F.struct("n", "node")).alias("hub"))
    both = pairs.select("a", "b").union(pairs.select("b", "a"))
    placed = (both.join(groups.toDF("a", "component_a"), "a", "left")
              .join(groups.toDF("b", "component"), "b")
              .where("component_a IS NULL OR component_a <> component").join(hubs, "component"))
    return (placed.select(F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b"))
            .distinct().join(pairs, ["a", "b"], "left_anti"))


def _common_shingles(rows: pa.Table) -> pa.Table:
    """For one range of hashes: in how many documents each block's shingles occur."""
    hashes = [np.frombuffer(h, np.int64) for h in rows.column("hashes").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.int32) for c in rows.column("counts").to_pylist()])
    known, place = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(place, counts, len(known)).astype(np.int32)[place]
    parts = np.split(total, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"block": rows.column("block"), "part": rows.column("part"),
                     "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def rarest_shingles(sets: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The shingles by which each document of ``sets`` meets every other that is similar enough.

    In one order of all shingles, rarest first, two sets that share ``percent`` of their
    union share one of the first few. The smaller set needs fewer of them, marked
    ``leads``. Columns: ``doc_id``, ``n`` (the set's size), ``shingle`` and ``leads``.
    Shingles of a single document are left out.
    """
    blocks = sets.agg(F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()[0] // BLOCK_SHINGLES + 1
    dealt = sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = rows.column("shingles").combine_chunks()
        return shingles.flatten().to_numpy().view(np.uint64), shingles.value_lengths().to_numpy()

    def send(rows: pa.Table) -> pa.Table:
        hashes, counts = np.unique(flat(rows)[0], return_counts=True)
        edges = hash_ranges(hashes, blocks)
        full = np.flatnonzero(np.diff(edges))
        cut = lambda values: pa.array([values[edges[k]: edges[k + 1]].tobytes() for k in full], pa.binary())
        return pa.table({"block": pa.array(np.full(len(full), rows.column("block")[0].as_py()), pa.int32()),
                         "part": pa.array(full, pa.int32()), "hashes": cut(hashes), "counts": cut(counts.astype(np.int32))})

    def choose(rows: pa.Table, known: pa.Table) -> pa.Table:
        shingles, sizes = flat(rows)
        hashes, place = np.unique(shingles, return_inverse=True)
        edges, counts = hash_ranges(hashes, blocks), np.zeros(len(hashes), np.int32)
        for part, own in zip(known.column("part").to_pylist(), known.column("counts").to_pylist()):
            counts[edges[part]: edges[part + 1]] = np.frombuffer(own, np.int32)
        row, seen = np.repeat(np.arange(len(sizes)), sizes), counts[place]
        order = np.lexsort((shingles, seen, row))
        rank = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        n = sizes[row].astype(np.int64)
        leads = rank <= n + (-2 * percent * n) // (100 + percent)
        kept = (rank <= n + (-percent * n) // 100) & (seen[order] > 1)
        return pa.table({"doc_id": rows.column("doc_id").combine_chunks().take(pa.array(row[kept])), "n": n[kept],
                         "shingle": shingles[order][kept].view(np.int64), "leads": leads[kept]})

    counted = (dealt.groupBy("block").applyInArrow(send, "block int, part int, hashes binary, counts binary")
               .groupBy("part").applyInArrow(_common_shingles, "block int, part int, counts binary"))
    return dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        choose, "doc_id bigint, n bigint, shingle bigint, leads boolean")


def crowded_candidates(sets: DataFrame, groups: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """All pairs of documents in ``sets`` that may be similar enough and are not yet in one group.

    Groups that share a shingle are paired first, so that a large group costs nothing by itself.
    """
    rare = (rarest_shingles(sets, percent).join(groups.toDF("doc_id", "component"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")).checkpoint())
    several = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("shingle")
    rare = rare.join(several, "shingle", "left_semi").checkpoint()
    present = rare.groupBy("shingle", "component").agg(F.max("leads").alias("leads"))
    met = (present.where("leads").select("shingle", "component")
           .join(present.select("shingle", F.col("component").alias("other")), "shingle").where("component <> other"))
    smaller = rare.where("leads").select("shingle", "component", F.col("doc_id").alias("a"), F.col("n").alias("n_a"))
    larger = rare.select("shingle", F.col("component").alias("other"), F.col("doc_id").alias("b"), F.col("n").alias("n_b"))
    return (met.join(smaller, ["shingle", "component"]).join(larger, ["shingle", "other"])
            .where(f"n_a <= n_b AND 100 * n_a >= {percent} * n_b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

    Documents with equal shingle sets form a group first, and its smallest id
    stands for them in the search, so any number of exact copies costs one entry.
    A document without words has no shingles and is linked with nothing. Rows that
    repeat a ``doc_id`` keep their row and share its result.
    """
    shared_root(docs.sparkSession)
    signed = signatures(docs, text).checkpoint()
    same_set = ["set_hash", "n_shingles"]
    full = signed.where("n_shingles > 0").groupBy(*same_set)
    found = full.agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    near = forest_candidates(found.select("first.*")).checkpoint()
    pairs, crowded = near.where("a < b").select("a", "b"), near.where("a = b").select(F.col("a").alias("doc_id"))
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs, ids, text).checkpoint()
    # The likeliest pair of each document ties most groups together. Pairs within a group then need no check.
    likeliest = near.where("a < b").groupBy("b").agg(F.max_by("a", F.struct("agreement", "a")).alias("a"))
    links = confirmed_links(likeliest, sets).checkpoint()
    links = links.union(confirmed_links(between_groups(pairs, connected_components(links)), sets)).checkpoint()
    groups = connected_components(links)
    while True:
        tried = hub_candidates(pairs, links, groups).checkpoint()
        more = confirmed_links(tried, sets).checkpoint()
        if more.isEmpty():
            break
        pairs, links = pairs.union(tried), links.union(more)
        groups = connected_components(links)
    more = confirmed_links(crowded_candidates(only_ids(sets, crowded), groups), sets)
    groups = connected_components(links.union(more)).withColumnRenamed("node", "first_id")
    members = full.agg(F.min("doc_id").alias("first_id")).join(groups, "first_id", "left")
    named = members.select(*same_set, F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", *same_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, the one with the smallest id."""
    removed = near_duplicate_groups(docs, text).where("NOT kept").select("doc_id").distinct().checkpoint()
    known = F.broadcast(removed) if removed.count() <= BROADCAST_IDS else removed
    return docs.join(known, "doc_id", "left_anti").select(*docs.columns)
