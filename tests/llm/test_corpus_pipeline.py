"""The whole pipeline over small invented corpora with known survivors."""

import os

import corpus_pipeline
from made_texts import changed, prose
from pyspark.sql import functions as F

from homematch.llm import byte_bpe
from homematch.llm.queries import RANKS_FILE

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, item_id string, kept string"


def stored(spark, folder, rows, items):
    docs = spark.createDataFrame([(i, t, None, "made-up", None, "x", "y") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_known_documents_survive(spark, scratch_dir):
    first, passage, item = prose(1, 200, 5000), prose(2, 60, 5000), prose(3, 30, 5000)
    rows = [(1, f"{first} {passage}"), (2, changed(f"{first} {passage}", [20])), (3, "too short"), (4, None), (5, ""),
            (6, f"{prose(4, 100, 5000)} {passage} {prose(5, 100, 5000)}"), (7, f"{prose(6, 90, 5000)} {item}"),
            (8, prose(7, 150, 5000)), (9, "again and again " * 40), (10, prose(7, 150, 5000))]
    stored(spark, scratch_dir, rows, [(0, item), (1, None)])
    found = corpus_pipeline.run(spark, scratch_dir)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    texts = {r.doc_id: r.text for r in byte_bpe.decode(found, ranks).select(
        "doc_id", F.col("decoded").cast("string").alias("text")).collect()}
    assert set(texts) == {1, 6, 8}
    assert (texts[1], texts[8]) == (rows[0][1], rows[7][1])
    assert texts[6].split() == f"{prose(4, 100, 5000)} {prose(5, 100, 5000)}".split()
    assert found.where("NOT decodes").count() == 0


def test_empty_tables_and_columns(spark, scratch_dir):
    docs = stored(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns
