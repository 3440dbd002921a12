"""The corpus pipeline from raw documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_take_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).collect() == []


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Made-up texts; ids are missing or repeated."""
    texts = {name: " ".join(f"{name}{n}" for n in range(60)) for name in "abcdef"}
    rows = [(None, "a"), (None, "b"), (None, "b"), (None, "c"), (7, "c"), (5, "c"), (3, "d"), (3, "d"), (3, "e"), (9, "f")]
    docs = spark.createDataFrame([(n, texts[name], name) for n, name in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [("a", None), ("b", None), ("c", 5), ("d", 3), ("e", 3), ("f", 9)]
    assert sorted((r["key"], r["doc_id"]) for r in kept.collect()) == expected


def test_stages_leave_other_columns_alone(spark, sf0001):
    """Columns of the names that operators add, and one with a dot."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    own = ["quality", "secrets", "dropped_lines", "document", "key", "a.b"]
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in own))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns[-len(own):] == own
        assert all(docs.where(F.col(f"`{name}`") != F.concat(F.lit(f"{name} "), "doc_id")).isEmpty() for name in own)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() > 0
