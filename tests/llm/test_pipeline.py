"""The corpus pipeline from end to end on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf), name)
        assert docs.columns == columns
        now = docs.count()
        assert 0 < now <= left and (name == "secrets") == (now == left), name
        left = now
    name, stage = corpus_pipeline.STAGES[-1]
    mixed = stage(spark, docs, sf)
    assert mixed.columns == [*columns, "size", "taken"]
    assert mixed.where("taken > 3 * size OR taken = 0").count() == 0
    assert mixed.where("size(filter(split(text, '[ \\t\\n]+'), x -> x != '')) != taken").count() == 0


def test_stages_take_odd_documents(spark, sf):
    """Made-up rows with nulls, repeats and columns that carry the stages' own names."""
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(1, text, None, "a", 5), (1, text, None, "a", 5), (None, None, "en", None, None), (2, "", "en", "a", 0), (3, text + " more", "de", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({name: F.lit("own") for name in ("size", "taken", "mix", "component", "host", "chance")})
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.stored(stage(spark, docs, sf), name)
        assert sorted(kept.columns) == sorted(docs.columns), name
        assert stage(spark, docs.limit(0), sf).count() == 0, name
        docs = kept
    assert [r.doc_id for r in docs.collect()] == [1]


def test_run_gives_what_the_stages_give(spark, sf):
    assert 0 < corpus_pipeline.run(spark, sf).count() < spark.read.parquet(f"{sf}/documents.parquet").count()
