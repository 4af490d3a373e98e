"""The corpus pipeline's stages on the stored tables."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_the_documents_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == corpus_pipeline.COLUMNS
        assert 0 < docs.count() <= left
    assert corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count() <= left


def made_up(spark, rows):
    return spark.createDataFrame([(i, text, "en", "host", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_one_row_of_each_group_stays_whatever_its_id(spark, small_dir):
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (5, text("c")), (5, text("d")), (None, text("d")), (7, text("e")), (6, text("e"))]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, made_up(spark, rows), small_dir).collect()
    expected = [(None, text("a")), (None, text("b")), (5, text("c")), (5, text("d")), (6, text("e"))]
    assert sorted((x.text, x.doc_id) for x in left) == [(text, i) for i, text in expected]


def test_leaks_go_by_row_whatever_their_id(spark, small_dir):
    leak = max((x.text or "" for x in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()), key=len)
    rows = [(None, leak), (3, leak), (3, "fine"), (None, "fine too")]
    left = corpus_pipeline.drop_benchmark_leaks(spark, made_up(spark, rows), small_dir).collect()
    assert sorted(x.text for x in left) == ["fine", "fine too"]
