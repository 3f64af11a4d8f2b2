"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stages(spark, which, request, tmp_path):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    left = [docs.count()]
    for n, (_, stage) in enumerate(pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.columns == columns
        assert docs.where("n_chars <> length(text)").count() == 0 or n == 0
        left.append(docs.count())
        if n == 0:
            assert left[1] >= 0.97 * left[0]
        if n == 2:
            assert docs.select("doc_id").distinct().count() == left[3] < left[2]
    assert {r[0] for r in docs.select("doc_id").collect()} <= ids
    pieces = pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows(spark):
    # Made-up rows: nulls everywhere, blank texts, a repeated row, and a column named like a result.
    rows = [(1, "plain words in one language", "en", "a", 27, "x"), (1, "plain words in one language", "en", "a", 27, "x"),
            (2, None, None, None, None, None), (None, "d'autres mots encore", "fr", None, 20, None), (3, " ", "en", "a", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size string")
    for some in (docs, docs.limit(0)):
        for _, stage in pipeline.STAGES:
            stage(spark, some, "").collect()
    once = pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0) for r in once) == [0, 1, 2]
