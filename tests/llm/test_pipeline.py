"""The corpus pipeline over the small tables and the table of odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from colscrub.llm.common import materialise, read_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_remove_rows(spark, data_root, tables):
    folder = str(data_root / tables)
    docs = read_table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), name)
        assert docs.columns == columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() and "token_ids" in tokens.columns


def test_stages_keep_columns_with_any_name_and_text_ids(spark, small):
    docs = read_table(spark, small, "documents").limit(40).withColumns(
        {"doc_id": F.concat(F.lit("doc-"), "doc_id"), "score": F.lit(2.5), "lang_pred": F.lit("x"), "places": F.lit("here"), "key": F.lit(7), "node": F.lit("n")}
    )
    columns, rows = docs.columns, {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, small), name)
        assert docs.columns == columns
        left = docs.collect()
        assert left
        for r in left:
            assert [r[c] for c in ("source", "score", "lang_pred", "places", "key", "node")] == [rows[r.doc_id][c] for c in ("source", "score", "lang_pred", "places", "key", "node")]


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some plain text", None), (2, None, None), (3, "12 + 3", None), (4, "другой текст", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, "und"), (4, "und")]
