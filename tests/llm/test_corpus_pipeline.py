"""The corpus pipeline and its stages on small tables, made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

PROSE = " ".join(f"word{i}" for i in range(80))
#: Copies, near copies, nulls, empty and repeated rows, and a long text.
DOCS = [
    (1, PROSE, "en", "a", 1),
    (2, PROSE, "en", "a", 1),
    (3, PROSE + " more", "en", "b", 1),
    (4, None, None, None, None),
    (5, "", "en", "a", 0),
    (6, "quite another text", "en", "b", 1),
    (7, "x y " * 50_000, "en", "b", 1),
    (7, "x y " * 50_000, "en", "b", 1),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_drop_copies(spark, scratch):
    folder = tables(spark, scratch, DOCS, [(1, 1, 0), (6, 1, 0)])
    docs = spark.createDataFrame(DOCS, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    assert stages["toxicity"](spark, docs, folder).count() == len(DOCS)
    unique = stages["exact_dedup"](spark, docs, folder)
    # The largest id of equal texts stays; rows that share an id share its fate.
    assert sorted(r.doc_id for r in unique.collect()) == [2, 3, 5, 6, 7, 7] and unique.columns == docs.columns
    near = {r.doc_id for r in stages["near_dedup"](spark, docs, folder).collect()}
    assert near == {1, 4, 5, 6, 7}
    assert stages["mixing"](spark, docs, folder).columns == docs.columns


def test_pipeline_returns_what_the_tokens_spell(spark, scratch):
    folder = tables(spark, scratch, DOCS, [(1, 1, 0), (6, 1, 0)])
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= {2, 3, 4, 5, 6, 7}
    assert all((r.decoded_text == "") == (not r.token_ids) for r in rows)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_an_empty_table(spark, tmp_path, name):
    folder = tables(spark, str(tmp_path), [], [])
    assert dict(corpus_pipeline.STAGES)[name](spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
