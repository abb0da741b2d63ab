"""The stages of the pipeline: what goes, what stays, and which columns. The rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import DOCS, ODD, prose


@pytest.fixture
def tables(spark, scratch):
    item = "what is rare7 stone rare8 bridge rare9 letter rare10 summer. answer rare11 silver."
    rows = [(i, prose(i, 90), "en", "s", 1) for i in range(30)]
    rows += [(40, prose(3, 90), "en", "s", 1), (41, prose(99, 60) + " " + item, "en", "s", 1), (3, prose(3, 90), "en", "s", 1)]
    rows += [(50 + i, t, None, None, None) for i, t in enumerate(ODD)] + [(None, prose(77, 90), None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("Language", F.lit("kept"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_keeps_clean_documents_and_all_columns(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert not {50, 51, 52, 56} & set(left["language"]) and set(range(30)) <= set(left["language"])
    assert set(left["toxicity"]) == set(left["language"])
    assert 40 not in left["near duplicates"] and left["near duplicates"].count(3) == 1 and None in left["near duplicates"]
    assert set(left["near duplicates"]) - set(left["benchmark decontamination"]) == {41}


def test_run_packs_what_is_left(spark, tables):
    assert {0, 3, 29} <= {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
