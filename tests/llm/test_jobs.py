"""The jobs over small tables, with rows that are easy to trip over."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import jobs
from tillroll.llm.quality import good_documents, quality_scores

JOBS = [
    jobs.embedding_neighbours, jobs.packed_sequences, jobs.document_quality, jobs.source_mix, jobs.embedding_products,
    jobs.near_copies, jobs.document_licences, jobs.document_tokens, jobs.training_chats, jobs.document_credentials,
    jobs.benchmark_matches, jobs.near_duplicate_groups, jobs.whitened_embeddings,
]
PER_DOCUMENT = {
    jobs.document_quality, jobs.source_mix, jobs.near_copies, jobs.document_tokens, jobs.document_credentials, jobs.near_duplicate_groups,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_on_odd_tables(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    rows = job(spark, folder).count()
    assert rows > 0
    if job in PER_DOCUMENT:
        assert rows == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_quality_on_documents_held_out(spark, sf01):
    documents, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_scores(documents, labels).join(labels, "doc_id").where("held_out")
    right, rows = scored.selectExpr("count_if(predicted = quality)", "count(*)").first()
    assert rows > 30 and right / rows > 0.95
    assert good_documents(documents, labels).columns == documents.columns


def test_quality_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "a", 2), (None, None, 3), (1, "a", 2)], "doc_id long, text string, id int")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in quality_scores(documents, labels).collect()] == [0.5] * 3
    assert quality_scores(documents.limit(0), labels).count() == 0


def test_pipeline_runs_its_stages_in_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and {r.doc_id for r in docs.select("doc_id").collect()} <= ids
    assert corpus_pipeline.run(spark, folder).agg({"length": "max"}).first()[0] <= 4096


def test_pipeline_keeps_one_of_texts_with_a_few_changed_words(spark, data_root):
    words = [f"w{i}" for i in range(100)]
    changed = [f"new{i}" if i in (30, 70) else w for i, w in enumerate(words)]  # 88% of three-word shingles are equal, 81% of five-word ones
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string").withColumn("source", F.lit("web"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, data_root).collect()) == [1, 3]


def test_pipeline_tells_documents_with_missing_or_shared_ids_apart(spark, data_root):
    texts = ["one text of its own", "quite another text here", "a third text with words", "a third text with words"]
    docs = spark.createDataFrame([(i, t, "web") for i in (None, 5) for t in texts[1:]] + [(5, texts[0], "web")], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, data_root)
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(texts[:3])
    many = spark.createDataFrame([(None, "four words in it", s, i) for s in "ab" for i in range(100)], "doc_id long, text string, source string, copies int")
    mixed = corpus_pipeline.mix(spark, many, data_root)
    assert mixed.columns == many.columns
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 200, "b": 100}


def test_pipeline_on_odd_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
