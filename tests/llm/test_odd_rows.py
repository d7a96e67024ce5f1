"""Operators and stages on rows without ids, repeated rows, repeated ids and clashing column names.

All texts, pages and vectors here are made up for these tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import embedding_dedup, minhash, mixing, toxicity, warc

SHIP = "the old ship sailed over the grey sea and came home late in the evening with fish"
LOST = "a wholly different text without any number of its own to tell it by"
WOOD = "der alte Mann ging durch den Wald und suchte seinen Hund bis in die Nacht hinein"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, SHIP, "en", "a"), (1, SHIP, "en", "a"), (2, WOOD, "de", None), (None, LOST, "en", "a"),
            (None, None, None, None), (3, "", None, "blank"), (4, None, "en", "blank"), (5, SHIP, "en", "b"),
            (6, WOOD + " x", None, "b"), (7, "another text entirely this time round", "en", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("key", "id", "size", "band", "component", "kept", "n", "of", "target"):
        table = table.withColumn(name, F.lit("clash"))
    return table


def test_archive_of_repeated_and_missing_keys(spark, tmp_path):
    pages = [(1, "u", "<a>"), (1, "u", "<a>"), (2, None, "<a>"), (3, "v", None), (3, "z", "<b>"), (None, "w", "only")]
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    index = warc.read_index(spark, folder).select("key", "url", "record_type", "refers_to", "payload_bytes").collect()
    assert Counter(map(tuple, index)) == Counter([
        ("1", "u", "revisit", "2", 3), ("1", "u", "revisit", "2", 3), ("2", None, "response", None, 3),
        ("3", "v", "response", None, 0), ("3", "z", "response", None, 3), (None, "w", "response", None, 4)])
    restored = warc.restore_records(spark, folder).select("payload").collect()
    assert sorted(bytes(r[0]) for r in restored) == sorted((p[2] or "").encode() for p in pages)


def test_archive_of_a_repeated_original(spark, tmp_path):
    folder = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([(1, "u", "<a>")] * 3, "page_id long, url string, html string"), folder)
    assert warc.read_index(spark, folder).count() == warc.restore_records(spark, folder).count() == 3


def test_mix_lists_every_row_once(spark, docs):
    plan = mixing.plan_mix(docs).collect()
    assert Counter(r["doc_id"] for r in plan) == Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    assert all(r["taken"] <= 2 * r["size"] for r in plan)
    again = spark.createDataFrame([(i % 5, "one two three", "a") for i in range(40)], "doc_id long, text string, source string")
    taken = mixing.plan_mix(again)
    assert taken.count() == 40
    assert abs(taken.agg(F.sum("taken")).first()[0] - 180) <= 24  # one id holds 24 words


def test_one_of_each_group_stays(docs):
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r[0] for r in kept.select("doc_id").collect())
    assert ids == Counter([1, 2, 3, 4, 7, None, None])
    groups = {(r["doc_id"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs).collect()}
    assert {(5, 1, False), (6, 2, False), (None, None, True)} <= groups


def test_vectors_without_ids(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (None, [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert Counter((r["vec_id"], r["component_id"], r["kept"]) for r in found.collect()) == Counter(
        [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True), (None, 1, False)])


def test_few_labels_reject_no_clean_text(spark, docs):
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    kept = toxicity.keep_clean(docs, toxicity.train(docs, labels))
    assert kept.count() == docs.count()


def test_stages_keep_columns_and_take_no_rows(spark, docs, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for rows in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, rows, str(tmp_path))
            assert found.columns == docs.columns, name
            assert rows is docs or found.isEmpty()
