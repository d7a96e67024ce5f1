"""All stages from raw documents to token ids."""

from __future__ import annotations

from conftest import data_dir

import corpus_pipeline


def test_every_stage_runs_in_turn(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    kept = {r[0] for r in tokens.select("doc_id").collect()}
    assert docs.count() / 2 < len(kept) < docs.count() and kept < {r[0] for r in docs.select("doc_id").collect()}
    texts = docs.selectExpr("doc_id", "sha2(text, 256) as decoded_sha256")
    assert tokens.join(texts, ["doc_id", "decoded_sha256"], "left_anti").isEmpty()
