"""The operators applied to the tables of a folder.

Each function takes a session and a folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``labels.parquet`` and
``benchmark.parquet``, works on the whole table and returns its full result.  Tokenizer files are taken from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm import (
    byte_bpe, embedding_dedup, fingerprints, language_id, language_model, lexical_search, minhash, mixing, token_counts,
    toxicity, vector_search, warc,
)
from starforge.llm.samples import fold
from starforge.session import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy of it that ends like the next document."""
    return fingerprints.compare_edited(_table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, then list the records read back from the archive."""
    pages = _table(spark, folder, "pages")
    archive = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    return warc.read_index(spark, archive).select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE tokens and decode them, with digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    return byte_bpe.encode(_table(spark, folder, "documents"), ranks, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and mark those with more than 4,096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mix of all sources that takes one and a half times as many words as there are."""
    return mixing.plan_mix(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language, learning from three quarters of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    models = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, learning from four fifths of the labelled documents."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of word pairs agree to 80 per cent or more."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), words=2)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under a word model that learns from six sevenths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return language_model.score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group all vectors of equal label whose cosine is 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    return vector_search.largest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
