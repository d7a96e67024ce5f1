"""Fingerprints, archive, tokenisers and mixing against brute force and the tokenisers' own libraries."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import struct
import uuid

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from starforge.llm import byte_bpe, fingerprints, mixing, token_counts, warc

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, size int"
# Texts made up for the test: null, empty, blank, copies, ties, odd characters and a very long one.
TEXTS = [None, "", " ", "one", "one two three four five six", "one two three four five six", "It's  we'll\n 've 'S",
         "a b  c \x00 \x1c", "été 日本語 😀 ½ ²", "▁x  ▁", " lead and trail  ", "<|endoftext|></s><unk>",
         "word " * 30_000, "x" * 20_000, "\n\n\n", "''''s 's''t"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts above with columns whose names the operators also use."""
    return spark.createDataFrame([(i * 3 - 5, t, "en", "ab"[i % 2] if i % 5 else None, "k", 1)
                                  for i, t in enumerate(TEXTS)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_decodes(docs):
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, path, offsets=True)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in byte_bpe.decode(encoded, path, ["doc_id", "ids", "slice_chars", "slice_ids"]).collect():
        ids = list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids))
        own = text[row.doc_id]
        assert ids == library.encode_ordinary(own)
        assert bytes(row.decoded).decode() == own
        for char, first in zip(row.slice_chars[:50], row.slice_ids[:50]):  # any slice can be decoded by itself
            assert library.decode_bytes(ids[first:]).decode() == own[char:]


def test_token_counts_equal_the_library(docs):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    assert len(rows) == len(text)
    for row in rows:
        n = len(library.encode(text[row.doc_id]))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(text[row.doc_id].encode()), n > 100)


def test_edited_copies_follow_the_next_document(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(text, reverse=True)
    assert set(rows) == set(text)
    for doc, after in zip(order, order[1:] + order[:1]):
        own, half = text[doc], len(text[doc]) // 2
        edited = own[:len(own) - half] + text[after][:half]
        row = rows[doc]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if own == text[after]:
            assert row.near_next == 1 and rows[after].fingerprint == row.fingerprint


def test_fingerprints_estimate_likeness_and_containment(spark):
    # Numbered words made up for the test: the second text holds the first third of the first.
    long = " ".join(f"w{i}" for i in range(30_000))
    part = " ".join(f"w{i}" for i in range(10_000))
    df = spark.createDataFrame([(long, part)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    row = df.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("like"),
                    fingerprints.containment(F.col("b"), F.col("a")).alias("within"),
                    (F.size(fingerprints.merged(F.col("a"), F.col("b"))) == F.size("a")).alias("same")).first()
    assert abs(row.like - 1 / 3) < 0.03 and row.within == 1 and row.same


def test_an_only_document_follows_itself_and_no_documents_give_no_rows(docs):
    one = fingerprints.compare_edited(docs.where("doc_id = 7")).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert fingerprints.compare_edited(docs.where("false")).count() == 0


def read_warc(content: bytes) -> dict[str, tuple[dict[str, str], bytes]]:
    """Records of an uncompressed WARC file by their id, found by their stated lengths."""
    records, at = {}, 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:end].decode().split("\r\n")
        assert lines[0] == "WARC/1.1"
        fields = dict(x.split(": ", 1) for x in lines[1:] if x)
        size = int(fields["Content-Length"])
        records[fields["WARC-Record-ID"]] = fields, content[end:end + size]
        assert content[end + size:end + size + 4] == b"\r\n\r\n"
        at = end + size + 4
    return records


def test_archive_restores_every_record(spark, tmp_path):
    # Pages made up for the test, with copies, null and empty payloads and a line end in an address.
    pages = [(1, "http://a/", "<p>é</p>\r\n\r\nWARC/1.1"), (2, None, "<p>é</p>\r\n\r\nWARC/1.1"), (3, "http://b/\r\nX: y", None),
             (4, "http://c/", ""), (5, "http://d/", "x" * 100_000), (6, "http://e/", "<p>é</p>\r\n\r\nWARC/1.1")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("key", F.lit(0))
    folder, target = str(tmp_path / uuid.uuid4().hex), str(tmp_path / "warc")
    warc.write_archive(df, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    index = {int(r.key): r for r in warc.read_index(spark, folder).collect()}
    last = {(html or ""): page for page, _, html in pages}
    for page, _, html in pages:
        payload = (html or "").encode()
        row, first = index[page], last[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if page == first else ("revisit", str(first)))
    warc.export_warc(spark, folder, target)
    content = b"".join(gzip.open(os.path.join(target, f)).read() for f in sorted(os.listdir(target)) if f.endswith(".gz"))
    records = read_warc(content)
    assert len(records) == len(pages)
    assert records["<urn:record:5>"][1].endswith(b"\r\n\r\n" + b"x" * 100_000)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                               "page_id long, url string, html string")
    warc.write_archive(df, str(tmp_path / "a"), least_bytes=3)
    kinds = {int(r.key): r.record_type for r in warc.read_index(spark, str(tmp_path / "a")).collect()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab")], "page_id long, url string, html string")
    warc.write_archive(df, str(tmp_path / "a"))
    # Deliberately corrupted for the test.
    spark.read.parquet(str(tmp_path / "a/payloads")).withColumn("payload", F.lit(b"cd")) \
        .write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(str(tmp_path / "b/headers"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_index(spark, str(tmp_path / "b")).collect()


def targets_by_filling(sizes: dict, share: float) -> dict:
    """Share out by weight again and again, capping sources at twice their size."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped, budget = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        left = budget - sum(capped.values())
        out = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if out[s] > 2 * sizes[s]]
        if not over:
            return capped | out
        capped |= {s: 2 * sizes[s] for s in over}


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), None if i % 7 == 0 else ("big" if i % 3 else f"s{i % 11}"))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("key", F.lit(1))
    plan = mixing.plan_mix(df).collect()
    assert sorted(r.doc_id for r in plan) == list(range(4000))
    source, sizes, taken, target = {r[0]: r[2] for r in rows}, {}, {}, {}
    for r in plan:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        assert r.size == len(re.findall("w", rows[r.doc_id][1])) and r.taken in (0, r.size, 2 * r.size)
    expected = targets_by_filling(sizes, 1.5)
    for s in sizes:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 20
    assert sorted(map(tuple, plan)) == sorted(map(tuple, mixing.plan_mix(df.repartition(3)).collect()))
    assert mixing.mix(df).count() == sum(r.taken // r.size for r in plan if r.size)
    assert mixing.mix(df).columns == df.columns


def test_mix_of_empty_and_wordless_documents(spark, docs):
    assert mixing.plan_mix(docs.where("false")).count() == 0
    assert {r.taken for r in mixing.plan_mix(docs.where("text is null or trim(text) = ''")).collect()} == {0}
    assert mixing.plan_mix(docs).count() == len(TEXTS)
