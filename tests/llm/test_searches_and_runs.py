"""Searches and periodic runs compared with brute force on rows made up for these tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starforge.llm import lexical_search, periodic_runs, queries, vector_search


def slow_runs(w: list[str], times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(w) // times + 1):
        same = [a == b for a, b in zip(w, w[p:])] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                part = w[start:i + p]
                smaller = any(part[q:] == part[:-q] for q in range(1, p))
                if len(part) >= max(least, times * p) and not smaller:
                    found.append((start, len(part), p))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def slow_collapse(w: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(x for i, x in enumerate(w) if not any(s + p <= i < s + n for s, n, p in runs))


def repeating_texts(n: int) -> list[str]:
    rng, texts = np.random.default_rng(5), []
    for _ in range(n):
        w = rng.choice(["a", "b", "A", "ü"], rng.integers(0, 80)).tolist()
        for _ in range(2):
            if len(w) > 8:
                a, p = int(rng.integers(0, len(w))), int(rng.integers(1, 12))
                for i in range(a + p, int(rng.integers(a, len(w) + 1))):
                    w[i] = w[i - p]
        texts.append("".join(x + str(rng.choice([" ", "\n", " \t"])) for x in w))
    return texts


def test_runs_of_odd_and_repeating_texts(spark):
    texts = [*repeating_texts(300), None, "", " \n", "x " * 5000, "one two " * 3, "one two " * 4, "one two " * 4]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [(0, 5000, 1)] if len(w) == 5000 else slow_runs(w)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == ("x" if len(w) == 5000 else slow_collapse(w, runs))
    assert periodic_runs.periodic_runs(docs.where("false")).isEmpty()


def test_runs_do_not_depend_on_the_pieces_read():
    rng = np.random.default_rng(1)
    for _ in range(100):
        w = np.tile(rng.integers(0, 3, rng.integers(1, 20)), 6).astype(np.uint64) + np.uint64(9)
        w[rng.integers(0, len(w))] = 1
        whole, split = periodic_runs.RunFinder(len(w) // 4), periodic_runs.RunFinder(len(w) // 4)
        whole.append(w)
        for part in np.split(w, np.sort(rng.integers(0, len(w), 7))):
            split.append(part)
        for a, b in zip(whole.runs(4, 6), split.runs(4, 6)):
            assert a.tolist() == b.tolist()


def slow_products(rows: list[tuple], k: int, asks) -> set[tuple]:
    usable = {r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in usable]
    out = set()
    for i, v in whole:
        if asks(i):
            best = sorted((-sum(a * b for a, b in zip(v, u)), j) for j, u in whole if j != i and len(u) == len(v))[:k]
            out |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block_bytes, tile", [(32 << 20, (256, 8192)), (8 * 4 * 20, (3, 7))])
def test_largest_products(spark, monkeypatch, block_bytes, tile):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(vector_search, "TILE", tile)
    rng = np.random.default_rng(2)
    rows = [(i, tuple(np.round(rng.normal(size=4), 1).tolist())) for i in range(150)]
    rows += [(i, rows[3][1]) for i in range(150, 190)] + [(7, rows[7][1]), (200, None), (None, rows[1][1])]
    rows += [(201, (0.1, None, 1.0, 1.0)), (210, (math.nan, 0.0, 0.0, 0.0)), (220, (math.inf, 0.0, 0.0, 0.0)),
             (230, (1.0, 2.0)), (240, (0.5, 2.0)), (250, (0.0, 0.0, 0.0, 0.0))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    got = vector_search.largest_products(table, F.col("vec_id") % 10 == 0, k=6)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(slow_products(rows, 6, lambda i: i % 10 == 0))
    assert vector_search.largest_products(table.where("false"), F.col("vec_id") % 10 == 0).isEmpty()


def test_products_beyond_exact_floats(spark):
    rows = [(0, [2e6, 1.0]), (1, [2e6, 1.0]), (2, [2e6, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.largest_products(table, F.col("vec_id") == 0).select("vec_id", "score").collect()
    square = (2_000_000 * 1024) ** 2
    assert [tuple(r) for r in got] == [(2, square + 2 * 1024 ** 2), (1, square + 1024 ** 2)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def slow_ranking(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    def terms(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    documents, length = len(counted), sum(n for _, _, n in counted)
    having = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 75 + 25 * n * documents // length
            s = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                    for t in terms(text))
            if s > 0 and i is not None:
                scores.append((-s, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("shard, first, item_bytes", [(2_000_000, 256, 4 << 20), (300, 2, 40)])
def test_best_documents(spark, monkeypatch, shard, first, item_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_ENTRIES", shard)
    monkeypatch.setattr(lexical_search, "FIRST_READ", first)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    rng = np.random.default_rng(4)
    words = ["the", "The", "sea", "fish", "grün", "x1", "old", "ship", "42", "of", "net", "salt"]
    chance = np.array([30, 8, 4, 4, 2, 1, 1, 2, 1, 20, 1, 1]) / 75
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 30), p=chance))) for i in range(400)]
    docs += [(i, docs[5][1]) for i in range(400, 440)] + [(500, None), (501, ""), (502, "?!"), (None, "salt net"), (503, "sea-fish;net")]
    items = [(1, "old ship, old sea"), (2, "the of"), (3, None), (4, "unheard word"), (5, "Fish 42 x1 grün salt net the"), (None, "salt"), (6, docs[5][1])]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = lexical_search.best_documents(table, asked, k=8)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(slow_ranking(docs, items, 8))
    assert lexical_search.best_documents(table.where("false"), asked).isEmpty()
    assert lexical_search.best_documents(table, asked.where("false")).isEmpty()


def test_searches_over_the_sample_tables(spark):
    folder = data_dir("sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert set(map(tuple, queries.benchmark_documents(spark, folder).collect())) == slow_ranking(docs, items, 20)
    rows = [(r[0], r[1] and tuple(r[1])) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert set(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == slow_products(rows, 10, lambda i: i % 100 == 0)
