"""Ranked search for documents by the words that they share with a text.

Documents are dealt into shards, and each shard lists, for every search term,
its documents by falling impact.  All lists of a search are read from the top in
steps, without looking up any document elsewhere.  What has been read of a
document is a lower bound of its score; the next unread impact of every list in
which it has not been met yet completes the upper bound.  Reading goes on until
no document that may belong to the best has an open score, which settles
membership, ties and final scores.  The shards' lists are merged as a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.arrow_text import hash_words, row_slices
from starforge.llm.top_lists import merge_lists

# Terms are runs of digits, the letters A to Z and all characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

ITEM_BYTES = 4 << 20        # text of the searches that are made in one pass over the documents
SHARD_ENTRIES = 2_000_000   # list entries of a shard
FIRST_READ, MORE = 256, 4   # entries read of every list at first, and how much further each step goes
FOUND = "key long, terms long, places binary, times binary"
ENTRY = pa.struct([("below", pa.int64()), ("id", pa.int64())])


def count_terms(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and which of the sorted ``wanted`` terms it has how many times."""
    for batch in batches:
        for rows in row_slices(batch, "text"):
            words, bounds, _ = hash_words(rows.column("text"), BETWEEN_TERMS)
            at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
            hit = np.flatnonzero(wanted[at] == words)
            row = np.searchsorted(bounds, hit, "right") - 1
            codes, times = np.unique(row * len(wanted) + at[hit], return_counts=True)
            cuts = np.searchsorted(codes, np.arange(1, rows.num_rows) * len(wanted))
            places = np.split((codes % len(wanted)).astype("<i4"), cuts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(np.diff(bounds), pa.int64()), pa.array([p.tobytes() for p in places], pa.binary()),
                 pa.array([t.tobytes() for t in np.split(times.astype("<i4"), cuts)], pa.binary())],
                ["key", "terms", "places", "times"])


def count_documents(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """How many documents have each wanted term; then, as terms -1 and -2, all documents with terms and their terms."""
    having, documents, length = np.zeros(terms, np.int64), 0, 0
    for batch in batches:
        places = np.frombuffer(b"".join(batch.column("places").to_pylist()), "<i4")
        having += np.bincount(places, minlength=terms)
        own = batch.column("terms").to_numpy()
        documents, length = documents + int((own > 0).sum()), length + int(own.sum())
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *range(terms)], pa.int64()),
                                      pa.array([documents, length, *having], pa.int64())], ["term", "n"])


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> np.ndarray:
    """Exact scores of all documents that may be among the ``k`` best, and lower bounds of the others.

    Each list holds distinct documents and their impacts, the largest first.
    """
    depth = FIRST_READ
    while True:
        lower, met, ahead = np.zeros(documents, np.int64), np.zeros(documents, np.int64), 0
        for document, impact in lists:
            lower[document[:depth]] += impact[:depth]
            following = int(impact[depth]) if depth < len(impact) else 0
            met[document[:depth]] += following
            ahead += following
        upper = lower + (ahead - met)
        least = max(1, int(np.partition(lower, documents - k)[documents - k]) if documents > k else 1)
        if not np.any((upper > lower) & (upper >= least)):
            return lower
        depth *= MORE


def search_shard(keys: np.ndarray, terms: np.ndarray, document: np.ndarray, place: np.ndarray, times: np.ndarray,
                 searches: list[tuple[np.ndarray, np.ndarray]], mean: tuple[int, int], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scores and keys of each search's ``k`` best documents of a shard, best first.

    A search has the places of its terms and their weights; ``mean`` holds the
    numbers of documents and of terms in all documents.
    """
    norm = 75 + 25 * terms * mean[0] // mean[1]
    impact = 1_000_000_000 * times // (1000 * times + 12 * norm[document])
    order = np.lexsort([-impact, place])
    document, place, impact = document[order], place[order], impact[order]
    out = []
    for own, weights in searches:
        a, b = np.searchsorted(place, own), np.searchsorted(place, own, "right")
        lists = [(document[i:j], w * impact[i:j]) for i, j, w in zip(a, b, weights) if w and j > i]
        score = read_lists(lists, len(keys), k) if lists else np.zeros(len(keys), np.int64)
        some = np.flatnonzero(score > 0)
        if len(some) > k:
            some = some[score[some] >= np.partition(score[some], len(some) - k)[len(some) - k]]
        some = some[np.lexsort([keys[some], -score[some]])][:k]
        out.append((score[some], keys[some]))
    return out


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each text of ``items``, the ``k`` documents that match its terms best.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased.  A term weighs more the fewer documents have it, and counts as
    often as the item repeats it; a document's score rises with its own
    repetitions, ever less, and falls with its length.  Returns the item's key,
    ``rank`` from 1, the document's key and ``score``; equal scores go to the
    smaller key, and only scores above 0 are listed.  Null texts have no terms.
    Of rows that repeat an item's key the one with the smallest text counts.
    Documents without a key count in the weights but are not listed; repeated
    ones are listed each.  ``key`` is an integer.  Other columns are ignored.
    """
    asked = items.groupBy(items[item].alias("item")).agg(F.min(items[item_text].cast("string")).alias("text"))
    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [_search(rows, asked.where(block == i).toArrow(), k, items.schema[item].dataType.simpleString()) for i in range(blocks)]
    lists = found[0]
    for more in found[1:]:
        lists = lists.unionByName(more)
    return (merge_lists(lists, "item", k).select("item", F.posexplode("best").alias("place", "entry"))
            .select(F.col("item").alias(item), (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("entry.id").cast(docs.schema[key].dataType).alias(key), (-F.col("entry.below")).alias("score")))


def _search(rows: DataFrame, asked: pa.Table, k: int, kind: str) -> DataFrame:
    """Best lists of all shards for a bounded number of searches."""
    words, bounds, _ = hash_words(asked.column("text").combine_chunks(), BETWEEN_TERMS)
    wanted = np.unique(words)
    if not len(wanted):
        return rows.sparkSession.createDataFrame([], f"item {kind}, part long, best array<struct<below: long, id: long>>")
    found = rows.mapInArrow(lambda b: count_terms(b, wanted), FOUND).checkpoint()
    counts = {r["term"]: r["n"] for r in found.mapInArrow(lambda b: count_documents(b, len(wanted)), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row for each wanted term
    documents, length = counts.get(-1, 0), counts.get(-2, 0)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(wanted))])
    searches = []
    for a, b in zip(bounds, bounds[1:]):
        own, repeats = np.unique(np.searchsorted(wanted, words[a:b]), return_counts=True)
        searches.append((own, weight[own] * repeats))
    names = asked.column("item").combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        entries = 0
        for batch in batches:
            held.append(batch)
            entries += sum(map(len, batch.column("places").to_pylist())) // 4
            if entries >= SHARD_ENTRIES:
                yield shard(held)
                held, entries = [], 0
        if held:
            yield shard(held)

    def shard(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        places, times = (table.column(c).to_pylist() for c in ("places", "times"))
        document = np.repeat(np.arange(table.num_rows), [len(p) // 4 for p in places])
        best = search_shard(table.column("key").to_numpy(), table.column("terms").to_numpy(), document,
                            np.frombuffer(b"".join(places), "<i4"), np.frombuffer(b"".join(times), "<i4").astype(np.int64),
                            searches, (documents, max(length, 1)), k)
        score, ids = (np.concatenate([b[i] for b in best]) for i in range(2))
        cuts = np.cumsum([0, *[len(b[0]) for b in best]])
        entries = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids)], fields=list(ENTRY))
        return pa.RecordBatch.from_arrays([names, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), entries)], ["item", "best"])

    return (found.where("key is not null").mapInArrow(run, f"item {kind}, best array<struct<below: long, id: long>>")
            .select("item", F.spark_partition_id().cast("long").alias("part"), "best"))
