"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

A signature needs two permutations only.  The first scatters the shingles, and
the second gives every coordinate its minimum after a further circular shift of
the scattered values.  Signatures are cut into bands, and documents that agree in
a band are candidates.

Candidates are not paired with each other.  Every document is first compared
with the smallest one of each of its bands.  These comparisons connect most
groups of copies at once.  The Jaccard distance obeys the triangle inequality,
so the distances to that document also rule out most of the remaining pairs;
what is left is compared in blocks of bounded size, and only between documents
that are not connected yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.arrow_text import BASE, hash_words, mix64, row_slices, shingle_hashes
from starforge.llm.components import connected_components

# A pair at a similarity of 0.8 shares no band with a probability of 3 in a million.
BANDS, BAND_ROWS = 32, 5
BLOCK = 200             # documents of a block on average ...
BLOCK_BYTES = 4 << 20  # ... or fewer if their shingle sets are larger than this


def permute32(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 32-bit values, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest second permutation of the scattered shingles, for every circular shift."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    out = np.full(BANDS * BAND_ROWS, 2**32 - 1, np.uint32)
    for a in range(0, len(scattered), 1024):
        np.minimum(out, permute32(scattered[None, a:a + 1024] + shifts).min(axis=1), out=out)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    out = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_ROWS).T:
        out = mix64(out * BASE + column)
    return out.view(np.int64)


def shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Keys and distinct shingle hashes of the texts in ``batches``."""
    for batch in batches:
        for rows in row_slices(batch, "text"):
            words, bounds, _ = hash_words(rows.column("text"))
            hashes, row = shingle_hashes(words, bounds, size)
            cuts = np.searchsorted(row, np.arange(1, rows.num_rows))
            yield rows.column("key"), [np.unique(part) for part in np.split(hashes, cuts)]


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _compare_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Links between documents of different components within each pair of blocks."""
    found: list[tuple[int, int]] = []
    columns = {c: group.column(c).to_numpy() for c in ("leader", "left", "right", "block", "id", "component", "near")}
    sets = group.column("shingles").to_pylist()
    order = np.lexsort([columns[c] for c in ("id", "right", "left", "leader")])
    group_key = np.stack([columns[c][order] for c in ("leader", "left", "right")])
    starts = np.flatnonzero(np.any(np.diff(group_key, axis=1, prepend=group_key[:, :1] - 1) != 0, axis=0))
    slack = 1 - percent / 100 + 1e-9
    for rows in np.split(order, starts[1:]):
        own = [np.frombuffer(sets[i], np.uint64) for i in rows]
        sizes = np.array([len(s) for s in own])
        kinds, places = np.unique(np.concatenate(own), return_inverse=True)
        begins = np.cumsum(sizes) - sizes
        block, near, label = (columns[c][rows] for c in ("block", "near", "component"))
        label = label.copy()
        apart = columns["left"][rows[0]] != columns["right"][rows[0]]
        for i in range(len(rows) - 1):
            open_ = (label != label[i]) & (np.abs(near - near[i]) <= slack)
            open_ &= (block != block[i]) if apart else True
            open_[:i + 1] = False
            if open_.any():
                mark = np.zeros(len(kinds), np.int64)
                mark[places[begins[i]:begins[i] + sizes[i]]] = 1
                common = np.add.reduceat(mark[places], begins)
                for j in np.flatnonzero(open_ & similar(common, sizes[i], sizes, percent)):
                    if label[j] != label[i]:
                        found.append((columns["id"][rows[i]], columns["id"][rows[j]]))
                        label[label == label[j]] = label[i]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents that links of near-equal shingle sets connect.

    A document's set holds its distinct runs of ``words`` words, with A-Z
    lower-cased; with fewer words the whole sequence is its only member.  Two
    documents are linked if they share at least ``percent`` per cent of the
    members of both sets together.  Returns ``key``, ``n_shingles``,
    ``component_id`` (the smallest key that links reach, its own included) and
    ``kept`` (whether that is its own).  Null and blank texts have an empty set
    and are linked with nothing.  ``key`` must be a unique integer; rows without
    one are kept unless they repeat a row that has one.  Other columns are ignored.
    """
    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in shingle_sets(batches, words):
            yield pa.RecordBatch.from_arrays([
                keys, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([band_keys(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["key", "n_shingles", "digest", "bands"])

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in shingle_sets(batches, words):
            yield pa.RecordBatch.from_arrays([keys, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, sizes = [], []
            for a, b in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common.append(int((both[1:] == both[:-1]).sum()))
                sizes.append((len(a), len(b)))
            n = np.array(sizes, np.int64).reshape(-1, 2)
            common = np.array(common, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("leader"), batch.column("id"), pa.array(common / (n.sum(axis=1) - common)),
                 pa.array(similar(common, n[:, 0], n[:, 1], percent)), pa.array(8 * n[:, 1])], ["leader", "id", "near", "linked", "bytes"])

    signed = rows.mapInArrow(sign, "key long, n_shingles long, digest binary, bands array<long>").checkpoint()
    # Documents with equal sets are one from here on.
    distinct = signed.where("digest is not null").groupBy("digest").agg(F.min("key").alias("id"), F.first("bands").alias("bands"))
    members = distinct.select("id", F.explode("bands").alias("band")).checkpoint()
    leaders = members.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = members.join(leaders, "band").where("id <> leader").select("leader", "id").distinct().checkpoint()
    wanted = pairs.select("id").union(pairs.select("leader")).distinct()
    sets = rows.join(wanted, rows["key"] == wanted["id"], "left_semi").mapInArrow(hold, "id long, shingles binary").checkpoint()
    near = (pairs.join(sets.withColumnRenamed("shingles", "other"), "id")
            .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("one")), "leader")
            .mapInArrow(compare, "leader long, id long, near double, linked boolean, bytes long").checkpoint())
    found = connected_components(near.where("linked").select(F.col("leader").alias("a"), F.col("id").alias("b")))
    more = _remaining_links(near, found, sets, percent).checkpoint()
    if not more.isEmpty():
        found = connected_components(found.toDF("a", "b").union(more))
    same = signed.groupBy("digest").agg(F.min("key").alias("id")).where("digest is not null")
    component = same.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (signed.join(component, "digest", "left")
            .select(F.col("key").cast(docs.schema[key].dataType).alias(key), "n_shingles",
                    F.coalesce("component", "key").cast(docs.schema[key].dataType).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull())))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """The documents of ``docs`` without near duplicates, with all their columns.

    Of each group that :func:`near_duplicates` finds, the document with the
    smallest ``key`` stays.  Of rows that repeat both key and text one stays.
    Documents without a key and blank documents all stay.
    """
    ids = (near_duplicates(docs, key, text, words, percent).where("n_shingles > 0")
           .groupBy(key).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
           .where(F.col(key).isNotNull() & (~F.col("kept") | (F.col("n") > 1))).checkpoint())
    kept = docs.join(ids.where(~F.col("kept")).select(key), key, "left_anti").select(*docs.columns)
    repeated = ids.where("kept").select(key)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key, text]).select(*docs.columns)
    return kept.join(repeated, key, "left_anti").select(*docs.columns).unionByName(once)


def _remaining_links(near: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that were compared with the same leader but are not connected yet.

    The documents of a leader are dealt into blocks, and every pair of blocks is one unit of work.
    """
    known = near.join(found, "id", "left").select("leader", "id", "near", "bytes", F.coalesce("component", "id").alias("component"))
    load = F.greatest(F.lit(1 / BLOCK), F.col("bytes") / BLOCK_BYTES)  # a document's share of a block
    groups = (known.groupBy("leader").agg(F.sum(load).alias("load"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low <> high").select("leader", F.ceil("load").cast("int").alias("blocks")))
    rows = known.join(groups, "leader").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).checkpoint()
    cells = int(rows.agg(F.sum(F.col("blocks") * load)).first()[0] or 0) // 2 + 1
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (rows.withColumn("other", other).withColumn("left", F.least("block", "other"))
              .withColumn("right", F.greatest("block", "other")).drop("other", "blocks", "bytes")
              .withColumn("cell", F.pmod(F.xxhash64("leader", "left", "right"), F.lit(cells))))
    return spread.join(sets, "id").groupBy("cell").applyInArrow(lambda group: _compare_blocks(group, percent), "a long, b long")
