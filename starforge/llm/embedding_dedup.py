"""Near-duplicate vectors by randomly rotated binary codes.

A random rotation spreads every vector evenly over its coordinates, so their
signs form a code from which inner products can be estimated without bias once
a correction factor, stored with the code, is applied.  An estimate comes with
a confidence bound; only pairs whose bound reaches the threshold are computed
exactly, in double precision.

Codes also choose the pairs to estimate: vectors meet if a group of their signs
agrees in one of several tables.  Crowded meeting places are cut into blocks,
and every pair of blocks is one unit of work, so no group is ever in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.components import connected_components

BLOCK = 256
MISS = 1e-6       # accepted chance that a pair at the threshold never meets
CONFIDENCE = 4.0  # standard errors between an estimate and its bound


def rotations(width: int, signs: int) -> np.ndarray:
    """Random rotations of ``width`` coordinates below each other, ``signs`` rows at least."""
    rng = np.random.default_rng(11)
    return np.concatenate([np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-signs // width))])


def tables_and_bits(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs per table, growing with the number of vectors, and the tables needed to miss no more than ``MISS``."""
    bits = max(6, int(math.log2(max(vectors, 2))) - 6)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(MISS) / math.log1p(-agree))), bits


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_between(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b``, vectors of length 1, have a cosine of ``threshold`` or more."""
    width = a.shape[1]
    turn = rotations(width, width)
    turned = b @ turn.T
    code = np.where(turned >= 0, 1.0, -1.0).astype(np.float32)
    factor = np.abs(turned).sum(axis=1) / math.sqrt(width)  # inner product of a vector and its code
    estimate = (a @ turn.T).astype(np.float32) @ code.T / (math.sqrt(width) * factor)
    error = np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(width - 1, 1))
    near = estimate + CONFIDENCE * error + 1e-5 >= threshold
    rows, columns = near.any(axis=1), near.any(axis=0)
    near[np.ix_(rows, columns)] &= a[rows] @ b[columns].T >= threshold
    return near


def stars(links: np.ndarray) -> np.ndarray:
    """For each member of a symmetric link matrix, the first member it is connected with."""
    centre = np.full(len(links), -1)
    for i in range(len(links)):
        if centre[i] < 0:
            reached = np.zeros(len(links), bool)
            reached[i] = True
            edge = reached.copy()
            while edge.any():
                edge = links[edge].any(axis=0) & ~reached
                reached |= edge
            centre[reached] = i
    return centre


def link_cell(group: pa.Table, threshold: float) -> pa.Table:
    """Links found in one unit of work: by vector, how many others it gains and one it is connected with.

    A pair that already met in an earlier table is not counted again.
    """
    ids, copies, table, left, right, block, place = (
        group.column(c).to_numpy() for c in ("id", "copies", "table", "left", "right", "block", "place"))
    codes = np.array(group.column("codes").to_pylist(), np.int64)
    values = group.column("vector").to_pylist()
    order = np.lexsort([block, right, left, place, table])
    keys = np.stack([table, place, left, right])[:, order]
    starts = np.flatnonzero(np.any(np.diff(keys, axis=1) != 0, axis=0)) + 1
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for rows in np.split(order, starts):
        if len(rows) < 2:
            continue
        vectors = unit(np.array([values[i] for i in rows], np.float64))
        links = links_between(vectors, vectors, threshold)
        links |= links.T
        np.fill_diagonal(links, False)
        if left[rows[0]] != right[rows[0]]:
            links &= block[rows][:, None] != block[rows][None, :]
        a, b = np.nonzero(links)
        if len(a):
            centre = ids[rows][stars(links)]
            earlier = codes[rows][:, :table[rows[0]]]
            new = np.concatenate([~(earlier[x] == earlier[y]).any(axis=1) for x, y in
                                  zip(np.array_split(a, len(a) // 50_000 + 1), np.array_split(b, len(a) // 50_000 + 1))])
            gained = np.bincount(a, copies[rows][b] * new, len(rows)).astype(np.int64)
            some = np.unique(a)
            out.append((ids[rows][some], gained[some], centre[some]))
    columns = [np.concatenate([np.zeros(0, np.int64), *[o[i] for o in out]]) for i in range(3)]
    return pa.table(dict(zip(("id", "gained", "other"), map(pa.array, columns))))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """Groups of vectors that cosines of ``threshold`` or more connect, among vectors of equal label.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest key that links reach, its own included) and ``kept`` (whether
    that is its own).  Vectors without a label, null vectors, zero vectors and
    vectors with a null or non-finite component are linked with nothing, and
    vectors of different length are never linked.  ``key`` must be a unique
    integer; a vector without one is linked only with its exact copies, and kept
    unless one of them has a key.  Other columns are ignored.
    """
    rows = vectors.select(vectors[key].cast("long").alias("key"), vectors[vector].cast("array<double>").alias("vector"),
                          vectors[label].alias("label"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are one from here on.
    distinct = usable.groupBy("label", "vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")).checkpoint()
    tables, bits = tables_and_bits(distinct.count(), threshold)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(bits)
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()], np.int64)
            codes = np.zeros((batch.num_rows, tables), np.int64)
            for width in np.unique(sizes):
                own = np.flatnonzero(sizes == width)
                values = np.array(batch.column("vector").take(pa.array(own)).to_pylist(), np.float64)
                signs = values @ rotations(int(width), tables * bits)[:tables * bits].T >= 0
                codes[own] = signs.reshape(len(own), tables, bits) @ powers
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(codes), pa.list_(pa.int64()))], ["id", "codes"])

    coded = distinct.join(distinct.select("id", "vector").mapInArrow(encode, "id long, codes array<long>"), "id").checkpoint()
    met = coded.select("id", "label", F.size("vector").alias("width"), F.posexplode("codes").alias("table", "code")) \
        .select("id", "table", F.xxhash64("label", "width", "table", "code").alias("place"))
    crowds = met.groupBy("place").agg(F.count("*").alias("n")).where("n > 1") \
        .select("place", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    units = (met.join(crowds, "place").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "table", "place", "block", F.least("block", "other").alias("left"),
                     F.greatest("block", "other").alias("right")).checkpoint())
    cells = units.count() // (4 * BLOCK) + 1
    found = (units.withColumn("cell", F.pmod(F.xxhash64("place", "left", "right"), F.lit(cells)))
             .join(coded.select("id", "vector", "codes", "copies"), "id")
             .groupBy("cell").applyInArrow(lambda group: link_cell(group, threshold), "id long, gained long, other long")
             .groupBy("id", "other").agg(F.sum("gained").alias("gained")).checkpoint())
    component = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    gained = found.groupBy("id").agg(F.sum("gained").alias("gained"))
    known = (distinct.join(gained, "id", "left").join(component, "id", "left")
             .select(F.col("label").alias("of"), F.col("vector").alias("same"),
                     (F.col("copies") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    kind = vectors.schema[key].dataType
    return (rows.join(known, (rows["label"] == known["of"]) & (rows["vector"] == known["same"]), "left")
            .select(F.col("key").cast(kind).alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "key").cast(kind).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull())))
