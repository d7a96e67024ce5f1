"""Exact search for the vectors with the largest inner products.

Queries and vectors are dealt into blocks of bounded size, and every pair of a
query block and a shard of vectors is one unit of work.  A unit multiplies tile by tile; after
the first tile only products that reach a query's list so far are looked at.
The short lists of all shards are then merged as a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm.top_lists import merge_lists

BLOCK_BYTES = 32 << 20
TILE = 256, 8192
ENTRY = pa.struct([("below", pa.int64()), ("id", pa.int64())])


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` largest products with vectors of another id, ties to the smaller id.

    Returns the query's row, the product and the vector's id, sorted.
    """
    largest = [float(np.abs(x).max(initial=0)) for x in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] < 2**53:  # then exact in floating point, and faster
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    out = []
    for a in range(0, len(queries), TILE[0]):
        some = queries[a:a + TILE[0]]
        row, score, found = (np.zeros(0, np.int64) for _ in range(3))
        reach = np.full(len(some), np.iinfo(np.int64).min)
        for b in range(0, len(vectors), TILE[1]):
            products = some @ vectors[b:b + TILE[1]].T
            other = own[a:a + TILE[0], None] != ids[None, b:b + TILE[1]]
            bound = reach
            if not b and products.shape[1] > k:
                bound = np.partition(np.where(other, products, reach[:, None]), -k, axis=1)[:, -k]
            new, at = np.nonzero((products >= bound[:, None]) & other)
            row, score = np.append(row, new), np.append(score, products[new, at].astype(np.int64))
            found = np.append(found, ids[b + at])
            order = np.lexsort([found, -score, row])
            row, score, found = row[order], score[order], found[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, score, found = (x[place < k] for x in (row, score, found))
            full = np.flatnonzero(place[place < k] == k - 1)
            reach[row[full]] = score[full]
        out.append((row + a, score, found))
    return tuple(np.concatenate([np.zeros(0, np.int64), *[o[i] for o in out]]) for i in range(3))


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best list of every query of one block within one shard of vectors of the same width."""
    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        ids = table.column("id").to_numpy()
        if len(np.unique(ids)) < len(ids):  # repeated rows count once
            ids, values = np.split(np.unique(np.column_stack([ids, values]), axis=0), [1], axis=1)
        return ids.ravel(), values

    if not queries.num_rows or not vectors.num_rows:
        return pa.table({"query": pa.array([], pa.int64()), "part": pa.array([], pa.int64()),
                         "best": pa.array([], pa.list_(ENTRY))})
    own, left = matrix(queries)
    ids, right = matrix(vectors)
    row, score, found = best_products(left, own, right, ids, k)
    cuts = np.searchsorted(row, np.arange(len(own) + 1))
    best = pa.StructArray.from_arrays([pa.array(-score), pa.array(found)], fields=list(ENTRY))
    return pa.table({"query": pa.array(own), "part": pa.array([queries.column("shard")[0].as_py()] * len(own), pa.int64()),
                     "best": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), best)})


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """For every row of ``vectors`` where ``is_query`` holds, the ``k`` others with the largest inner products.

    Components ``x`` count as ``floor(scale * x)``, and products are exact as
    long as they fit 64 bits.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go to the smaller id, and a query
    with fewer than ``k`` others lists all.  Rows without a key or a vector and
    vectors with a null or non-finite component take no part; vectors of
    different width are not compared.  ``key`` is an integer.  Rows that repeat
    key and vector count once; a key with several vectors is searched with all
    of them and has one list.  Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(2.0**62)), F.lit(-2.0**62))))
    rows = (vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & finite)
            .select("id", whole.alias("vector"), F.size("vector").alias("width"), "asks"))
    n, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max("width")).first()
    block = max(1, BLOCK_BYTES // (8 * max(width or 0, 1)))
    tiles, shards = (asked or 0) // block + 1, n // block + 1
    tile, shard = F.pmod(F.xxhash64("id"), F.lit(tiles)), F.pmod(F.xxhash64("id"), F.lit(shards))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    unit = ["width", "tile", "shard"]
    # Columns of the two sides must differ to be told apart.
    queries = rows.where("asks").select(*[F.col(c).alias(c) for c in ("id", "vector", "width")],
                                        tile.alias("tile"), each(shards).alias("shard"))
    others = rows.select("id", "vector", "width", shard.alias("shard"), each(tiles).alias("tile"))
    lists = (queries.groupBy(*unit).cogroup(others.groupBy(*unit))
             .applyInArrow(lambda a, b: search_block(a, b, k), "query long, part long, best array<struct<below: long, id: long>>"))
    kind = vectors.schema[key].dataType
    return (merge_lists(lists, "query", k).select("query", F.posexplode("best").alias("place", "entry"))
            .select(F.col("query").cast(kind).alias("query_id"), (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("entry.id").cast(kind).alias("vec_id"), (-F.col("entry.below")).alias("score")))
