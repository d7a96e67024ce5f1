"""Mix sources to target weights: how often each document is taken.

Every document gets a random key from a hash.  A source's documents are read
in key order until its budget of words is used up, starting again from the
first when the source is smaller than its budget.  The key at which a source
stops is found by sums over ever finer ranges of the keys, so no source, however
large, is sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.llm.sql_text import word_count
from starforge.operators.lookup import checked_broadcast

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 2
KEY_BITS, LEVEL_BITS, LEVELS = 63, 12, 2


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...] = WEIGHTS,
                   epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source, from rows of ``source`` and ``size``.

    Sources in code point order, null last, get ``weights`` in turn and divide
    ``share`` of all words by them.  A target stops at ``epochs`` times the
    source's size; what is left over goes to the others by weight.  ``share``
    may not exceed ``epochs``.  Returns ``source``, ``source_size`` and ``target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows hold one row per source.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights))
    most = F.col("source_size") * F.lit(float(epochs))
    by_need = Window.partitionBy(F.lit(0)).orderBy(most / F.col("weight"), "source")
    before = F.coalesce(F.sum(most).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    # The level at which capped and uncapped sources together take the whole budget.
    level = F.max("level").over(Window.partitionBy(F.lit(0)))
    return (sources.withColumn("weight", weight)
            .withColumn("level", (everything * F.lit(share) - before) / after)
            .withColumn("target", F.least(most, level * F.col("weight")))
            .select("source", "source_size", "target"))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's last, partial pass over its documents stops.

    ``whole`` passes take everything; one more takes the documents up to
    ``cut_key`` and ``cut_id``, the latter included if ``cut_taken``: the
    document in which the budget ends is taken if at least half of it fits.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = (targets.withColumn("whole", whole)
            .select(F.col("source").alias("of"), "source_size", "target", "whole",
                    (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
                    F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("before")))
    rows = sizes.where("size > 0").select("source", "key", "id", "size")
    for level in range(1, LEVELS + 1):
        shift = KEY_BITS - level * LEVEL_BITS
        inside = rows.join(checked_broadcast(cuts, 100_000), _same("source", "of")
                           & (F.shiftright("key", shift + LEVEL_BITS) == F.col("prefix")))
        part = F.shiftright("key", shift).alias("part")
        sums = inside.groupBy("of", "source_size", "target", "whole", "rest", "before", part) \
            .agg(F.sum("size").alias("size"))
        order = Window.partitionBy("of").orderBy("part")
        upto = F.col("before") + F.sum("size").over(order)
        cuts = (sums.withColumn("upto", upto)
                .where((F.col("rest") < F.col("upto")) & (F.col("rest") >= F.col("upto") - F.col("size")))
                .select("of", "source_size", "target", "whole", "rest", F.col("part").alias("prefix"),
                        (F.col("upto") - F.col("size")).alias("before"))).checkpoint()
    last = rows.join(checked_broadcast(cuts, 100_000), _same("source", "of")
                     & (F.shiftright("key", shift) == F.col("prefix")))
    last = last.groupBy("of", "whole", "rest", "before", "key", "id").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("key", "id"))
    return (last.withColumn("upto", upto)
            .where((F.col("rest") < F.col("upto")) & (F.col("rest") >= F.col("upto") - F.col("size")))
            .select("of", "whole", F.col("key").alias("cut_key"), F.col("id").alias("cut_id"),
                    (F.col("upto") - F.col("size") / 2 <= F.col("rest")).alias("cut_taken")))


def _key(id_column: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_column).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def _with_passes(docs: DataFrame, share: float, weights: tuple[float, ...], epochs: int,
                 key: str, text: str, source: str, seed: int) -> DataFrame:
    """``docs`` with ``__size``, ``__source_size``, ``__target`` and ``__passes``, how often each one is taken."""
    drawn = _key(docs[key], seed)
    sizes = docs.select(docs[key].alias("id"), docs[source].alias("source"), word_count(docs[text]).alias("size"),
                        drawn.alias("key")).checkpoint()
    targets = source_targets(sizes, share, weights, epochs).checkpoint()
    per_source = (targets.join(source_cuts(sizes, targets), _same("source", "of"), "left")
                  .select(F.col("source").alias("__source"), F.col("source_size").alias("__source_size"),
                          F.col("target").alias("__target"), F.col("cut_key").alias("__cut_key"),
                          F.col("cut_id").alias("__cut_id"), F.col("cut_taken").alias("__cut_taken")).checkpoint())
    early = (drawn < F.col("__cut_key")) | ((drawn == F.col("__cut_key")) & (
        (docs[key] < F.col("__cut_id")) | ((docs[key] == F.col("__cut_id")) & F.col("__cut_taken"))))
    passes = F.floor(F.col("__target") / F.col("__source_size")) + F.coalesce(early, F.lit(False)).cast("int")
    return (docs.join(checked_broadcast(per_source, 100_000), docs[source].eqNullSafe(F.col("__source")))
            .withColumn("__size", word_count(docs[text]))
            .withColumn("__passes", F.when(F.col("__size") > 0, passes).otherwise(0).cast("int")))


def plan_mix(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS, epochs: int = MAX_EPOCHS,
             key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``key``, ``size`` (its words), ``source_size``, ``target`` (both of
    its source) and ``taken`` (its size times the passes that take it).
    Documents are taken whole, so a source's total differs from its target by
    less than a document.  Null texts have no words and null sources form one
    source.  Rows of a source that share a ``key`` are taken or left together,
    and so count as one document; rows without a key are taken by whole passes
    only.  The same rows and seed give the same mix.
    """
    rows = docs.select(docs[key].alias("id"), docs[source].alias("source"), docs[text].alias("text"))
    return _with_passes(rows, share, weights, epochs, "id", "text", "source", seed).select(
        F.col("id").alias(key), F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), (F.col("__size") * F.col("__passes")).alias("taken"))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS, epochs: int = MAX_EPOCHS,
        key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """The documents of the mix, each as often as :func:`plan_mix` takes it, with the columns of ``docs``.

    Documents without words are left out.
    """
    return (_with_passes(docs, share, weights, epochs, key, text, source, seed).where("__passes > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__passes")))).select(*docs.columns))
