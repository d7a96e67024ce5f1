"""Document fingerprints: all shingle hashes below a fixed fraction of the hash range.

A fingerprint is a sorted array of 64-bit hashes of word runs.  Because the
threshold is the same for every document, the fingerprint grows with the text,
the fingerprint of two texts together is the union of theirs, and the share of
one text that a far longer one contains can be estimated from the two alone.
A text whose hashes all lie above the threshold keeps its smallest one, so
only texts without words have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.llm.sql_text import with_value, words

KEPT_SHARE = 1 / 8
SHINGLE_WORDS = 5


def _threshold(kept: float) -> Column:
    return F.lit(-(1 << 63) + int(kept * (1 << 64)))


def fingerprint(text: Column, kept: float = KEPT_SHARE, size: int = SHINGLE_WORDS) -> Column:
    """The sorted distinct hashes of ``size``-word runs that fall in the lowest ``kept`` of all hashes.

    Letters are lower-cased.  A text of fewer words counts as one run; null
    and blank texts give an empty array.
    """
    threshold = _threshold(kept)

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))

    def keep(hashes: Column) -> Column:
        return with_value(F.filter(hashes, lambda h: h < threshold),
                          lambda low: F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low)))
                          .otherwise(F.array(F.array_min(hashes))))

    hashed = F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))
    return with_value(hashed, lambda w: F.when(F.size(w) > 0, with_value(shingles(w), keep))
                      .otherwise(F.array().cast("array<bigint>")))


def merged(a: Column, b: Column, kept: float = KEPT_SHARE) -> Column:
    """The fingerprint of two texts taken together."""
    both = F.array_sort(F.array_union(a, b))
    low = F.filter(both, lambda h: h < _threshold(kept))
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 if neither has any."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def containment(a: Column, b: Column, kept: float = KEPT_SHARE) -> Column:
    """Estimated share of the first text's shingles that the second also has; 1 if the first has none.

    Null if the first text is so short that none of its hashes lies below the
    threshold: a longer text would not keep the hash that stands for it.
    """
    return F.when(F.size(a) == 0, 1.0).when(F.get(a, F.lit(0)) < _threshold(kept), F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal hashes, separated by commas."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), ",")


def with_next(rows: DataFrame, key: str, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller ``key``; the smallest is followed by the largest.

    Keys are unique integers.  They are cut into ``blocks`` ranges of about as many
    rows, so every row travels once; the first row of each range is also sent to
    the range before it, where it is the last row's successor.
    """
    keys = rows.select(F.col(key).cast("long").alias("k"))
    found = keys.agg(F.percentile_approx("k", [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0]
    bounds = F.lit(sorted(set(found or []))).cast("array<bigint>")
    block = _position(bounds, F.col(key).cast("long"))
    heads = sorted((tuple(r) for r in keys.groupBy(_position(bounds, F.col("k")).alias("b"))
                    .agg(F.max("k").alias("head")).collect()), reverse=True)
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    guests = rows.sparkSession.createDataFrame(list(before.items()), "__head long, __before int")
    # One small row per range.
    spread = (rows.join(F.broadcast(guests), F.col(key).cast("long") == F.col("__head"), "left")
              .withColumn("__block", F.explode(F.array_compact(F.array(
                  F.struct(block.alias("id"), F.lit(False).alias("guest")),
                  F.when(F.col("__head").isNotNull(),
                         F.struct(F.col("__before").alias("id"), F.lit(True).alias("guest"))))))))
    order = Window.partitionBy(F.col("__id")).orderBy("__guest", F.col(key).desc())
    return (spread.select(*rows.columns, F.col("__block.id").alias("__id"), F.col("__block.guest").alias("__guest"))
            .select(*rows.columns, "__guest", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("__guest")).drop("__guest"))


def _position(bounds: Column, value: Column) -> Column:
    """How many of the sorted ``bounds`` lie at or below ``value``, by binary search."""
    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        right = F.get(bounds, middle) <= value
        return F.when(span["low"] >= span["high"], span).when(
            right, F.struct((middle + 1).alias("low"), span["high"].alias("high"))).otherwise(
            F.struct(span["low"].alias("low"), middle.alias("high")))

    start = F.struct(F.lit(0).alias("low"), F.size(bounds).alias("high"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(32)), start, halve, lambda span: span["low"])


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    The next document is the one with the next smaller ``key``, and after the
    smallest the largest.  The copy's last ``floor(n / 2)`` code points are
    replaced by the first as many (or all) of that document.  Returns ``key``,
    ``n_chars``, ``edited_sha256``, both fingerprints as text, the likeness of
    the text to its copy (``near_edited``) and to the next document
    (``near_next``), and the share of the copy found in the text
    (``edited_within``).  Null texts count as empty; an only document follows
    itself; other columns are ignored.
    """
    blocks = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    pairs = with_next(own.withColumn("print", fingerprint(F.col("text"))), "key", ["text", "print"], blocks)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    out = pairs.select("key", F.length("text").cast("long").alias("n_chars"), "print", "next_print",
                       edited.alias("edited"))
    out = out.select("key", "n_chars", "print", "next_print", F.sha2("edited", 256).alias("edited_sha256"),
                     fingerprint(F.col("edited")).alias("edited_print"))
    return out.select(F.col("key").alias(key), "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
                      as_text(F.col("edited_print")).alias("edited_fingerprint"),
                      likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                      likeness(F.col("print"), F.col("next_print")).alias("near_next"),
                      containment(F.col("edited_print"), F.col("print")).alias("edited_within"))
