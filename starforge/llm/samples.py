"""Bounded samples of labelled texts, from which models are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(key: Column, folds: int) -> Column:
    """The remainder of the CRC-32 of ``key``, written as text, by which rows are held out."""
    return F.crc32(key.cast("string")) % folds


def _chosen(rows: DataFrame, chances: dict) -> Column:
    """Whether a row of ``key`` and ``label`` belongs to its label's share, drawn by a hash of the key."""
    draw = F.pmod(F.xxhash64(F.lit(5), "key"), F.lit(1 << 30)) / (1 << 30)
    return draw < F.create_map(*[F.lit(x) for pair in chances.items() for x in pair])[F.col("label")]


def _by_label(rows: DataFrame, labels: list) -> dict[object, list[str]]:
    texts: dict[object, list[str]] = {label: [] for label in sorted(labels)}
    for r in rows.select("key", "label", "text").orderBy("key").collect():
        texts[r["label"]].append(r["text"])
    return texts


def balanced_texts(rows: DataFrame, characters: int) -> dict[object, list[str]]:
    """Texts by label, from rows of ``key``, ``label`` and ``text``, of about ``characters`` in all.

    Every label gets an equal share of the characters, and gives all its texts
    if it has fewer.  Texts are chosen by a hash of their key, so the same rows
    give the same sample, whole texts only.  Rows without label or text are ignored.
    """
    rows = rows.where("label is not null and text is not null")
    totals = {r[0]: r[1] for r in rows.groupBy("label").agg(F.sum(F.length("text"))).collect()}
    chances = {label: characters / len(totals) / max(n, 1) for label, n in totals.items()}
    return _by_label(rows.where(_chosen(rows, chances)), list(totals)) if totals else {}


def labelled_texts(texts: DataFrame, labels: DataFrame, documents: int,
                   characters: int = 30_000_000) -> dict[object, list[str]]:
    """Texts by label for about ``documents`` rows of ``labels`` (``key``, ``label``), an equal number of each label.

    The rows are chosen before the join, so only their texts are looked up.  If
    these are longer than ``characters`` in all, a smaller share of them is taken.
    """
    totals = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
    if not totals:
        return {}
    chances = {label: documents / len(totals) / n for label, n in totals.items()}
    few = F.broadcast(labels.where(_chosen(labels, chances)))  # about ``documents`` rows
    found = texts.where("text is not null").join(few, "key")
    length = found.agg(F.sum(F.length("text"))).first()[0] or 0
    draw = F.pmod(F.xxhash64(F.lit(6), "key"), F.lit(1 << 30)) / (1 << 30)
    return _by_label(found.where(draw < characters / max(length, characters)), list(totals))
