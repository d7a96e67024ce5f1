"""Stretches of a text that repeat the same few words over and over.

Words are read in order.  For every power of two ``b``, each completed block of
``b`` words is a catcher: it waits for its own words to come again ``b`` to
``2 * b - 1`` words later.  A word that arrives completes one suffix of each
such length, and each suffix is compared with the one catcher that is waiting
at its distance, by hashes that are built up from those of half the length.
Two neighbouring catchers that find their words at the same distance prove a
square, a stretch followed by itself.  Squares of equal period that follow each
other are parts of one run, whose ends are then found word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.arrow_text import AS_WRITTEN, BASE, hash_words, mix64, row_slices

PIECE = 1 << 17  # words appended at once


class Catchers:
    """The completed blocks of one length and the places where they found their words again."""

    def __init__(self, block: int):
        self.block = block
        self.rows = 0                            # blocks whose later words have all been seen
        self.open = np.zeros(block, bool)        # distances at which the last of them was found again
        self.waiting = np.zeros(0, np.uint64)    # suffix hashes from the first waiting block on
        self.halves = np.zeros(0, np.uint64)     # suffix hashes whose second half is still to come
        self.turns: list[np.ndarray] = []        # where finds at a distance begin and end, row by row

    def append(self, suffixes: np.ndarray) -> np.ndarray:
        """Compare new suffixes with the blocks that wait for them; return the new suffixes of twice the length."""
        self.waiting = np.concatenate([self.waiting, suffixes])
        rows = len(self.waiting) // self.block - 1
        if rows > 0:
            grid = self.waiting[:(rows + 1) * self.block].reshape(-1, self.block)
            found = np.concatenate([self.open[None], grid[1:] == grid[:-1, :1]])
            self.turns.append(np.flatnonzero(found[1:] != found[:-1]) + self.rows * self.block)
            self.open, self.rows = found[-1], self.rows + rows
            self.waiting = self.waiting[rows * self.block:]
        self.halves = np.concatenate([self.halves, suffixes])
        longer = mix64(self.halves[:-self.block] * BASE + self.halves[self.block:])
        self.halves = self.halves[-self.block:]
        return longer

    def squares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last (excluded) word whose copy lies one period later, in whole blocks, and the period."""
        if len(self.waiting) > self.block:
            self.append(np.zeros(2 * self.block - len(self.waiting), np.uint64))
        turns = np.concatenate([*self.turns, np.flatnonzero(self.open) + self.rows * self.block]).astype(np.int64)
        row, distance = turns // self.block, turns % self.block
        order = np.lexsort([row, distance])
        first, last, distance = row[order][::2], row[order][1::2], distance[order][::2]
        several = last - first > 1
        return first[several] * self.block, last[several] * self.block, self.block + distance[several]


def same_words(text: np.ndarray, start: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from each ``start`` on, going by ``step``, equal the word one period later; ``most`` at most."""
    at = start[:, None] + step * np.arange(most)
    later = at + period[:, None]
    inside = (at >= 0) & (later < len(text))
    same = inside & (text[np.where(inside, at, 0)] == text[np.where(inside, later, 0)])
    return np.where(same.all(axis=1), most, same.argmin(axis=1))


class RunFinder:
    """Runs of periods up to ``longest`` in words that are appended bit by bit.

    However the words are split over the calls of :meth:`append`, the runs are the same.
    """

    def __init__(self, longest: int):
        self.levels = [Catchers(1 << k) for k in range(max(longest, 0).bit_length())]
        self.words: list[np.ndarray] = [np.zeros(0, np.uint64)]

    def append(self, words: np.ndarray) -> None:
        self.words.append(words)
        for level in self.levels:
            if not len(words):
                break
            words = level.append(words)

    def runs(self, times: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and smallest period of all runs of ``least`` words and ``times`` periods or more."""
        text = np.concatenate(self.words)
        starts, ends, periods = (np.zeros(0, np.int64) for _ in range(3))
        for level in self.levels:
            first, last, period = level.squares()
            # What lies inside a run of a smaller period repeats that period.
            order = np.argsort(starts)
            reach = np.concatenate([[-1], np.maximum.accumulate(ends[order])]) if len(order) else np.array([-1])
            new = reach[np.searchsorted(starts[order], first, "right")] < last + period
            first, last, period = first[new], last[new], period[new]
            if len(first):
                starts = np.append(starts, first - same_words(text, first - 1, period, -1, level.block))
                ends = np.append(ends, last + period + same_words(text, last, period, 1, level.block))
                periods = np.append(periods, period)
        long = ends - starts >= np.maximum(least, times * periods)
        order = np.lexsort([periods[long], starts[long]])
        return starts[long][order], (ends - starts)[long][order], periods[long][order]


def find_runs(words: np.ndarray, bounds: np.ndarray, times: int,
              least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of the runs in several texts, whose words begin at ``bounds``.

    The texts are read one after the other, each followed by a word that occurs nowhere else.
    """
    ends = mix64(np.arange(len(bounds) - 1, dtype=np.uint64) + np.uint64(1 << 63))
    finder = RunFinder(int(np.diff(bounds).max(initial=0)) // times)
    stream = np.insert(words, bounds[1:], ends)
    for a in range(0, len(stream), PIECE):
        finder.append(stream[a:a + PIECE])
    start, length, period = finder.runs(times, least)
    begins = bounds[:-1] + np.arange(len(bounds) - 1)
    text = np.searchsorted(begins, start, "right") - 1
    return text, start - begins[text], length, period


def collapse(text: str, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    """The text's words joined by blanks, without those that repeat the first period of a run."""
    words = text.encode().split()  # at the same bytes as the words of the runs
    if len(start):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", times: int = 4, least: int = 6) -> DataFrame:
    """All runs of every whole text, and the text with each run cut down to its first period.

    Words are runs of characters other than blanks and the control characters 9
    to 13, compared as written and numbered from 0.  A run is a stretch with a
    smallest period ``p`` (words ``p`` apart are equal) of at least ``least``
    words and ``times * p`` words (``times`` is 4 or more) that no neighbouring word continues.
    Returns ``key``, ``runs`` (an array of ``start``, ``length`` and ``period``
    by start, then period) and ``collapsed`` (the words that no run holds after
    its first period, joined by blanks).  A null text counts as empty and has no
    runs.  Repeated rows give a row each; other columns are ignored.
    """
    if times < 4:
        raise ValueError("runs of fewer than four periods are not found reliably")
    kind = docs.schema[key].dataType.simpleString()
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, bounds, _ = hash_words(rows.column("text"), letters=AS_WRITTEN)
                row, *found = find_runs(words, bounds, times, least)
                cuts = np.searchsorted(row, np.arange(rows.num_rows + 1))
                texts = [collapse(t or "", *(x[a:b] for x in found))
                         for t, a, b in zip(rows.column("text").to_pylist(), cuts, cuts[1:])]
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], fields=list(item))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(texts, pa.string())],
                    ["key", "runs", "collapsed"])

    return (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(run, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("key", key))
