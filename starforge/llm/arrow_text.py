"""Vectorised access to text columns inside ``mapInArrow`` functions.

Text is handled as the UTF-8 bytes of an Arrow column, a few megabytes at a
time, so memory stays the same however long a batch or a document is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

AS_WRITTEN = np.arange(256, dtype=np.uint8)
LOWER = AS_WRITTEN.copy()
LOWER[65:91] += 32

# One random 64-bit value per byte, the same in every process.
BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values under which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_slices(batch: pa.RecordBatch, text: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``limit`` bytes of text (one row at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def keep_texts(docs: DataFrame, text: str, judge: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for whose texts ``judge`` gives true, in one pass; a null text is judged as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, text, 1 << 18):
                yield rows.filter(pa.array(judge([t or "" for t in rows.column(text).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts (one more than rows); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, between: np.ndarray = IS_SPACE,
               letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text, with A-Z lower-cased.

    Returns the hashes of all words in order, where each row's words start
    (one more than rows), and the last two bytes of each word as one number.  Words are runs of
    bytes other than blanks and the control characters 9 to 13, or than those that ``between``
    marks; ``letters`` gives the byte that stands for each byte.
    """
    data, rows = utf8_bytes(column)
    word = ~between[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = rows[(rows > 0) & (rows < len(data))]
    first[inner] = word[inner]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, rows)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, np.zeros(0, np.uint16)
    chars = letters[data[word]]
    ordinal = np.cumsum(word, dtype=np.int64)
    begin = ordinal[starts] - 1
    lengths = np.diff(np.append(begin, len(chars)))
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    within = np.arange(len(chars)) - np.repeat(begin, lengths)
    sums = np.add.reduceat(BYTE_VALUES[chars] * powers[within], begin)
    last = chars[begin + lengths - 1].astype(np.uint16)
    last += np.where(lengths > 1, chars[begin + lengths - 2], 0).astype(np.uint16) << np.uint16(8)
    return mix64(sums + lengths.astype(np.uint64)), bounds, last


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words and the row of each run.

    A row with fewer words, but at least one, gives its whole sequence as one run.
    """
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    row = np.repeat(np.arange(len(n)), counts)
    start = bounds[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.minimum(size, n)[row]
    out = np.zeros(len(row), np.uint64)
    for k in range(size):
        more = length > k
        value = words[np.minimum(start + k, max(len(words) - 1, 0))]
        out = np.where(more, mix64(out * BASE + value + np.uint64(k + 1)), out)
    return out, row
