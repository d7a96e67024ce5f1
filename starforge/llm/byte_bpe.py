"""Byte-level BPE: encode whole texts to token ids and decode them again.

Texts are first cut into slices (words with their leading blank, numbers,
runs of other characters, white space, English contractions), then the byte
pairs inside each slice are merged by rank.  The cuts are found without a
regular expression: every code point becomes one symbol of a small automaton,
and the automaton's state before every position comes from a parallel scan
over its transition functions, which compose associatively.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import unicodedata
from pyspark.sql import DataFrame

from starforge.llm.arrow_text import row_slices

# Symbols.  SHORT and LONG are apostrophes that one or two contraction letters
# follow; BLANK_END and SPACE_END are the last of their white space before
# other text; SPACE is any other white space; CUT stands between two texts.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK_END, SPACE_END, SPACE, CUT = range(9)
# States: nothing open, an open run of one kind, a blank that joins what
# follows, and one or two letters of a contraction still to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, JOINING, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)

# The Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

CACHED_SLICES = 150_000


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a new slice starts at it."""
    if symbol == CUT:
        return FRESH, True
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG) and state not in (IN_OTHER, JOINING):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == BLANK_END:
        return JOINING, True
    if symbol == SPACE_END:
        return FRESH, True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: IN_SPACE}.get(symbol, IN_OTHER)
    return run, state != run and (state != JOINING or run == IN_SPACE)


@lru_cache(1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers for all transition functions that symbols can compose to.

    Returns the function of each symbol, the composition table, the result of
    each function from each state, and whether a slice starts, by state and symbol.
    """
    single = [tuple(step(s, x)[0] for s in range(8)) for x in range(9)]
    functions = list(dict.fromkeys([tuple(range(8)), *single]))
    for f in functions:  # grows until composing with a symbol gives nothing new
        functions.extend(dict.fromkeys(g for x in single if (g := tuple(x[s] for s in f)) not in functions))
    number = {f: i for i, f in enumerate(functions)}
    then = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[step(s, x)[1] for x in range(9)] for s in range(8)])
    return np.array([number[f] for f in single], np.uint8), then, np.array(functions, np.uint8), starts


def states_before(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """The automaton's state before each symbol, by a blocked scan of composed functions."""
    function, then, result, _ = automaton()
    n = len(symbols)
    blocks = -(-n // width)
    table = np.zeros(blocks * width, np.uint8)  # function 0 changes nothing
    table[1:n] = function[symbols[:n - 1]]
    table = np.ascontiguousarray(table.reshape(blocks, width).T)
    for i in range(1, width):
        table[i] = then[table[i - 1], table[i]]
    ahead, reach = table[-1].copy(), 1
    while reach < blocks:
        ahead[reach:] = then[ahead[:-reach], ahead[reach:]]
        reach *= 2
    entry = np.full(blocks, FRESH, np.uint8)
    entry[1:] = result[ahead[:-1], FRESH]
    return result[table, entry[None, :]].T.reshape(-1)[:n]


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                      np.uint8, 0x110000)
    out[WHITE_SPACE] = SPACE
    return out


def slice_starts(joined: str, cuts: np.ndarray) -> np.ndarray:
    """Where slices start in texts joined by one character each, at positions ``cuts``."""
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = code_point_classes()[points]
    symbols[cuts] = CUT
    padded = np.append(points, [0, 0])
    quote = np.flatnonzero(points == ord("'"))
    quote = quote[symbols[quote] == OTHER]
    one, two = padded[quote + 1], padded[quote + 2]
    after = lambda a, b: (one == ord(a)) & (two == ord(b))
    symbols[quote[after("r", "e") | after("v", "e") | after("l", "l")]] = LONG
    symbols[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    space = symbols == SPACE
    last = space.copy()
    last[:-1] &= ~(space | (symbols == CUT))[1:]
    last[-1:] = False
    symbols[last] = np.where(points[last] == 0x20, BLANK_END, SPACE_END)
    return np.flatnonzero(automaton()[3][states_before(symbols), symbols])


class Merger(dict):
    """Token ids of slices as little-endian 32-bit integers, merged once and kept."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.whole = tiktoken.Encoding("slices", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.whole.encode_ordinary(piece), "<u4").tobytes()
        if len(self) >= CACHED_SLICES:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(1)
def merger(content: bytes) -> Merger:
    return Merger(read_ranks(content))


@lru_cache(1)
def token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end by id, and where each starts (one more than ids)."""
    ranks = read_ranks(content)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encode_texts(texts: list[str], content: bytes) -> list[tuple[bytes, np.ndarray, np.ndarray]]:
    """Per text: its ids, and for each slice its first code point and its first id."""
    joined = "\n".join(texts) + "\n"
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = slice_starts(joined, ends)
    places = starts.tolist()
    ids = list(map(merger(content).__getitem__, [joined[a:b] for a, b in pairwise([*places, len(joined)])]))
    counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    out, begin = [], 0
    for text_start, cut in zip([0, *(ends[:-1] + 1).tolist()], np.searchsorted(starts, ends).tolist()):
        own = counts[begin:cut]
        out.append((b"".join(ids[begin:cut]), starts[begin:cut] - text_start, np.cumsum(own) - own))
        begin = cut + 1
    return out


def decode_ids(values: list[bytes | None], content: bytes) -> list[bytes]:
    """The bytes of each row of ids, copied from the vocabulary by the offsets of all its tokens at once."""
    data, starts = token_bytes(content)
    lengths, out = np.diff(starts), []
    for value in values:
        own = np.frombuffer(value or b"", "<u4")
        n = lengths[own]
        shift = np.repeat(starts[own] - (np.cumsum(n) - n), n)
        out.append(data[shift + np.arange(len(shift))].tobytes())
    return out


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text",
           offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``key``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers, one after the other).  With ``offsets`` also ``slice_chars`` and
    ``slice_ids``: for each slice of the text its first code point and its
    first id, with which any part can be decoded by itself.  With ``decoded``
    also the bytes that the ids decode to, as :func:`decode` gives them, in the
    same pass.  A null text counts as empty and has no ids.  Other columns are ignored.  ``rank_file`` holds
    lines of a base64 token and its rank; it is read once by the caller.
    """
    content = Path(rank_file).read_bytes()
    kind = docs.schema[key].dataType.simpleString()
    more = ", slice_chars array<int>, slice_ids array<int>" if offsets else ""
    more += ", decoded binary" if decoded else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found = encode_texts([t or "" for t in rows.column("text").to_pylist()], content)
                columns = {"key": rows.column("key"),
                           "n_tokens": pa.array([len(f[0]) // 4 for f in found], pa.int64()),
                           "ids": pa.array([f[0] for f in found], pa.binary())}
                if offsets:
                    columns["slice_chars"] = pa.array([f[1] for f in found], pa.list_(pa.int32()))
                    columns["slice_ids"] = pa.array([f[2] for f in found], pa.list_(pa.int32()))
                if decoded:
                    columns["decoded"] = pa.array(decode_ids([f[0] for f in found], content), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(run, f"key {kind}, n_tokens bigint, ids binary{more}").withColumnRenamed("key", key))


def decode(encoded: DataFrame, rank_file: str, keep: list[str], ids: str = "ids",
           out: str = "decoded") -> DataFrame:
    """The bytes that each row's ``ids`` stand for, as column ``out`` beside the columns ``keep``.

    Null ids count as none and give no bytes.
    """
    content = Path(rank_file).read_bytes()
    rows_in = encoded.select(*keep, encoded[ids].alias("__ids"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows_in.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "__ids"):
                decoded = decode_ids(rows.column("__ids").to_pylist(), content)
                columns = [rows.column(name) for name in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(decoded, pa.binary())], [*keep, out])

    return rows_in.mapInArrow(run, f"{schema}, `{out}` binary")
