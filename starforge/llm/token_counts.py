"""Token counts of whole texts under a SentencePiece BPE model.

No piece of such a model spans the end of a word and the blank after it, so a
text's count is the sum over its words, each with its leading blanks.  Words
that the vocabulary holds whole are counted as one token without merging;
only the rest are merged, once each.  Both facts are proven from the model
itself before counting starts, and a model without them is refused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from starforge.llm.arrow_text import row_slices

BLANK = "▁"  # stands for a blank inside pieces
CACHED_WORDS = 200_000
WORD_WITH_BLANKS = re.compile(" *[^ ]+| +$")


class WordCounts(dict):
    """Tokens of a word that one blank precedes; ``spaced`` counts any other run of blanks and word."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("a piece of the model spans several words")
        if self.model.normalize("AÅ  ﬁ") != f"{BLANK}AÅ{BLANK}{BLANK}ﬁ":
            raise ValueError("the model changes texts before it cuts them")
        whole = [p[1:] for p in pieces if p[0] == BLANK and len(p) > 1 and p[1] != BLANK]
        self.single = {w: 1 for w, ids in zip(whole, self.model.encode(whole, num_threads=1)) if len(ids) == 1}
        self.update(self.single)

    def __missing__(self, word: str) -> int:
        n = len(self.model.encode(word))
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.update(self.single)
        if len(word) < 64:
            self[word] = n
        return n

    def spaced(self, part: str) -> int:
        if part == " ":  # cannot be encoded by itself: the model adds a blank in front
            return len(self.model.encode("a ")) - len(self.model.encode("a"))
        return self[part[1:]]

    def count(self, text: str) -> int:
        """Tokens of ``text``, in front of which the model puts a blank."""
        if not text:
            return 0
        text = text.replace(BLANK, " ")
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return sum(map(self.__getitem__, text.split(" ")))
        return sum(map(self.spaced, WORD_WITH_BLANKS.findall(" " + text)))


@lru_cache(1)
def word_counts(model: bytes) -> WordCounts:
    return WordCounts(model)


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Tokens of every whole text, without begin or end tokens.

    Returns ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  A null text counts as empty: no bytes and no
    tokens.  Other columns are ignored.
    """
    model = Path(model_file).read_bytes()
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(model)
        for batch in batches:
            for rows in row_slices(batch, "text"):
                n = [counts.count(t or "") for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), rows.column("n_bytes"), pa.array(n, pa.int64())],
                    ["key", "n_bytes", "n_tokens"])

    whole = docs[text].cast("string")
    return (docs.select(docs[key].alias("key"), whole.alias("text"),
                        F.coalesce(F.octet_length(whole), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(run, f"key {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
