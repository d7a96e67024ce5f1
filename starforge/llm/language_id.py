"""Language identification by character language models.

One interpolated Kneser-Ney model per language predicts every letter of a word
from up to three before it.  The models are kept together as sorted arrays of
n-gram hashes with one log-probability per language.  A text gets the language
with the lowest cross-entropy per character; a text is rejected if this lies
nearer to that of texts in other languages than to that of the language's own,
unless a good part of its passages are in the language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starforge.llm.arrow_text import BASE, keep_texts, mix64, row_slices
from starforge.llm.samples import balanced_texts

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
HELD_BACK = 5  # one text in so many sets the limits for rejection
# Short texts vary more around their language's mean: four times a letter's deviation, over the root of the letters.
SPREAD = 5.0
PASSAGE, OWN_PASSAGES = 100, 0.25  # characters, and the share of such passages that keeps a text with foreign ones


@lru_cache(1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """The lower-case form of every code point that is a letter or combining mark, 0 for others, and which are marks."""
    out, mark = np.zeros(0x110000, np.uint32), np.zeros(0x110000, bool)
    for c in range(0x110000):
        if (kind := unicodedata.category(char := chr(c))[0]) in "LM":
            low = char.lower()
            out[c] = ord(low) if len(low) == 1 else c
            mark[c] = kind == "M"
    return out, mark


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, a 0 after every word, and where each text starts (one more than texts).

    Combining marks count with the letter before them, and not without one.
    """
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    lower, is_mark = letters()
    found, mark = lower[points], is_mark[points]
    if mark.any():
        base = np.maximum.accumulate(np.where(mark, 0, np.arange(len(points))))
        found[mark & (found[base] == 0)] = 0
    found = found[1:]
    keep = found > 0
    keep[1:] |= found[:-1] > 0
    ends = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return found[keep], np.concatenate([[0], np.cumsum(keep)])[ends]


def hashes_back(chars: np.ndarray, first: int) -> list[np.ndarray]:
    """For 0, 1, ... characters: hashes of as many, going back from ``first`` places before every position.

    What lies before the word counts as 0, so a word is scored alike wherever it stands.
    """
    out, inside = [np.zeros(len(chars), np.uint64)], np.ones(len(chars), bool)
    for n in range(first, ORDER):
        back = np.concatenate([np.zeros(n, np.uint64), chars])[:len(chars)].astype(np.uint64)
        if n:
            inside = inside & (back > 0)
            back[~inside] = 0
        out.append(mix64(out[-1] * BASE + back + np.uint64(n + 1)))
    return out


def ngrams(chars: np.ndarray) -> list[np.ndarray]:
    """By length: the n-gram that ends at every position."""
    return hashes_back(chars, 0)


def contexts(chars: np.ndarray) -> list[np.ndarray]:
    """By length: the characters before every position."""
    return hashes_back(chars, 1)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    languages: list[str]
    keys: list[np.ndarray]       # by order: sorted n-gram hashes ...
    logs: list[np.ndarray]       # ... and their log-probabilities by language
    contexts: list[np.ndarray]   # by order: sorted context hashes ...
    backoff: list[np.ndarray]    # ... and the log-weight of the next lower order
    floor: float                 # log-probability of a character never seen
    limits: np.ndarray           # highest accepted cross-entropy by language

    def running(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability by language of all characters before each position, and where each text starts."""
        chars, bounds = characters(texts)
        total = np.zeros((len(chars), len(self.languages)), np.float32)
        grams, before = ngrams(chars), contexts(chars)
        left = np.arange(len(chars))
        for n in range(ORDER, 0, -1):
            at, hit = find(self.keys[n - 1], grams[n][left])
            total[left[hit]] += self.logs[n - 1][at[hit]]
            left = left[~hit]
            if n > 1 and len(left):
                at, hit = find(self.contexts[n - 1], before[n - 1][left])
                total[left[hit]] += self.backoff[n - 1][at[hit]]
        total[left] += self.floor
        return np.concatenate([np.zeros((1, total.shape[1])), np.cumsum(total, axis=0, dtype=np.float64)]), bounds

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Total log-probability by text and language, and the number of characters."""
        sums, bounds = self.running(texts)
        return np.diff(sums[bounds], axis=0), np.diff(bounds)

    def identify(self, texts: list[str]) -> list[tuple[str, float, float | None, bool]]:
        """Language, its probability against the others, cross-entropy, and whether the text is rejected."""
        if not self.languages:
            return [(UNKNOWN, 0.0, None, not n) for n in np.diff(characters(texts)[1])]
        sums, bounds = self.running(texts)
        total, n = np.diff(sums[bounds], axis=0), np.diff(bounds)
        best = total.argmax(axis=1)
        rows = np.arange(len(texts))
        probability = 1 / np.exp(total - total[rows, best][:, None]).sum(axis=1)
        entropy = -total[rows, best] / np.maximum(n, 1)
        reject = entropy > self.limits[best] + SPREAD / np.sqrt(np.maximum(n, 1))
        for i in np.flatnonzero(reject & (n >= PASSAGE)):
            passages = -np.diff(sums[bounds[i]:bounds[i + 1] + 1:PASSAGE, best[i]]) / PASSAGE
            reject[i] = np.mean(passages <= self.limits[best[i]]) < OWN_PASSAGES
        return [(self.languages[b], float(p), float(h), bool(r)) if k else (UNKNOWN, 0.0, None, True)
                for b, p, h, r, k in zip(best, probability, entropy, reject, n)]


def rejection_limits(models: LanguageModels, held: list[list[str]]) -> np.ndarray:
    """The highest accepted cross-entropy of each language, from held-back texts of every language.

    The limit lies halfway between the language's own texts and the nearest of
    what its model has not learned: texts of each other language, and its own
    with their letters in random order, which stand for unknown languages of
    the same script.  Where another language is so close that this would reject the language's
    own texts, 99 per cent of them set the limit.
    """
    def entropies(texts: list[str]) -> np.ndarray:
        total, n = models.score(texts)
        return -total[n > 0] / n[n > 0, None]

    rng = np.random.default_rng(7)
    limits = np.full(len(held), np.inf)
    found = [entropies(texts) for texts in held]
    for i, texts in enumerate(held):
        if len(found[i]):
            own = found[i][:, i]
            mixed = entropies(["".join(rng.permutation(list(t))) for t in texts])[:, i]
            unlearned = min(np.median(x) for x in [mixed, *[f[:, i] for j, f in enumerate(found) if j != i and len(f)]])
            limits[i] = max((np.median(own) + unlearned) / 2, np.quantile(own, 0.99))
    return limits


def fit(texts: dict[str, list[str]]) -> LanguageModels:
    """Models of the languages in ``texts``; every fifth text only sets the limits for rejection."""
    languages = [x for x in texts if texts[x]]
    counted, seen = [], set()
    for language in languages:
        own = [t for i, t in enumerate(texts[language]) if i % HELD_BACK or len(texts[language]) < 10]
        chars, _ = characters(own)
        grams, before = ngrams(chars), contexts(chars)
        orders, rows = [], np.arange(len(chars))
        for n in range(ORDER, 0, -1):  # below the highest order, count distinct longer n-grams
            keys, first, counts = np.unique(grams[n][rows], return_index=True, return_counts=True)
            first = rows[first]
            orders.append((keys, counts, before[n - 1][first], grams[n - 1][first]))
            rows = first
        counted.append(orders[::-1])
        seen |= set(np.unique(chars).tolist())
    alphabet = len(seen) + 1
    out = LanguageModels(languages, [], [], [], [], float(-np.log(alphabet)), np.full(len(languages), np.inf))
    lower = None
    for n in range(1, ORDER + 1):
        # All n-grams of any language, each with its context and its n-gram without the first character.
        sample = [(keys, context, shorter) for keys, _, context, shorter in (orders[n - 1] for orders in counted)]
        if not sample:
            break
        keys, first = np.unique(np.concatenate([s[0] for s in sample]), return_index=True)
        context = np.concatenate([s[1] for s in sample])[first]
        shorter = np.concatenate([s[2] for s in sample])[first]
        spaces = np.unique(context)
        at = np.searchsorted(spaces, context)
        logs, weights = np.empty((len(keys), len(languages))), np.zeros((len(spaces), len(languages)))
        for i, orders in enumerate(counted):
            own, times = orders[n - 1][:2]
            count = np.zeros(len(keys))
            count[np.searchsorted(keys, own)] = times
            total = np.bincount(at, count, len(spaces))
            kinds = np.bincount(at, count > 0, len(spaces))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            below = np.full(len(keys), 1 / alphabet) if lower is None else np.exp(lower(i, shorter))
            logs[:, i] = np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[at] + weight[at] * below)
            weights[:, i] = np.log(weight)
        out.keys.append(keys)
        out.logs.append(logs.astype(np.float32))
        out.contexts.append(spaces)
        out.backoff.append(weights.astype(np.float32))
        lower = lambda i, wanted, keys=keys, logs=logs: logs[np.searchsorted(keys, wanted), i]
    out.limits = rejection_limits(out, [texts[language][::HELD_BACK] for language in languages])
    return out


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
          characters: int = 6_000_000) -> LanguageModels:
    """Fit models on a sample of about ``characters`` characters, shared equally by the languages of ``docs``."""
    return fit(balanced_texts(docs.select(docs[key].alias("key"), docs[language].alias("label"),
                                          docs[text].alias("text")), characters))


def identify_languages(docs: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: ``key``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    ``score`` is the language's probability against the other languages.  Null
    texts and texts without letters are ``und`` with score 0, and rejected.  If no language
    was learned, all texts are ``und``, and only those without letters rejected.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the sample it was fitted on
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text", 1 << 18):
                found = shared.value.identify([t or "" for t in rows.column("text").to_pylist()])
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([rows.column("key"), *columns],
                                                 ["key", "lang_pred", "score", "cross_entropy", "rejected"])

    return (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(run, f"key {kind}, lang_pred string, score double, cross_entropy double, rejected boolean")
            .withColumnRenamed("key", key))


def keep_identified(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """The documents that are not rejected, with all their columns; null texts and texts without letters are."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return keep_texts(docs, text, lambda texts: np.array([not found[3] for found in shared.value.identify(texts)], bool))
