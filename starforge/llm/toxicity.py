"""Toxicity scores that see through disguised words.

Digits and signs in place of letters, signs or blanks between letters and
repeated letters are undone first: a disguised word is a lattice of letters it
may stand for, and the path that a character language model finds likeliest is
taken.  Letters written one by one may be several words, so there the lattice
also has word breaks.  The restored words are then looked up in a lexicon of words and word
beginnings learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.arrow_text import keep_texts, row_slices
from starforge.llm.samples import labelled_texts

# Letters that digits and signs are written for.
STAND_INS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SWAP_COST, SKIP_COST, REPEAT_COST = 1.0, 0.7, 0.7
LOSE_COST = 12.0  # skipping a sign that may stand for a letter
REPEATED = re.compile(r"(.)\1+")
SIGNS = string.punctuation + "¡¿«»„“”‘’…–—"
PLAIN_SIGNS = "".join(set(SIGNS) - set(STAND_INS))
# Three or more characters in a row that stand alone, each with any signs around it.
_SIGN = f"[{re.escape(SIGNS)}]"
_ALONE = rf"(?:{_SIGN}*+[^\s{re.escape(SIGNS)}]{_SIGN}*+|{_SIGN}++)(?!\S)"
SPACED_OUT = re.compile(rf"(?<!\S){_ALONE}(?:\s++{_ALONE}){{2,}}+")
HISTORY = 4
PREFIXES = (4, 5, 6)
LEAST_PREFIX = PREFIXES[0]
CACHED_WORDS = 150_000
CACHED_COSTS = 300_000


class CharacterModel:
    """Probability of a letter after up to ``HISTORY`` characters before it, smoothed by shorter histories.

    A blank stands before and after every word.
    """

    def __init__(self, words: Counter):
        self.counts, self.totals = defaultdict(float), defaultdict(float)
        for word, n in words.items():
            padded = f" {word} "
            for i in range(1, len(padded)):
                for start in range(max(i - HISTORY, 0), i + 1):
                    self.counts[padded[start:i + 1]] += n
                    self.totals[padded[start:i]] += n
        self.known: dict[tuple[str, str], float] = {}

    def cost(self, history: str, letter: str) -> float:
        """Negative log-probability."""
        if (history, letter) not in self.known:
            p = 1e-4
            for start in range(len(history), -1, -1):
                h = history[start:]
                p = (self.counts.get(h + letter, 0.0) + 3 * p) / (self.totals.get(h, 0.0) + 3)
            if len(self.known) >= CACHED_COSTS:
                self.known.clear()
            self.known[history, letter] = -math.log(p)
        return self.known[history, letter]

    def restore(self, token: str) -> str:
        """The likeliest letters that ``token`` stands for, by Viterbi decoding.

        A blank in it is left out or ends a word; where there are blanks, signs may end words too.
        """
        breaks = f" {SIGNS}" if " " in token else ""
        best: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}  # by the last characters: cost and path
        for sign in token:
            step: dict[str, tuple[float, tuple]] = {}

            def offer(state: str, cost: float, path: tuple) -> None:
                if state not in step or cost < step[state][0]:
                    step[state] = cost, path

            letter = sign.isalpha()
            for state, (cost, path) in best.items():
                if sign in breaks and state != " ":
                    offer(" ", cost + self.cost(state, " ") + (0 if sign == " " else SKIP_COST), (path, " "))
                if sign == " ":
                    offer(state, cost, path)
                    continue
                for out in sign if letter else STAND_INS.get(sign, ""):
                    offer((state + out)[-HISTORY:], cost + self.cost(state, out) + (0 if letter else SWAP_COST), (path, out))
                if not letter:
                    offer(state, cost + (LOSE_COST if sign in STAND_INS else SKIP_COST), path)
                elif sign == state[-1]:
                    offer(state, cost + REPEAT_COST, path)
            best = step
        path = min((cost + (self.cost(state, " ") if state != " " else 0), i, path)
                   for i, (state, (cost, path)) in enumerate(best.items()))[2]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def restore_spaced(self, stretch: str) -> list[str]:
        """The likeliest words that characters written one by one stand for."""
        return self.restore(" ".join(t.strip(SIGNS) or t for t in stretch.split())).split()


def disguised(word: str) -> bool:
    """Whether a word, without signs around it, holds anything but letters, or a letter twice in a row."""
    return not word.isalpha() or REPEATED.search(word) is not None


def entries(word: str) -> set[str]:
    """A word and its beginnings, as the lexicon lists them."""
    return {word, *[word[:n] + "-" for n in PREFIXES if len(word) > n]}


class ToxicityModel:
    """A lexicon with weights, and a logistic curve over what a text holds of it."""

    def __init__(self, characters: CharacterModel, lexicon: dict[str, float], curve: np.ndarray):
        self.characters, self.lexicon, self.curve = characters, lexicon, curve
        self.beginnings = {e[:LEAST_PREFIX].rstrip("-") for e in lexicon}
        self.single = {REPEATED.sub(r"\1", b) for b in self.beginnings}
        self.found: dict[str, tuple[str, float] | None] = {}

    def may_hold(self, word: str) -> bool:
        """Whether the lexicon has a beginning like the word's, apart from repeated letters."""
        single = REPEATED.sub(r"\1", word)
        return not word.isalpha() or any(single[:n] in self.single for n in range(1, LEAST_PREFIX + 1))

    def look_up(self, token: str) -> tuple[str, float] | None:
        """The strongest lexicon entry for a token as written or restored."""
        core = token.rstrip(SIGNS).lstrip(PLAIN_SIGNS)  # a sign in front may stand for a letter
        bare = core.lstrip(SIGNS)
        hidden = core and core not in self.lexicon and disguised(core) and self.may_hold(core)
        forms = [self.characters.restore(core)] if hidden else []
        hits = [(self.lexicon[e], e) for form in {bare, *forms} if form[:LEAST_PREFIX] in self.beginnings
                for e in entries(form) if e in self.lexicon]
        found = (max(hits)[1], max(hits)[0]) if hits else None
        if len(self.found) >= CACHED_WORDS:
            self.found.clear()
        if len(token) < 64:
            self.found[token] = found
        return found

    def features(self, text: str) -> tuple[float, float, float]:
        """1, the strongest weight, and the sum of the weights of all distinct entries, damped."""
        text = text.lower()
        tokens = set(text.split())
        for stretch in SPACED_OUT.findall(text):
            tokens.update(self.characters.restore_spaced(stretch))
        found = self.found
        hits = {found[t] if t in found else self.look_up(t) for t in tokens} - {None}
        weights = [w for _, w in hits]
        return 1.0, max(weights, default=0.0), math.log1p(sum(weights))

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.array([self.features(t) for t in texts]).reshape(-1, 3) @ self.curve))


def telling(texts: dict[int, list[str]], members: Callable[[str], set[str]], least: int) -> dict[str, float]:
    """Members that toxic texts have far more often than others, with their log-odds.

    The log-odds are lowered by twice their standard error, so chance finds stay out.
    """
    toxic_texts, clean_texts = (Counter(e for t in texts[label] for e in members(t)) for label in (1, 0))
    n, found = {label: len(texts[label]) for label in (0, 1)}, {}
    for entry, toxic in toxic_texts.items():
        clean = clean_texts[entry]
        if entry and toxic >= least:
            odds = math.log((toxic + 0.5) / (n[1] - toxic + 0.5)) - math.log((clean + 0.5) / (n[0] - clean + 0.5))
            weight = odds - 2 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
            if weight > 0.5:
                found[entry] = weight
    return found


def learn_lexicon(texts: dict[int, list[str]], least: int = 4) -> dict[str, float]:
    """Telling words, then telling beginnings of the words that are not telling by themselves."""
    words = lambda text: {w.strip(SIGNS) for w in text.lower().split()}
    whole = telling(texts, words, least)
    strong = {w for w, weight in whole.items() if weight > 2}
    return whole | telling(texts, lambda t: {e for w in words(t) - strong for e in entries(w) if e != w}, least)


def one_of_each(texts: list[str]) -> list[str]:
    """Texts without near copies: of those with the same smallest hash of a word pair, the first."""
    kept = {}
    for text in texts:
        words = text.split()
        kept.setdefault(min(map(_pair_hash, words, words[1:]), default=text), text)
    return list(kept.values())


def _pair_hash(a: str, b: str) -> int:
    return int.from_bytes(f"{a} {b}".encode(), "little") * 0x9E3779B97F4A7C15 % 0xFFFFFFFFFFFFFFC5


def fit(texts: dict[int, list[str]], clean_share: float) -> ToxicityModel:
    """Learn the lexicon from two thirds of the texts and the curve from the rest.

    ``clean_share`` is the share of label 0 among all labelled texts, by which
    the curve is weighted.  A text without any lexicon entry is never called
    toxic, so a model that has seen few texts or none keeps them all.
    """
    texts = {label: one_of_each(texts.get(label, [])) for label in (0, 1)}
    part = lambda keep: {label: [t for i, t in enumerate(texts[label]) if keep(i % 3)] for label in texts}
    words = Counter(w for own in texts.values() for t in own for w in t.lower().split() if w.isalpha())
    model = ToxicityModel(CharacterModel(words), learn_lexicon(part(lambda i: i)), np.zeros(3))
    held = part(lambda i: not i)
    x = np.array([model.features(t) for label in (0, 1) for t in held[label]]).reshape(-1, 3)
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    share = np.array([clean_share, 1 - clean_share])
    weight = share[y.astype(int)] / np.maximum([len(held[0]), len(held[1])], 1)[y.astype(int)]
    curve = np.zeros(3)
    for _ in range(50):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (weight * (p - y)) + 1e-4 * curve
        curve -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-4 * np.eye(3), slope)
    model.curve = curve if len(y) else np.array([-5.0, 0.0, 0.0])
    model.curve[0] = min(model.curve[0], -0.1)
    model.found.clear()
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          documents: int = 7200) -> ToxicityModel:
    """Fit a model on about ``documents`` labelled documents, half of them toxic if there are enough.

    ``labels`` holds 1 for toxic and 0 for other documents; other labels and
    rows without a document are ignored.
    """
    marks = labels.where(labels[label].isin(0, 1)).select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
    share = marks.groupBy("label").count().collect()
    total = sum(r["count"] for r in share)
    clean = next((r["count"] for r in share if r["label"] == 0), 0) / max(total, 1)
    return fit(labelled_texts(docs.select(docs[key].alias("key"), docs[text].alias("text")), marks, documents), clean)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: ``key``, ``score`` and ``predicted`` (1 from 0.5 on).

    A null text counts as empty and scores like any text without a lexicon
    entry.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                score = shared.value.score(t or "" for t in rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    ["key", "score", "predicted"])

    return (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(run, f"key {kind}, score double, predicted int").withColumnRenamed("key", key))


def keep_clean(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, text, lambda texts: shared.value.score(texts) < 0.5)
