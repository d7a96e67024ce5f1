"""Texts too short for an estimate and texts without letters, made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import fingerprints, language_id


def test_short_texts_within_longer_ones(spark):
    """Short texts give a right estimate or none, and merging equals a fingerprint of both texts' shingles."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        short = " ".join(f"w{x}" for x in rng.integers(0, 10**6, 5))
        rows.append((i, short, short + " " + " ".join(f"v{x}" for x in rng.integers(0, 10**6, 100))))
    a, b = (fingerprints.fingerprint(F.col(c)) for c in ("short", "long"))
    found = spark.createDataFrame(rows, "id long, short string, long string").select(
        fingerprints.containment(a, b).alias("within"), (fingerprints.merged(a, b) == b).alias("same"), F.size(b).alias("n")).collect()
    assert {r["within"] for r in found} == {None, 1.0}
    assert all(r["same"] for r in found if r["n"] > 1)


def test_likeness_is_near_the_share_of_common_shingles(spark):
    rng = np.random.default_rng(9)
    rows, want = [], []
    for i in range(20):
        words = [f"w{x}" for x in rng.integers(0, 10**6, 6000)]
        cut = int(rng.integers(1, 6000))
        other = words[:cut] + [f"v{x}" for x in rng.integers(0, 10**6, 6000 - cut)]
        sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in (words, other)]
        want.append(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
        rows.append((i, " ".join(words), " ".join(other)))
    a, b = (fingerprints.fingerprint(F.col(c)) for c in ("a", "b"))
    got = spark.createDataFrame(rows, "id long, a string, b string").orderBy("id").select(fingerprints.likeness(a, b)).collect()
    assert [r[0] for r in got] == pytest.approx(want, abs=0.08)


def test_marks_without_letters_have_no_language():
    models = language_id.fit({"en": ["the ship sailed home"] * 12, "de": ["das Schiff fuhr heim"] * 12})
    found = [f[0] for f in models.identify(["́́ ̂", "12 ́!", "the é", "das Schiff", ""])]
    assert found == ["und", "und", "en", "de", "und"]


def test_probabilities_equal_a_plain_kneser_ney_model():
    """Every letter's probability against dictionaries of counts."""
    texts = {"en": ["the old ship", "an old hat", "the sea"] * 4, "de": ["das alte Schiff", "die See"] * 6}
    models = language_id.fit(texts)
    kept = {x: [t.lower() for i, t in enumerate(ts) if i % language_id.HELD_BACK] for x, ts in texts.items()}
    alphabet = len({c for ts in kept.values() for t in ts for c in t}) + 1

    def padded(text):
        return [("\0" * 3 + w + " ") for w in text.split()]

    def plain(language):
        grams = [[] for _ in range(5)]
        for n in range(1, 5):
            for t in kept[language]:
                for w in padded(t):
                    grams[n] += [w[i - n + 1:i + 1] for i in range(3, len(w))]
        counts = {4: {g: grams[4].count(g) for g in grams[4]}}
        for n in (3, 2, 1):
            counts[n] = {g: len({x for x in counts[n + 1] if x[1:] == g}) for g in grams[n]}

        def chance(gram):
            if not gram:
                return 1 / alphabet
            n, before = len(gram), gram[:-1]
            same = [c for g, c in counts[n].items() if g[:-1] == before]
            if not same:
                return chance(gram[1:])
            d = language_id.DISCOUNT
            return max(counts[n].get(gram, 0) - d, 0) / sum(same) + d * len(same) / sum(same) * chance(gram[1:])
        return chance

    for i, language in enumerate(models.languages):
        chance = plain(language)
        for text in ("the old sea", "das Schiff", "hat"):
            want = sum(np.log(chance(w[j - 3:j + 1])) for w in padded(text.lower()) for j in range(3, len(w)))
            assert models.score([text])[0][0, i] == pytest.approx(want, rel=1e-4)
