"""Language, toxicity and word models on held-out texts; near-duplicates against comparing all pairs."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import embedding_dedup, frequent, language_id, language_model, minhash, toxicity
from starforge.llm.components import connected_components
from starforge.llm.samples import fold


@pytest.fixture(scope="module")
def table(spark):
    return lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4), (4, 5)]
    random.Random(1).shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    ids = {i for a, b in links for i in (a, b) if a != b}
    assert {r.id: r.component for r in rows if r.id != r.component} == \
        {i: c for i, c in smallest_reachable(ids, [x for x in links if x[0] != x[1]]).items() if i != c}


def test_components_around_hubs(spark, monkeypatch):
    """Two hubs hold most links; only one of them is among the most frequent ids."""
    monkeypatch.setattr(frequent, "FREQUENT_KEYS", 1)
    links = [(5000, i) for i in range(1000, 3000)] + [(4999, i) for i in range(3000, 4000)] + [(1, 4000), (2, 1), (2999, 2)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({i for x in links for i in x}, links)
    assert all(found.get(i, i) == c for i, c in want.items())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    # Texts made up for the test: groups of edited copies around the threshold, exact copies and odd rows.
    rng = random.Random(size)
    texts = [None, "", " \t", "Solo", "solo", "two words", "Two\nwords"]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(copy))
    sets = {}
    for i, text in enumerate(texts):
        w = words(text)
        sets[i * 2] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    df = spark.createDataFrame([(i * 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    rows = minhash.near_duplicates(df, words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert minhash.near_duplicates(df.where("false"), words=size).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    # Vectors made up for the test: noisy copies, exact copies, scaled copies and unusable ones.
    rng = np.random.default_rng(4)
    rows = []
    for group in range(40):
        base = rng.normal(size=16)
        for _ in range(10):
            rows.append((len(rows), (base + rng.normal(size=16) * rng.choice([0, 0.1, 0.2])).tolist(), group % 3))
    nan, inf = float("nan"), float("inf")
    rows += [(len(rows) + i, v, label) for i, (v, label) in enumerate(
        [(None, 1), ([], 1), ([0.0] * 16, 1), ([0.0] * 16, 1), ([nan] * 16, 1), ([nan] * 16, 1), ([inf] * 16, 1), ([None] * 16, 1),
         (rows[0][1], None), (rows[0][1], None), ((np.array(rows[0][1]) * 3).tolist(), 0), ([1.0, 2.0], 0), ([1.0, 2.0], 0)])]
    usable = [(i, np.array(v), label) for i, v, label in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [(i, j) for (i, v, a), (j, w, b) in combinations(usable, 2)
             if a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
    n, expected = Counter(i for link in links for i in link), smallest_reachable([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("key", F.lit(0))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert found == {r[0]: (n[r[0]], expected[r[0]], expected[r[0]] == r[0]) for r in rows}
    assert embedding_dedup.near_duplicate_vectors(df.where("false")).count() == 0


def test_languages_of_held_out_texts(spark, table):
    docs, held = table("documents"), fold(F.col("doc_id"), 4) == 2
    models = language_id.train(docs.where(~held))
    found = language_id.identify_languages(docs.where(held), models).join(docs.select("doc_id", "lang"), "doc_id")
    right, n, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"),
                                   F.sum(F.col("rejected").cast("int"))).first()
    assert right > 0.97 and n > 200 and rejected == 0
    for grams, context in zip(models.logs, models.contexts):
        assert np.exp(grams).max() <= 1 and len(context)
    # Made up for the test: no letters, and letters of no language.
    odd = models.identify(["", "12 !?", "xqzj wvkq pfgh zzxq kjqw vvxz qqpt jjxq"])
    assert [o[0] for o in odd[:2]] == ["und", "und"] and all(o[3] for o in odd)
    nothing = language_id.fit({}).identify(["text", ""])
    assert [(x[0], bool(x[3])) for x in nothing] == [("und", False), ("und", True)]


def test_whole_foreign_texts_are_rejected_and_foreign_passages_are_not(table):
    texts = {}
    for r in table("documents").where("length(text) > 300").select("lang", "text").orderBy("doc_id").collect():
        texts.setdefault(r.lang, []).append(r.text)
    held = {language: own[::4] for language, own in texts.items()}
    learn = {language: [t for i, t in enumerate(own) if i % 4] for language, own in texts.items()}
    foreign = ["Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza. ",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto. "]
    models = language_id.fit(learn)
    assert all(found[3] for n in (1, 2, 5, 15) for found in models.identify([t * n for t in foreign]))
    for language, own in held.items():
        half = [t[:len(t) // 2] + " " + (foreign[i % 2] * 200)[:len(t) // 2] for i, t in enumerate(own)]
        assert np.mean([found[3] for found in models.identify(own + half)]) < 0.02
        others = language_id.fit({x: t for x, t in learn.items() if x != language})
        assert np.mean([found[3] for found in others.identify(own)]) > 0.85


def test_toxicity_of_held_out_and_disguised_texts(spark, table):
    docs, labels = table("documents"), table("labels")
    held = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, labels.where(~held))
    rows = toxicity.score_toxicity(docs, model).join(labels.where(held), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.9
    assert not any(r.predicted for r in rows if r.toxic == 0)
    # Insults in disguise, made up for the test.
    plain, *others = model.score(["you idiot of the and", "you 1d1ot of the and", "you i.d.i.o.t of the and", "you i d i o t of the and",
                                  "you idiiiiot of the and"])
    assert plain > 0.5 and min(others) == pytest.approx(plain, abs=0.05)
    assert toxicity.fit({}, 0.0).score(["anything", ""]).max() < 0.5


@pytest.fixture(scope="module")
def insults():
    # A small vocabulary and lexicon, made up for the test.
    known = Counter("you are a an the this what of and is it no one but all hello butter letter".split() * 50)
    lexicon = dict.fromkeys(["idiot", "moron", "worthless"], 4.0)
    return toxicity.ToxicityModel(toxicity.CharacterModel(known + Counter({w: 50 for w in lexicon})), lexicon, np.array([-5.0, 1, 2]))


@pytest.mark.parametrize("text, found", [
    ("you are a i d i o t and", 1), ("an i d i o t m o r o n", 2), ("what a m o r o n.", 1), ("(i d i o t), you", 1),
    ("y o u a r e a n i d i o t !", 1), ("i d i o t ! y o u", 1), ("w 0 r t h l e s s", 1), ("m\no\nr\no\nn", 1),
    ("i t i s a l l o f i t", 0), ("- - - | | | 1 2 3", 0)])
def test_insults_in_stretches_of_single_letters(insults, text, found):
    # Insults in disguise, made up for the test.
    assert insults.features(text)[2] == pytest.approx(math.log1p(4.0 * found))


@pytest.mark.parametrize("text, found", [
    ("you idiiot", 1), ("moronn", 1), ("an iidiot", 1), ("mmoorroonn", 1), ("worthlesss", 1), ("worthless", 1), ("wworthless!", 1),
    ("hello all of the butter", 0)])
def test_insults_with_repeated_letters(insults, text, found):
    # Misspelt insults, made up for the test.
    assert insults.features(text)[2] == pytest.approx(math.log1p(4.0 * found))


def test_word_model_counts_and_improves_on_frequencies(spark, table):
    docs = table("documents").select("doc_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "neverseenword")], "doc_id long, text string"))
    held = fold(F.col("doc_id"), 7) == 2
    rows = language_model.score_documents(docs, ~held).join(docs.select("doc_id", "text", held.alias("held")), "doc_id").collect()
    tokens = {r.doc_id: [*words(r.text), None] for r in rows}
    counts = Counter(w for r in rows if not r.held for w in tokens[r.doc_id])
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
    assert sum(r.score for r in rows if r.held) > 0.98 * sum(r.base_score for r in rows if r.held)
    assert language_model.score_documents(docs.where("false"), F.lit(True)).count() == 0


def test_classes_after_a_history_have_probabilities_that_sum_to_one():
    counts = np.random.default_rng(1).poisson(0.01, language_model.CLASSES**3)
    logs, _ = language_model.train_network(counts, steps=5)
    assert np.exp(logs).sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_words_of_a_class_have_probabilities_that_sum_to_one(spark):
    """The score of one more word after each start, over all words and one unseen, adds up to the word's share."""
    rng = np.random.default_rng(5)
    known = [f"w{i}" for i in range(120)]
    chance = 1 / np.arange(1, 121)
    texts = [" ".join(rng.choice(known, 12, p=chance / chance.sum())) for _ in range(600)]
    tries = ["", *known, *[f"unseen{i}{a}{b}" for i, (a, b) in enumerate((a, b) for a in "abcdefghijklmnop0123456789" for b in "0123456789qrstuvw")]]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(1000 + i, f"w0 {t}", False) for i, t in enumerate(tries)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    model = language_model.WordModel(docs.where("learn"))
    after, first = np.exp(model.classes), language_model.START * language_model.CLASSES

    def key(word):
        keys, bounds = language_model.word_keys(pa.record_batch({"text": [word]}))
        return language_model.classes(keys, bounds, model.frequent)[0][0], int(keys[0])

    scores = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("learn")).where("doc_id >= 1000").collect()}
    start, _ = key("w0")
    total, unseen = 0.0, set()
    for i, word in enumerate(tries[1:], 1):
        own, _ = key(word)
        end = after[start * language_model.CLASSES + own, language_model.END]
        if word in known or own not in unseen:
            total += 10 ** scores[1000 + i] / after[first + language_model.START, start] / end
        if word not in known:
            unseen.add(own)
    assert len(unseen) == language_model.ENDINGS
    total += after[(language_model.START) * language_model.CLASSES + start, language_model.END]
    assert total == pytest.approx(1, abs=2e-3)


def test_vectors_grow_with_the_training_text(spark, table):
    """More training text gives more words with vectors and a larger gain over word frequencies on held-out texts."""
    docs = table("documents").select("doc_id", "text")
    held = fold(F.col("doc_id"), 7) == 2
    found = []
    for share in (8, 1):
        learn = ~held & (F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
        scores = language_model.score_documents(docs, learn).where(held).agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
        found.append((language_model.WordModel(docs.where(learn)).vectors(), scores[0] / scores[1]))
    assert found[1][0] > 2 * found[0][0] and found[1][1] > found[0][1]


@pytest.mark.parametrize("block, size", [(3, 4 << 20), (8, 4 << 20), (200, 400)])
def test_small_blocks_find_the_same_links(spark, monkeypatch, block, size):
    monkeypatch.setattr(minhash, "BLOCK", block)
    monkeypatch.setattr(minhash, "BLOCK_BYTES", size)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    test_near_duplicates_equal_all_pairs(spark, 2)
    test_near_vectors_equal_all_pairs(spark)
