"""Log-probabilities of whole texts under a neural word model.

Words are predicted in two steps.  A log-bilinear network predicts the word's
class from the classes of the two words before it; the most frequent words are
classes of their own, and the others fall into classes by their ending.  Inside
its class a word is predicted by a second product, of its own vector with that
of the class before it, on top of its frequency.  Every word seen ``LEAST``
times in training has a vector, so their number grows with the training text.
Both steps are trained in numpy by noise-contrastive estimation, and both are
normalised: over all classes, and over all training words of a class with one
more place for words never seen.

Counts cover every training document.  Words are dealt by ranges of their hashes,
and each range counts, fits and keeps its own words.  Documents are dealt into
chunks of bounded size; each chunk asks for its distinct words once and is scored
with the answers, so the vocabulary is never in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm.arrow_text import hash_words, mix64, row_slices

FREQUENT, ENDINGS = 64, 32
END, START = FREQUENT + ENDINGS, FREQUENT + ENDINGS + 1  # classes after those of words
CLASSES = START + 1
WIDTH = 24
LEAST = 8  # times a word is seen before it has a vector
CHUNK_BYTES = 16 << 20
PIECE_WORDS = 3_000_000  # words counted together by one task
NOISE = 10.0  # noise words for each real one


def word_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes whose last bits name the class of the word's ending, and where each row starts."""
    words, bounds, last = hash_words(rows.column("text"))
    ending = mix64(last.astype(np.uint64)) % np.uint64(ENDINGS)
    return (words & ~np.uint64(ENDINGS - 1)) | ending, bounds


def by_part(words: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Sorted ``words`` and columns beside them, one row for each range of hashes that occurs."""
    part = ((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    found, starts = np.unique(part, return_index=True)
    packed = {name: [x.tobytes() for x in np.split(values, starts[1:])][:len(found)] for name, values in
              {"words": words, **columns}.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(found.astype(np.int64)),
                                       **{name: pa.array(x, pa.binary()) for name, x in packed.items()}})


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Word keys and row starts of all texts, a few million words at a time."""
    held, n = [], 0
    for batch in batches:
        for rows in row_slices(batch, "text"):
            held.append(word_keys(rows))
            n += len(held[-1][0])
            if n >= PIECE_WORDS:
                yield held
                held, n = [], 0
    if held:
        yield held


def count_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of the training texts with their counts, by ranges of hashes."""
    for held in pieces(batches):
        words, counts = np.unique(np.concatenate([keys for keys, _ in held]), return_counts=True)
        yield by_part(words, parts, counts=counts.astype("<u4"))


KNOWN = ("part long, words binary, counts binary, tokens array<long>, types array<long>, "
         "frequent array<struct<word: long, count: long>>")


def unpacked(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def sum_words(table: pa.Table) -> pa.Table:
    """The words of one range of hashes with their total counts, and sums by ending."""
    words, place = np.unique(unpacked(table, "words", "<u8"), return_inverse=True)
    total = np.bincount(place, unpacked(table, "counts", "<u4")).astype(np.int64)
    ending = (words % np.uint64(ENDINGS)).astype(np.int64)
    top = np.lexsort([words, -total])[:FREQUENT]
    sums = (np.bincount(ending, total, ENDINGS).astype(np.int64), np.bincount(ending, minlength=ENDINGS))
    return pa.table({
        "part": table.column("part")[:1], "words": pa.array([words.tobytes()], pa.binary()),
        "counts": pa.array([total.tobytes()], pa.binary()),
        **{name: pa.array([x], pa.list_(pa.int64())) for name, x in zip(("tokens", "types"), sums)},
        "frequent": pa.array([[{"word": int(w), "count": int(c)} for w, c in zip(words[top].view(np.int64), total[top])]],
                             pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64())])))})


def classes(keys: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word and of an end after each row, and whether it is a frequent word.

    ``frequent`` holds the sorted hashes of the frequent words.
    """
    own = FREQUENT + (keys % np.uint64(ENDINGS)).astype(np.int64)
    at = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
    hit = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
    own = np.where(hit, at, own)
    return np.insert(own, bounds[1:], END), np.insert(hit, bounds[1:], False)


def histories(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for the two classes before every word; texts begin with two starts."""
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    before = np.concatenate([[START], own])[:-1]
    before[starts] = START
    earlier = np.concatenate([[START], before])[:-1]
    earlier[starts] = START
    return earlier * CLASSES + before


def count_classes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each class follows each two others, one row for each three that occur."""
    cube = np.zeros(CLASSES**3, np.int64)
    for batch in batches:
        for rows in row_slices(batch, "text"):
            keys, bounds = word_keys(rows)
            own, _ = classes(keys, bounds, frequent)
            codes, n = np.unique(histories(own, bounds) * CLASSES + own, return_counts=True)
            cube[codes] += n
    codes = np.flatnonzero(cube)
    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(cube[codes])], ["code", "n"])


def train_network(counts: np.ndarray, steps: int = 400, rate: float = 0.03) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of every class after every two others, and the vectors of the class before.

    ``counts`` has one entry for each three classes.  Each history's vector is
    the sum of its two words' vectors for their places, and a class scores by
    its product with that vector and a bias.  Training tells observed classes
    from ``NOISE`` times as many drawn from their overall frequency; instead of
    drawing, every class is weighted by how often it would be drawn.
    """
    seen = counts.reshape(CLASSES**2, CLASSES).astype(np.float32)
    used = np.flatnonzero(seen.sum(axis=1))
    data = seen[used] / max(seen.sum(), 1)
    frequency = (seen.sum(axis=0) + 1) / (seen.sum() + CLASSES)
    drawn = NOISE * data.sum(axis=1, keepdims=True) * frequency
    offset = np.log(NOISE * frequency)
    rng = np.random.default_rng(3)
    first, second, target = (rng.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(3))
    parameters = [first, second, target, np.log(frequency).astype(np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    one, two = used // CLASSES, used % CLASSES
    place_one, place_two = (np.eye(CLASSES, dtype=np.float32)[:, x] for x in (one, two))
    for step in range(1, steps + 1):
        hidden = first[one] + second[two]
        real = 1 / (1 + np.exp(offset - (hidden @ target.T + parameters[3])))  # chance that a class was observed
        slope = (data + drawn) * real - data
        back = slope @ target
        for p, (m, v), g in zip(parameters, moments, (place_one @ back, place_two @ back, slope.T @ hidden, slope.sum(axis=0))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    everything = np.arange(CLASSES**2)
    scores = (first[everything // CLASSES] + second[everything % CLASSES]) @ target.T + parameters[3]
    scores[:, START] = -np.inf  # never predicted
    top = scores.max(axis=1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))).astype(np.float32), second


def count_contexts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """How often each word of a shared class follows each class, by ranges of hashes."""
    for held in pieces(batches):
        words, before = [], []
        for keys, bounds in held:
            own, _ = classes(keys, bounds, frequent)
            last = histories(own, bounds) % CLASSES
            shared = own[own != END] >= FREQUENT
            words.append(keys[shared])
            before.append(last[own != END][shared])
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        codes, counts = np.unique(place * CLASSES + np.concatenate(before), return_counts=True)
        yield by_part(distinct[codes // CLASSES], parts, before=(codes % CLASSES).astype(np.uint8), counts=counts.astype("<u4"))


def fit_vectors(seen: np.ndarray, expected: np.ndarray, contexts: np.ndarray, steps: int = 8) -> np.ndarray:
    """A vector for each word whose product with a context's vector tells how much more often it occurs there.

    ``seen`` has the counts of each word after each context, and ``expected``
    what they would be if contexts did not matter.  Training tells the
    observed words from ``NOISE`` times as many drawn by frequency inside the class;
    each word's vector is found on its own, by Newton steps for all words at once.
    """
    width = contexts.shape[1]
    squares = (contexts[:, :, None] * contexts[:, None, :]).reshape(len(contexts), -1)
    vectors = np.zeros((len(seen), width))
    for _ in range(steps):
        real = 1 / (1 + NOISE * np.exp(-np.clip(vectors @ contexts.T, -20, 20)))  # chance that a word was observed
        slope = (seen * (1 - real) - NOISE * expected * real) @ contexts - vectors
        curve = ((seen + NOISE * expected) * real * (1 - real)) @ squares
        step = np.linalg.solve(curve.reshape(-1, width, width) + np.eye(width), slope[:, :, None])[:, :, 0]
        # No step changes a word's chance after any context by more than a factor of about three.
        vectors += step / np.maximum(np.abs(step @ contexts.T).max(axis=1, keepdims=True), 1)
    return vectors


def fit_part(known: pa.Table, found: pa.Table, following: np.ndarray, contexts: np.ndarray, frequent: np.ndarray) -> pa.Table:
    """Vectors of one range of words, and their summed weights by ending and context.

    ``following`` counts how often each ending follows each class.
    """
    words, counts = (unpacked(known, c, k) for c, k in (("words", "<u8"), ("counts", "<i8")))
    ending = (words % np.uint64(ENDINGS)).astype(np.int64)
    vectors = np.zeros((len(words), WIDTH), np.float16)
    shared = ~np.isin(words, frequent)
    fitted = np.flatnonzero(shared & (counts >= LEAST))
    place = np.full(len(words), -1)
    place[fitted] = np.arange(len(fitted))
    row = place[np.searchsorted(words, unpacked(found, "words", "<u8"))]
    before, times = unpacked(found, "before", "u1"), unpacked(found, "counts", "<u4")
    order = np.argsort(row, kind="stable")
    row, before, times = row[order], before[order], times[order]
    share = following / np.maximum(following.sum(axis=0), 1)  # of each context among all that an ending follows
    weights = np.zeros((ENDINGS, CLASSES))
    for a in range(0, len(fitted), 4096):
        some = fitted[a:a + 4096]
        i, j = np.searchsorted(row, [a, a + len(some)])
        seen = np.bincount((row[i:j] - a) * CLASSES + before[i:j], times[i:j], len(some) * CLASSES).reshape(-1, CLASSES)
        vectors[some] = fit_vectors(seen, share.T[ending[some]] * counts[some, None], contexts)
    for a in range(0, len(words), 65536):
        own = np.arange(a, min(a + 65536, len(words)))[shared[a:a + 65536]]
        weight = (counts[own, None] + 1) * np.exp(vectors[own].astype(np.float64) @ contexts.T)
        np.add.at(weights, ending[own], weight)
    return pa.table({"part": known.column("part")[:1], "words": known.column("words")[:1], "counts": known.column("counts")[:1],
                     "vectors": pa.array([vectors.tobytes()], pa.binary()), "fitted": pa.array([len(fitted)], pa.int64()),
                     "weights": pa.array([weights.ravel()], pa.list_(pa.float64()))})


def chunk_words(table: pa.Table) -> np.ndarray:
    """The distinct words of a chunk, in order."""
    words = [np.zeros(0, np.uint64)]
    for batch in table.to_batches():
        words += [np.unique(word_keys(rows)[0]) for rows in row_slices(batch, "text")]
    return np.unique(np.concatenate(words))


def ask(table: pa.Table, parts: int) -> pa.Table:
    """The distinct words of a chunk, by ranges of hashes."""
    asked = pa.Table.from_batches([by_part(chunk_words(table), parts)])
    return asked.append_column("chunk", pa.array([table.column("chunk")[0].as_py()] * asked.num_rows, pa.int64()))


def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Counts of the words that each chunk asked about, 0 for those not known, and the vectors of those that have one."""
    words, counts = (unpacked(model, c, k) for c, k in (("words", "<u8"), ("counts", "<i8")))
    vectors = unpacked(model, "vectors", "<f2").reshape(-1, WIDTH)
    out: tuple[list[bytes], list[bytes]] = ([], [])
    for wanted in asked.column("words").to_pylist():
        wanted = np.frombuffer(wanted, "<u8")
        at = np.minimum(np.searchsorted(words, wanted), max(len(words) - 1, 0))
        n = np.where(words[at] == wanted, counts[at], 0) if len(words) else np.zeros(len(wanted), np.int64)
        out[0].append(n.tobytes())
        out[1].append(vectors[at[n >= LEAST]].tobytes())
    return pa.table({"chunk": asked.column("chunk"), "part": asked.column("part"),
                     "counts": pa.array(out[0], pa.binary()), "vectors": pa.array(out[1], pa.binary())})


class WordModel:
    """A trained model: one table of words by ranges of hashes, and what all of them share."""

    def __init__(self, rows: DataFrame):
        """Learn from ``text`` in all ``rows``."""
        size, self.ends = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
        self.parts = parts = size // (CHUNK_BYTES * 2) + 1
        known = (rows.select("text").mapInArrow(lambda b: count_words(b, parts), "part long, words binary, counts binary")
                 .groupBy("part").applyInArrow(sum_words, KNOWN).checkpoint())
        sums = known.select(F.posexplode(F.arrays_zip("tokens", "types")).alias("ending", "n")) \
            .groupBy("ending").agg(F.sum("n.tokens").alias("tokens"), F.sum("n.types").alias("types")).collect()
        self.tokens = sum(r["tokens"] for r in sums) + self.ends
        self.types = sum(r["types"] for r in sums) + bool(self.ends)
        top = known.select(F.inline("frequent")).orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
        self.frequent = frequent = np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))

        # One row for each three classes at most.
        cube = (rows.select("text").mapInArrow(lambda b: count_classes(b, frequent), "code long, n long")
                .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros(CLASSES**3, np.int64)
        counts[cube.column("code").to_numpy()] = cube.column("n").to_numpy()
        self.classes, contexts = train_network(counts)
        self.contexts = contexts = contexts.astype(np.float64) / np.sqrt((contexts**2).sum(axis=1).mean())
        following = counts.reshape(CLASSES, CLASSES, CLASSES).sum(axis=0)[:, FREQUENT:END]

        found = rows.select("text").mapInArrow(lambda b: count_contexts(b, frequent, parts),
                                               "part long, words binary, before binary, counts binary")
        self.words = (known.select(*[F.col(c).alias(c) for c in ("part", "words", "counts")]).groupBy("part").cogroup(found.groupBy("part"))
                      .applyInArrow(lambda k, f: fit_part(k, f, following, contexts, frequent),
                                    "part long, words binary, counts binary, vectors binary, fitted long, weights array<double>")
                      .checkpoint())
        weights = np.ones(ENDINGS * CLASSES)  # one place in each class for words never seen
        for r in self.words.select(F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(F.sum("weight").alias("weight")).collect():
            weights[r["at"]] += r["weight"]
        self.weights = weights.reshape(ENDINGS, CLASSES)

    def vectors(self) -> int:
        """How many words have a vector of their own, the most frequent included."""
        return len(self.frequent) + (self.words.agg(F.sum("fitted")).first()[0] or 0)


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every whole text, learning from the documents for which ``learn`` holds.

    Words are runs of characters other than blanks and control characters 9 to
    13, with A-Z lower-cased; each text ends with one more token.  Returns
    ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (all training tokens), ``base_score`` (add-one word
    frequencies) and ``score`` (the model).  A null text counts as empty and
    holds just its end.  Other columns are ignored.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    model = WordModel(rows.where("learn"))
    chunks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    dealt = rows.select("key", "text", F.pmod(F.xxhash64("key", "text"), F.lit(chunks)).alias("chunk"))
    parts = model.parts
    answers = (dealt.groupBy("chunk").applyInArrow(lambda t: ask(t, parts), "part long, words binary, chunk long")
               .groupBy("part").cogroup(model.words.groupBy("part"))
               .applyInArrow(answer, "chunk long, part long, counts binary, vectors binary"))
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.classes / np.float32(np.log(10)), np.log10(model.weights), model.contexts / np.log(10)))
    frequent, ends, everything, places = model.frequent, model.ends, model.tokens, model.tokens + model.types + 1

    def score(texts: pa.Table, answered: pa.Table) -> pa.Table:
        after, inside, contexts = shared.value
        answered = answered.sort_by("part")  # then answers follow the order of the words
        words, times = chunk_words(texts), unpacked(answered, "counts", "<i8")
        vectors = np.concatenate([np.zeros((1, WIDTH), np.float16), unpacked(answered, "vectors", "<f2").reshape(-1, WIDTH)])
        own_vector = np.where(times >= LEAST, np.cumsum(times >= LEAST), 0)
        out = []
        for batch in texts.to_batches():
            for rows in row_slices(batch, "text"):
                keys, bounds = word_keys(rows)
                own, hit = classes(keys, bounds, frequent)
                place = np.insert(np.searchsorted(words, keys), bounds[1:], 0)
                n = np.where(own == END, ends, times[place] if len(times) else 0)
                history = histories(own, bounds)
                logs = after[history, own].astype(np.float64)
                rare = np.flatnonzero(~hit & (own != END))
                before = history[rare] % CLASSES
                logs[rare] += np.log10(n[rare] + 1) - inside[own[rare] - FREQUENT, before]
                logs[rare] += np.einsum("ij,ij->i", vectors[own_vector[place[rare]]].astype(np.float64), contexts[before])
                base = np.log10(n + 1) - np.log10(places)
                starts = bounds[:-1] + np.arange(rows.num_rows)
                out.append(pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(np.diff(bounds) + 1), pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
                     pa.array([everything] * rows.num_rows, pa.int64()), pa.array(np.add.reduceat(base, starts)),
                     pa.array(np.add.reduceat(logs, starts))],
                    ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out)

    kind = docs.schema[key].dataType.simpleString()
    return (dealt.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(score, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("key", key))
