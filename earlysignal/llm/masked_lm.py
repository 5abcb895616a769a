"""Score documents by masked pseudo-likelihood: how well each word fits between its neighbours.

The probability of a word between its neighbours has two factors. The first is
that of its class, given the classes on both sides: the most frequent words are
classes of their own, all others fall into classes of endings. How often each
class stands between each pair of neighbours is counted over the whole corpus,
and a small network is trained on these counts in numpy; they are all that its
likelihood depends on, so every word of every document counts in every step.
The second factor is the word's share of its class, from the counts of all
words of the corpus. Those stay a Spark table, as there are ever more of them.
A document's score is the sum of the logarithms.

Defined cases: a null or blank text has no words, a sum of 0 and no mean. The
first and last word have the text's edge as a neighbour. A word that the corpus
lacks counts as one seen less than once. Rows repeat as they come; input columns
other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.components import stored
from earlysignal.llm.rolling import Prefix, mix
from earlysignal.llm.textbytes import lower_ascii, steps, word_spans

#: Word classes: the edge of a text, frequent words, and endings of all other words.
CLASSES, ENDINGS = 128, 32
FREQUENT = CLASSES - ENDINGS - 1
EDGE = 0
#: Units of the hidden layer, and passes over all counts in training.
HIDDEN, PASSES = 32, 200


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, class of the ending, first word of each text) of the lower-cased words."""
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    hashes = Prefix(mix(data.astype(np.uint64) + np.uint64(1))).stretches(starts, ends)
    endings = mix(data[ends - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(starts, ends - 2)] + np.uint64(1)) % np.uint64(ENDINGS)
    return hashes.view(np.int64), endings.astype(np.int64), first


def _classes(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every word with an edge before and after each text, and the place of each text's first edge."""
    hashes, endings, first = _words(data, offsets)
    at = np.searchsorted(frequent, hashes).clip(max=max(0, len(frequent) - 1))
    known = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), np.bool_)
    words = np.where(known, 1 + at, 1 + FREQUENT + endings)
    begins = first + 2 * np.arange(len(first))
    out = np.full(begins[-1], EDGE)
    out[np.arange(len(words)) + 2 * np.repeat(np.arange(len(first) - 1), np.diff(first)) + 1] = words
    return out, begins


def _neighbourhoods(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words, and left, right and own class of each as one number."""
    at = np.flatnonzero(classes != EDGE)
    return at, (classes[at - 1] * CLASSES + classes[at + 1]) * CLASSES + classes[at]


@dataclass
class MaskedModel:
    """``frequent`` has the sorted hashes of the frequent words; the network's answers are tabulated, as there are few classes.

    ``words`` has the logarithm of every other word's share of its class, and ``unseen`` that of a new word by class.
    """

    frequent: np.ndarray
    log_probability: np.ndarray
    losses: list[float]
    words: DataFrame
    unseen: dict[int, float]


def fit_network(counts: np.ndarray, hidden: int = HIDDEN, passes: int = PASSES, rate: float = 0.03, seed: int = 5) -> tuple[np.ndarray, list[float]]:
    """Log-probabilities (left, right, own class) of a network fitted to ``counts`` of the same shape, and the mean loss of each pass."""
    size, random = counts.shape[0], np.random.default_rng(seed)
    seen = np.flatnonzero(counts.reshape(size * size, size).sum(axis=1))
    left, right = np.divmod(seen, size)
    target = (counts.reshape(size * size, size)[seen] / max(1, counts.sum())).astype(np.float32)
    weight = target.sum(axis=1, keepdims=True)
    shapes = {"left": (size, hidden), "right": (size, hidden), "out": (hidden, size), "bias": (size,)}
    p = {k: (random.standard_normal(s) * 0.1).astype(np.float32) for k, s in shapes.items()}
    first, second = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}

    def forward(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(p["left"][a] + p["right"][b])
        z = h @ p["out"] + p["bias"]
        z -= z.max(axis=1, keepdims=True)
        return h, z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    losses = []
    for step in range(1, passes + 1 if len(seen) else 1):
        h, logs = forward(left, right)
        losses.append(float(-(target * logs).sum()))
        dz = np.exp(logs) * weight - target
        dh = (dz @ p["out"].T) * (1 - h * h)
        grads = {"out": h.T @ dz, "bias": dz.sum(axis=0), "left": np.zeros_like(p["left"]), "right": np.zeros_like(p["right"])}
        np.add.at(grads["left"], left, dh)
        np.add.at(grads["right"], right, dh)
        for k, g in grads.items():  # Adam
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    table = np.concatenate([forward(np.full(size, a), np.arange(size))[1] for a in range(size)])
    return table.reshape(-1), losses


def learn_masked_model(docs: DataFrame, text_col: str = "text") -> MaskedModel:
    """Count words and neighbourhoods of all documents and fit the network."""
    texts = docs.select(docs[text_col].alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in steps(batch):
                hashes, endings, _ = _words(data, offsets)
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": found, "ending": endings[at], "n": pa.array(n, pa.int64())})

    found = texts.mapInArrow(words, "word bigint, ending bigint, n bigint").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    counted = stored(found, "words")
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.sort(np.array([r.word for r in top], np.int64))
    others = counted.join(F.broadcast(counted.sparkSession.createDataFrame([(int(w),) for w in frequent], "word bigint")), "word", "left_anti")
    # one is added to every count, and one word more is left for those never seen
    totals = {r.ending: r.total for r in others.groupBy("ending").agg((F.sum("n") + F.count("n") + 1).alias("total")).collect()}  # ENDINGS rows
    unseen = {ending: -float(np.log(totals.get(ending, 1))) for ending in range(ENDINGS)}
    shares = others.select("word", (F.log(F.col("n") + 1) + F.get(F.array(*[F.lit(unseen[e]) for e in range(ENDINGS)]), F.col("ending").cast("int"))).alias("log_share"))

    def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in steps(batch):
                keys, n = np.unique(_neighbourhoods(_classes(data, offsets, frequent)[0])[1], return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "n": pa.array(n, pa.int64())})

    # at most CLASSES ** 3 sums come back, whatever the corpus
    sums = texts.mapInArrow(neighbourhoods, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES**3, np.float64)
    counts[sums["key"].to_numpy()] = sums["n"].to_numpy()
    table, losses = fit_network(counts.reshape(CLASSES, CLASSES, CLASSES))
    return MaskedModel(frequent, table.astype(np.float32), losses, shares, unseen)


def _share_scores(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Sum of the logarithms of the words' shares of their classes for each distinct text with words outside ``frequent``."""
    shared = texts.sparkSession.sparkContext.broadcast(model.frequent)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch):
                hashes, endings, first = _words(data, offsets)
                rare = np.flatnonzero(~np.isin(hashes, shared.value))
                rows = np.repeat(np.arange(len(part)), np.diff(first))[rare]
                order = np.lexsort((hashes[rare], rows))
                rows, rare = rows[order], rare[order]
                new_row = np.diff(rows, prepend=-1) != 0
                begins = np.flatnonzero(new_row | (np.diff(hashes[rare], prepend=0) != 0))
                columns = {"word": hashes[rare[begins]], "ending": endings[rare[begins]], "n": np.diff(begins, append=len(rare)), "first": new_row[begins]}
                digests = {name: part.column(name).take(pa.array(rows[begins])) for name in ("digest", "check")}
                yield pa.RecordBatch.from_pydict(digests | columns)

    found = texts.mapInArrow(words, "digest bigint, check int, word bigint, ending bigint, n bigint, first boolean")
    unseen = F.get(F.array(*[F.lit(model.unseen[e]) for e in range(ENDINGS)]), F.col("ending").cast("int"))
    scored = found.join(model.words, "word", "left").withColumn("log_share", F.coalesce("log_share", unseen))
    # each copy of a text brings all of its words again, and one of them is marked as its first
    return scored.groupBy("digest", "check").agg((F.sum(F.col("n") * F.col("log_share")) / F.count_if("first")).alias("shares"))


def score_documents(docs: DataFrame, model: MaskedModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``n_words``, ``log_likelihood`` (the sum over its words) and ``mean_log_likelihood``."""
    text = docs[text_col]
    source = docs.select(docs[id_col].alias("key"), text.alias("text"), F.xxhash64(text).alias("digest"), F.hash(text).alias("check"))
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.log_probability))  # CLASSES ** 3 numbers, 8 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, table = shared.value
        for batch in batches:
            for part, data, offsets in steps(batch):
                classes, begins = _classes(data, offsets, frequent)
                at, keys = _neighbourhoods(classes)
                rows = np.searchsorted(begins, at, side="right") - 1
                n, total = np.bincount(rows, minlength=len(part)), np.bincount(rows, table[keys], minlength=len(part))
                columns = {name: part.column(name) for name in ("key", "digest", "check")}
                yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(n, pa.int64()), "classes": pa.array(total, pa.float64())})

    kind = source.schema["key"].dataType.simpleString()
    scored = source.mapInArrow(run, f"key {kind}, digest bigint, check int, n_words bigint, classes double")
    both = scored.join(_share_scores(source.drop("key"), model), ["digest", "check"], "left")
    total = F.col("classes") + F.coalesce("shares", F.lit(0.0))
    return both.select(F.col("key").alias(id_col), "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))
