"""Quality rules for documents: plain limits first, then boosted trees over document statistics.

Statistics are array operations over the UTF-8 bytes of a batch. The trees
learn from labelled documents; documents with more symbols, repeated words or
repeated lines than others never score better for it (monotonic constraints).

Defined cases: a null or blank text has no words and fails the plain limits.
Rows repeat as they come, one result per row; input columns other than the id
and the text are ignored. Without labels every document that passes the plain
limits is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.rolling import Prefix, mix, repeated
from earlysignal.llm.textbytes import steps, word_spans
from earlysignal.llm.trees import BoostedTrees, fit_boosted_trees

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Labelled documents that the trees learn from, at most; chosen by a hash of the id.
MAX_TRAINING_DOCS = 20_000
#: Documents scoring below this are dropped.
KEEP_FROM = 0.5
#: Fewest words, and largest share of words in repeated three-word windows, that the plain limits allow.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SYMBOLS = np.zeros(256, np.bool_)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, np.bool_)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, np.bool_)
_DIGIT[48:58] = True
_END = np.zeros(256, np.bool_)
_END[list(b".!?")] = True

#: Features of the trees with the direction their score may move as the feature grows.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "repeat_share": -1, "dup_line_share": -1,
    "upper_share": 0, "digit_share": 0, "end_mark_share": 0, "line_words": 0, "distinct_share": 0,
}


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks lie in each row's stretch."""
    at = np.flatnonzero(marks)
    return np.diff(np.searchsorted(at, offsets))


def document_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(COUNTS, FEATURES) of the texts in ``data``, a row each."""
    rows = np.arange(len(offsets) - 1)
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    row_of = np.repeat(rows, n_words)
    prefix = Prefix(mix(data.astype(np.uint64) + np.uint64(1)))
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.subtract.at(inside, ends, 1)
    letters = (data & 0xC0) != 0x80
    word_chars = _per_row(letters & (np.cumsum(inside[:-1], dtype=np.int8) > 0), offsets)
    n_symbols = _per_row(_SYMBOLS[data], offsets)

    salt = mix(rows.astype(np.uint64) + np.uint64(7))
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10), offsets[1:] - 0.5]))  # a line ends at a newline or with its row
    line_ends = np.ceil(cuts).astype(np.int64)
    line_row = np.searchsorted(offsets[1:], cuts)
    line_starts = np.concatenate([[0], np.where(cuts == np.floor(cuts), line_ends + 1, line_ends)[:-1]]).astype(np.int64)
    line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    full = np.flatnonzero(line_words > 0)
    _, later = repeated(prefix.stretches(line_starts[full], line_ends[full]) ^ salt[line_row[full]])
    n_lines = np.bincount(line_row[full], minlength=len(rows))
    n_dup = np.bincount(line_row[full[later]], minlength=len(rows))

    words = prefix.stretches(starts, ends) ^ salt[row_of]
    windows = np.flatnonzero(row_of[2:] == row_of[:-2])
    grams = mix(words[windows] + mix(words[windows + 1] + mix(words[windows + 2])))
    many, _ = repeated(grams)
    covered = np.zeros(len(words), np.bool_)
    for k in range(3):
        covered[windows[many] + k] = True
    n_repeat = np.bincount(row_of[covered], minlength=len(rows))
    _, again = repeated(words)
    n_distinct = n_words - np.bincount(row_of[again], minlength=len(rows))

    some, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    counts = np.stack([n_words, word_chars, n_symbols, n_dup, n_repeat], axis=1)
    features = np.stack([
        np.log1p(n_words), word_chars / some, n_symbols / chars, n_repeat / some, n_dup / np.maximum(n_lines, 1),
        _per_row(_UPPER[data], offsets) / chars, _per_row(_DIGIT[data], offsets) / chars, _per_row(_END[data], offsets) / some,
        np.log1p(n_words / np.maximum(n_lines, 1)), n_distinct / some,
    ], axis=1)
    return counts, features


def _base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def _source(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    return docs.select(docs[id_col].alias("key"), docs[text_col].alias("text"), *more)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = MAX_TRAINING_DOCS) -> BoostedTrees:
    """Fit the trees to at most ``max_docs`` labelled documents (label 1: good)."""
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label").limit(max_docs)
    )
    # at most max_docs rows of two numbers are broadcast, and as many feature rows come back
    rows = _source(docs, id_col, text_col).join(F.broadcast(chosen), "key").select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch):
                _, features = document_counts(data, offsets)
                yield pa.RecordBatch.from_pydict({"label": part.column(0), "features": pa.array(list(features), pa.list_(pa.float64()))})

    # in one order, whatever the order in which tasks end, so that the fit repeats exactly
    found = sorted((r.label, *r.features) for r in rows.mapInArrow(run, "label int, features array<double>").toLocalIterator())
    table = np.array(found, np.float64).reshape(-1, 1 + len(FEATURES))
    return fit_boosted_trees(table[:, 1:], table[:, 0], np.array(list(FEATURES.values())))


def quality_verdicts(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, plain verdict (``base_failed``), ``score`` of the trees and ``kept`` for every document."""
    source = _source(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand tree nodes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for part, data, offsets in steps(batch):
                counts, features = document_counts(data, offsets)
                failed, score = _base_failed(counts), trees.probabilities(features)
                columns = {"key": part.column(0)} | {c: pa.array(counts[:, i], pa.int64()) for i, c in enumerate(COUNTS)}
                kept = ~failed & ((score >= keep_from) if len(trees.roots) else True)
                yield pa.RecordBatch.from_pydict(columns | {"base_failed": pa.array(failed), "score": pa.array(score), "kept": pa.array(kept)})

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return source.mapInArrow(run, schema).withColumnRenamed("key", id_col)
