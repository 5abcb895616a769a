"""Find benchmark passages in training documents and drop the documents that hold too much of them.

Texts are cut into normalised words. Every window of thirteen benchmark words
goes into a hash set that is broadcast. A window that occurs in a document
holds one of the document's consecutive blocks of seven words, so only these
blocks are looked up at first; around a block that the benchmark knows, all
windows are verified word by word. Everything runs as DataFrame functions.

Defined cases: null and blank texts have no words and no hits. A benchmark item
with fewer words than a window is one window; an item without words is none.
Rows that repeat id and text are one document. Only the named columns are read,
so other columns may have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a window.
WINDOW = 13
#: A document is contaminated when at least one in so many of its words lies in a hit.
ONE_IN = 20
#: Benchmark windows that are broadcast, at most (about 150 bytes each); more are joined by shuffling.
MAX_BROADCAST_WINDOWS = 1_000_000

#: What separates words: ASCII characters other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, _BETWEEN), lambda w: w != "")


def _hashes(text: Column) -> Column:
    return F.transform(normalised_words(text), lambda w: F.xxhash64(w))


def _slices(words: Column, length: int, step: int = 1) -> Column:
    """First positions of the stretches of ``length`` words, every ``step`` words."""
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _block(length: int) -> int:
    """Words of a block: a window of ``length`` words holds a whole one, wherever it starts."""
    return (length + 1) // 2


def _stretch_hashes(words: Column, length: int) -> Column:
    return F.transform(_slices(words, length), lambda i: F.xxhash64(F.slice(words, i, length)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows (arrays of word hashes) of each item."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), _hashes(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    parts = F.when(F.size("words") < window, F.array("words")).otherwise(F.transform(_slices(F.col("words"), window), lambda i: F.slice("words", i, window)))
    return items.select("item", F.explode(parts).alias("window")).distinct()


def _known_blocks(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Hashes of all blocks inside the windows, and one row that lets every document's first entry pass."""
    blocks = [
        windows.filter(F.size("window") == n).select(F.lit(n).alias("length"), F.explode(_stretch_hashes(F.col("window"), _block(n))).alias("block"))
        for n in lengths
    ]
    out = windows.sparkSession.range(1).select(F.lit(0).alias("length"), F.lit(0).cast("bigint").alias("block"))
    for part in blocks:
        out = out.unionByName(part)
    return out.distinct()


def _document_blocks(words: Column, length: int) -> Column:
    """(length, block, first, near): consecutive blocks, each with the words that windows around it can reach."""
    size, reach = _block(length), length - _block(length)

    def entry(i: Column) -> Column:
        first = F.greatest(F.lit(1), i - reach)
        return F.struct(F.lit(length).alias("length"), F.xxhash64(F.slice(words, i, size)).alias("block"), first.alias("first"), F.slice(words, first, i + size + reach - first).alias("near"))

    return F.transform(_slices(words, size, size), entry)


def _covered(spans: Column) -> Column:
    """Words under at least one span; spans are (first word, length)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(acc: Column, s: Column) -> Column:
        end = s["at"] + s["length"]
        return F.struct(F.greatest(acc["end"], end).alias("end"), (acc["total"] + F.greatest(F.lit(0), end - F.greatest(acc["end"], s["at"]))).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda acc: acc["total"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """For each document: ``n_words``, ``n_hit`` words inside benchmark windows, the ``items`` hit, and ``contaminated``.

    ``text_hash`` tells apart documents that share an id.
    """
    windows = benchmark_windows(benchmark, window, item_col, item_text_col)
    sizes = {r.n_words: r.n for r in windows.groupBy(F.size("window").alias("n_words")).agg(F.count("*").alias("n")).collect()}  # ``window`` rows at most
    blocks = _known_blocks(windows, sorted(sizes))
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        windows, blocks = F.broadcast(windows), F.broadcast(blocks)

    nothing = F.array().cast("array<bigint>")
    pass_all = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).cast("bigint").alias("block"), F.lit(0).alias("first"), nothing.alias("near")))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), _hashes(F.col(text_col)).alias("words"))
    entries = F.concat(pass_all, *[_document_blocks(F.col("words"), n) for n in sorted(sizes)])
    scanned = words.select("id", "text_hash", F.size("words").cast("bigint").alias("n_words"), F.explode(entries).alias("e")).select("id", "text_hash", "n_words", "e.*")
    near = scanned.join(blocks, ["length", "block"], "left_semi")
    around = F.when(F.col("length") > 0, F.transform(
        F.sequence(F.lit(0), F.size("near") - F.col("length")),
        lambda k: F.struct((F.col("first") + k).alias("at"), F.slice("near", k + 1, F.col("length")).alias("window")),
    ))
    around = F.when(F.size("near") >= F.col("length"), around)
    tried = near.select("id", "text_hash", "n_words", "length", F.explode_outer(around).alias("w")).select("id", "text_hash", "n_words", "length", "w.*")
    found = tried.join(windows, "window", "left").groupBy("id", "text_hash", "n_words").agg(
        F.collect_set(F.when(F.col("item").isNotNull(), F.struct("at", "length"))).alias("spans"), F.collect_set("item").alias("items"),
    )
    n_hit = _covered(F.col("spans")).cast("bigint")
    return found.select(
        F.col("id").alias(id_col), "text_hash", "n_words", n_hit.alias("n_hit"), F.array_sort("items").alias("items"),
        ((n_hit > 0) & (ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that are not contaminated."""
    bad = contamination(docs, benchmark, id_col, text_col, **columns).filter("contaminated").select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_id"]) & (F.xxhash64(docs[text_col]) == bad["_hash"]), "left_anti")
