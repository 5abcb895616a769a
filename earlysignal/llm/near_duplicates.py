"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is its set of distinct five-word shingles. Documents with equal sets
are one class, which a single member represents from then on. Of each set 448
hash minima are taken; bands of five find candidates, and the two lowest bits
of every minimum, packed into words, estimate the similarity of a pair by
counting equal bits, corrected for those that agree by chance. A second, exact
bound comes from a parity map of each set: two maps differ in no more bits than
their sets differ in shingles. Pairs that may reach the threshold are confirmed
by intersecting the full sets.

Large groups never expand into all pairs. Each bucket is first compared with
its least individual member, usually the common original. What then stays
apart is compared with the other members only if that can succeed at all: a
shingle found in one document only can't be shared, which bounds a document's
similarity to any other.

Defined cases: a text without words, or null, has an empty set and no links; a
text of fewer than five words is one shingle. Rows that share an id count as
one document. Input columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.components import connected_components, stored
from earlysignal.llm.rolling import Prefix, mix, repeated
from earlysignal.llm.textbytes import lower_ascii, steps, word_spans

SHINGLE_WORDS = 5
#: Linked documents share at least so many hundredths of their united sets.
MIN_PERCENT = 75
#: Sets as similar as the threshold miss all bands once in 50,000 times.
BANDS, ROWS = 40, 5
#: Hash minima whose low bits estimate a similarity; the bands use the first of them.
MINIMA = 448
#: Low bits kept of each minimum, as planes of packed words.
LOW_BITS = 2
#: A pair is confirmed on full sets unless its estimate lies this far (over four standard deviations) below the threshold.
ESTIMATE_SLACK = 0.1
#: Bits of a parity map, as packed words; each bit tells whether an odd number of shingles falls on it.
MAP_WORDS = 16

_PLANE_WORDS = -(-MINIMA // 64)
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, row of each) of the distinct shingles of every text, rows in order."""
    starts, ends, first = word_spans(data, offsets)
    words = Prefix(mix(lower_ascii(data).astype(np.uint64) + np.uint64(1))).stretches(starts, ends)
    n_words = np.diff(first)
    runs = Prefix(words)
    row_of = np.repeat(np.arange(len(n_words)), n_words)
    at = np.flatnonzero(row_of[size - 1 :] == row_of[: len(row_of) - size + 1]) if len(row_of) >= size else np.zeros(0, np.int64)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    rows = np.concatenate([row_of[at], short])
    hashes = np.concatenate([runs.stretches(at, at + size), runs.stretches(first[short], first[short] + n_words[short])])
    _, later = repeated(hashes ^ mix(rows.astype(np.uint64) + np.uint64(7)))
    order = np.argsort(rows[~later], kind="stable")
    return hashes[~later][order], rows[~later][order]


def _signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """MINIMA hash minima of each set."""
    out = np.empty((len(begins), MINIMA), np.uint64)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat(hashes * _FACTORS[k], begins)
    return out


def _planes(minima: np.ndarray) -> np.ndarray:
    """The low bits of all minima: for each bit, one after the other, packed words."""
    spread = mix(minima.copy())
    bits = np.zeros((len(minima), LOW_BITS, _PLANE_WORDS * 64), np.uint8)
    for b in range(LOW_BITS):
        bits[:, b, :MINIMA] = (spread >> np.uint64(b)) & np.uint64(1)
    return np.packbits(bits, axis=2, bitorder="little").view(np.int64).reshape(len(minima), -1)


def _parity_maps(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """MAP_WORDS packed words for each row's set."""
    bits = np.zeros(n_rows * MAP_WORDS * 64, np.uint8)
    np.bitwise_xor.at(bits, rows * (MAP_WORDS * 64) + (hashes % np.uint64(MAP_WORDS * 64)).astype(np.int64), np.uint8(1))
    return np.packbits(bits, bitorder="little").view(np.int64).reshape(n_rows, MAP_WORDS)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in steps(batch):
            hashes, rows = shingles(data, offsets)
            sizes = np.bincount(rows, minlength=len(part))
            full = np.flatnonzero(sizes)
            begins = (np.cumsum(sizes) - sizes)[full]
            prints = np.zeros((len(part), 2), np.uint64)
            bands, planes = np.zeros((len(part), BANDS), np.int64), np.zeros((len(part), LOW_BITS * _PLANE_WORDS), np.int64)
            if len(full):
                prints[full, 0], prints[full, 1] = np.add.reduceat(hashes, begins), np.add.reduceat(mix(hashes.copy()), begins)
                minima = _signatures(hashes, begins)
                keys = np.zeros((len(full), BANDS), np.uint64)
                for r in range(ROWS):
                    keys = mix(keys + minima[:, r : BANDS * ROWS : ROWS])
                bands[full] = (keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                planes[full] = _planes(minima)
            yield pa.RecordBatch.from_pydict({
                "doc": part.column(0), "n": pa.array(sizes, pa.int64()), "print1": pa.array(prints[:, 0].view(np.int64)), "print2": pa.array(prints[:, 1].view(np.int64)),
                "bands": pa.array(list(bands), pa.list_(pa.int64())), "planes": pa.array(list(planes), pa.list_(pa.int64())),
                "parity": pa.array(list(_parity_maps(hashes, rows, len(part))), pa.list_(pa.int64())),
            })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in steps(batch):
            hashes, rows = shingles(data, offsets)
            cuts = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes.view(np.int64)))], names=["doc", "shingles"])


def _estimate(a: Column, b: Column) -> Column:
    """Similarity by equal low bits, less those equal by chance."""
    words = [F.lit(0)]
    for w in range(_PLANE_WORDS):
        differ = F.lit(0).cast("bigint")
        for plane in range(LOW_BITS):
            at = plane * _PLANE_WORDS + w
            differ = differ.bitwiseOR(a[at].bitwiseXOR(b[at]))
        words.append(F.bit_count(differ))
    chance = 0.5**LOW_BITS
    return (1 - sum(words[1:], words[0]) / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _least_difference(a: Column, b: Column) -> Column:
    """Shingles that are in one of two sets only, at least."""
    return sum([F.bit_count(a[w].bitwiseXOR(b[w])) for w in range(MAP_WORDS)], F.lit(0))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    right = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    both = pairs.join(left, "b").join(right, "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * common >= MIN_PERCENT * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the size of its shingle set, its ``component_id`` (the smallest id it is linked with, directly or not) and ``kept``."""
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    described = stored(source.mapInArrow(_describe, f"doc {kind}, n bigint, print1 bigint, print2 bigint, bands array<bigint>, planes array<bigint>, parity array<bigint>"), "signatures")
    same_set = ["n", "print1", "print2"]
    classes = stored(described.filter("n > 0").groupBy(*same_set).agg(F.min("doc").alias("class")), "classes")

    # candidates: class representatives that share a band with another one
    members = described.join(classes.select(F.col("class").alias("doc"), *same_set), ["doc", *same_set], "left_semi").dropDuplicates(["doc"])
    entries = members.select("doc", F.explode("bands").alias("band"))
    crowded = stored(entries.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low != high").select("band"), "crowded")
    entries = stored(entries.join(crowded, "band", "left_semi"), "bands")
    candidates = stored(entries.select("doc").distinct(), "candidates")
    sets = stored(source.join(candidates, "doc", "left_semi").mapInArrow(_sets, f"doc {kind}, shingles array<bigint>").dropDuplicates(["doc"]), "sets")

    # how many shingles of a candidate other candidates have too
    alone = sets.select("doc", F.explode("shingles").alias("s")).groupBy("s").agg(F.count("*").alias("k"), F.min("doc").alias("doc")).filter("k = 1")
    alone = alone.groupBy("doc").agg(F.count("*").alias("alone"))
    facts = members.select("doc", "n", "planes", "parity").join(candidates, "doc", "left_semi").join(alone, "doc", "left")
    facts = stored(facts.select("doc", "n", "planes", "parity", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common")), "facts")
    # a partner of n' shingles needs 100 * common >= MIN_PERCENT * (n + n' - common), so n' has an upper bound
    reach = F.floor(F.col("common") * (100 + MIN_PERCENT) / F.lit(MIN_PERCENT) - F.col("n") + F.lit(1e-6))
    entries = entries.join(facts.select("doc", "n", "planes", "parity", reach.alias("reach")), "doc")
    entries = stored(entries.filter("reach > 0"), "entries")
    # sets of n and n' shingles that reach the threshold differ in (n + n') * (100 - MIN_PERCENT) / (100 + MIN_PERCENT) at most
    near = (100 + MIN_PERCENT) * _least_difference(F.col("parity_a"), F.col("parity")) <= (100 - MIN_PERCENT) * (F.col("n_a") + F.col("n"))
    similar = _estimate(F.col("planes_a"), F.col("planes")) >= MIN_PERCENT / 100 - ESTIMATE_SLACK
    fits = (F.col("n") <= F.col("reach_a")) & (F.col("n_a") <= F.col("reach")) & near & similar

    # first links: each bucket's member with the fewest shingles of its own, relative to its size, against all others
    centre = entries.groupBy("band").agg(F.min_by(F.struct("doc", "n", "planes", "parity", "reach"), F.struct(F.col("n") - F.col("reach"), "doc")).alias("c"))
    centre = stored(centre.select("band", F.col("c.doc").alias("a"), F.col("c.n").alias("n_a"), F.col("c.planes").alias("planes_a"), F.col("c.parity").alias("parity_a"), F.col("c.reach").alias("reach_a")), "centres")
    stars = entries.join(centre, "band").filter((F.col("a") != F.col("doc")) & fits).select("a", F.col("doc").alias("b")).distinct()
    links = stored(_confirmed(stars, sets), "stars")
    parts = stored(connected_components(links), "parts")

    # then members that no centre has claimed, against all that they can reach in another component
    placed = entries.join(parts.withColumnRenamed("node", "doc"), "doc", "left").withColumn("part", F.coalesce("component", "doc")).drop("component")
    main = placed.groupBy("band", "part").agg(F.count("*").alias("k"), F.min("n").alias("least"), F.max("reach").alias("most"))
    top = main.groupBy("band").agg(F.max_by("part", F.struct("k", "part")).alias("main"), F.count("*").alias("parts"), F.min("least").alias("least"), F.max("most").alias("most")).filter("parts > 1")
    open_ = stored(placed.join(top, "band").filter("reach >= least and n <= most"), "open")
    rest = open_.filter("part != main").select("band", F.col("doc").alias("a"), F.col("part").alias("part_a"), F.col("n").alias("n_a"), F.col("planes").alias("planes_a"), F.col("parity").alias("parity_a"), F.col("reach").alias("reach_a"))
    more = open_.join(rest, "band").filter((F.col("part") != F.col("part_a")) & ((F.col("part") == F.col("main")) | (F.col("a") < F.col("doc"))) & fits)
    more = more.select(F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    more = stored(_confirmed(more, sets), "more")
    if not more.isEmpty():
        parts = stored(connected_components(links.union(more)), "parts")

    of_class = classes.join(parts.withColumnRenamed("node", "class"), "class", "left").select(*same_set, F.coalesce("component", "class").alias("component"))
    out = described.select("doc", *same_set).join(of_class, same_set, "left")
    component = F.coalesce("component", "doc")
    return out.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that repeat a document of smaller id."""
    gone = near_duplicates(docs, id_col, text_col).filter("not kept").select(F.col(id_col).alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
