"""Windows of a sequence that recur elsewhere in a corpus, found through content-chosen paths.

Every window of ``length`` items is named after its smallest stretch of ``core``
items. Neighbouring windows with the same core form a path. Where a cut falls
depends on the content alone, so a passage that recurs is cut alike in every
document, apart from its two ends. Three steps follow:

1. paths whose core occurs once in the corpus are set aside;
2. a path that recurs as a whole is one entry of the graph, however often it
   occurs, and all its windows recur;
3. where different paths share a core, the passage ends or branches. Such paths
   are opened, window by window, where they first occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.components import stored
from earlysignal.llm.rolling import Prefix, sliding_min
from earlysignal.llm.textbytes import steps

#: Gives the values of a batch of texts and the first value of each (one more entry than texts).
Values = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

#: Places (two numbers each) that are broadcast, at most.
MAX_BROADCAST_PLACES = 500_000

_HIGH = np.uint64(0xFFFFFFFF00000000)


def paths(values: np.ndarray, first: np.ndarray, length: int, core: int) -> dict[str, np.ndarray]:
    """Paths of all sequences: row, start within the row, number of windows, and hashes of core and whole stretch."""
    prefix = Prefix(values)
    cores = prefix.windows(core)
    places = np.arange(len(cores), dtype=np.uint64)
    owner = (sliding_min((cores & _HIGH) | places, length - core + 1) & ~_HIGH).astype(np.int64)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(owner)]
    starts = np.flatnonzero(np.arange(len(owner)) + length <= first[rows + 1]) if len(owner) else np.zeros(0, np.int64)
    new = np.ones(len(starts), np.bool_)
    new[1:] = (owner[starts[1:]] != owner[starts[:-1]]) | (rows[starts[1:]] != rows[starts[:-1]])
    heads = np.flatnonzero(new)
    begin = starts[heads]
    count = np.diff(np.append(heads, len(starts)))
    return {
        "row": rows[begin], "start": begin - first[rows[begin]], "windows": count,
        "core": cores[owner[begin]].view(np.int64), "path": prefix.stretches(begin, begin + count - 1 + length).view(np.int64),
    }


def corpus_paths(docs: DataFrame, values: Values, length: int, core: int) -> DataFrame:
    """Stored paths of all documents (doc, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch):
                found = paths(*values(data, offsets), length, core)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(found["row"])), pa.array(found["start"], pa.int32()), pa.array(found["windows"], pa.int32()), pa.array(found["core"]), pa.array(found["path"])],
                    names=["doc", "start", "windows", "core", "path"],
                )

    kind = docs.schema["doc"].dataType.simpleString()
    return stored(docs.mapInArrow(run, f"doc {kind}, start int, windows int, core bigint, path bigint"), "paths")


def shared_paths(found: DataFrame, in_other_documents: bool) -> DataFrame:
    """Paths whose core recurs; with ``in_other_documents``, in another document."""
    recurs = F.min("doc") < F.max("doc") if in_other_documents else F.count("*") > 1
    cores = stored(found.groupBy("core").agg(recurs.alias("recurs")).filter("recurs").select("core"), "cores")
    return stored(found.join(cores, "core", "left_semi"), "shared")


def distinct_paths(shared: DataFrame) -> DataFrame:
    """One row per distinct path: its first occurrence, how often it occurs, and whether its core has other paths too."""
    entries = stored(shared.groupBy("core", "path").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "windows")).alias("at")), "entries")
    several = stored(entries.groupBy("core").agg(F.min("path").alias("low"), F.max("path").alias("high")).filter("low != high").select("core", F.lit(True).alias("branches")), "branching")
    return entries.join(several, "core", "left").select("core", "path", "n", "at.*", F.coalesce("branches", F.lit(False)).alias("branches"))


def gather(places: DataFrame) -> DataFrame:
    """``places`` (doc, first, last) as one array column per document, sorted, with those that touch made one."""
    kind = "array<struct<first:bigint,last:bigint>>"

    def add(done: Column, place: Column) -> Column:
        end = F.try_element_at(done, F.lit(-1))
        joined = F.concat(F.slice(done, 1, F.greatest(F.lit(0), F.size(done) - 1)), F.array(F.struct(end["first"].alias("first"), F.greatest(end["last"], place["last"]).alias("last"))))
        return F.when((F.size(done) > 0) & (end["last"] >= place["first"]), joined).otherwise(F.concat(done, F.array(place)))

    each = F.struct(F.col("first").cast("bigint").alias("first"), F.col("last").cast("bigint").alias("last"))
    found = places.groupBy("doc").agg(F.array_sort(F.collect_set(each)).alias("places"))
    return found.select("doc", F.aggregate("places", F.array().cast(kind), add).alias("places"))


def with_places(docs: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents with gathered places; few places are broadcast, so that the texts need not move."""
    places = stored(places, "places")
    few = (places.agg(F.sum(F.size("places")).alias("n")).first().n or 0) <= MAX_BROADCAST_PLACES
    return docs.join(F.broadcast(places) if few else places, "doc", how)


def covered(size: int, places: list[dict] | None) -> np.ndarray:
    """Which of ``size`` items lie in one of the places (last is exclusive)."""
    steps_at = np.zeros(size + 1, np.int64)
    if places:
        table = np.array([(p["first"], p["last"]) for p in places], np.int64).clip(0, size)
        np.add.at(steps_at, table[:, 0], 1)
        np.subtract.at(steps_at, table[:, 1], 1)
    return np.cumsum(steps_at[:-1]) > 0
