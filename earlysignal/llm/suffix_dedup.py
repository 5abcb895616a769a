"""Remove every long byte string that also stands anywhere else in the corpus, by sorting suffixes.

Only suffixes that can have a twin are sorted. Content-chosen paths set aside
text that is unique, and passages that recur as a whole are settled at once.
Around the ends of passages each task sorts the suffixes of its texts
(``suffix_sort``): neighbours that agree in 400 bytes are repeats. One member of
each group of equal suffixes then meets those of other tasks by its digest, so
no task ever holds all copies of a passage.

Defined cases: a null text is empty. Texts shorter than the string length are
left as they are. A row without id is left as it is; rows that share an id
should be one document, and otherwise lose the bytes found in any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.llm import repeats
from earlysignal.llm.rolling import Prefix, mix
from earlysignal.llm.suffix_sort import sorted_groups
from earlysignal.llm.textbytes import column_bytes, steps

#: Bytes of a repeated string, and of the stretch that names it.
LENGTH, CORE = 400, 280


def byte_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return mix(data.astype(np.uint64) + np.uint64(1)), offsets


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive places, which are sorted."""
    cut = np.flatnonzero(np.diff(places) != 1)
    return places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)]


def _sorted_suffixes(docs: DataFrame, opened: DataFrame) -> DataFrame:
    """Suffixes of the opened paths.

    Rows without a digest are runs of suffixes with a twin in the same task;
    the others are one suffix of each group, to be compared with other tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch):
                places = part.column(2).to_pylist()
                suffixes = np.concatenate([np.arange(p["first"], p["last"]) + offsets[i] for i, found in enumerate(places) for p in found])
                row_ends = np.repeat(offsets[1:], [sum(p["last"] - p["first"] for p in found) for found in places])
                suffixes = np.unique(suffixes[suffixes + LENGTH <= row_ends])
                if not len(suffixes):
                    continue
                order, group = sorted_groups(data, suffixes, LENGTH)
                head = np.append(True, group[1:] != group[:-1])
                sizes = np.diff(np.append(np.flatnonzero(head), len(group)))
                twins = np.repeat(sizes > 1, sizes)
                first, last = _runs(np.sort(order[twins])) if twins.any() else (order[:0], order[:0])
                rows = np.searchsorted(offsets, first, side="right") - 1
                prefix = Prefix(mix(data.astype(np.uint64) + np.uint64(1)))
                one = order[head]
                one_rows = np.searchsorted(offsets, one, side="right") - 1
                digests = prefix.stretches(one, one + LENGTH).view(np.int64)
                proofs = prefix.stretches(one + 1, one + LENGTH - 1).view(np.int64)
                all_rows = np.concatenate([rows, one_rows])
                yield pa.RecordBatch.from_pydict({
                    "doc": part.column(0).take(pa.array(all_rows)), "first": pa.array(np.concatenate([first, one]) - offsets[all_rows]),
                    "last": pa.array(np.concatenate([last, one]) - offsets[all_rows] + LENGTH),
                    "digest": pa.concat_arrays([pa.nulls(len(first), pa.int64()), pa.array(digests)]),
                    "proof": pa.concat_arrays([pa.nulls(len(first), pa.int64()), pa.array(proofs)]),
                })

    kind = docs.schema["doc"].dataType.simpleString()
    joined = repeats.with_places(docs, opened).select("doc", "text", "places")
    return joined.mapInArrow(run, f"doc {kind}, first bigint, last bigint, digest bigint, proof bigint")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc, places): byte ranges that also stand elsewhere; ``docs`` has the columns doc and text."""
    shared = repeats.shared_paths(repeats.corpus_paths(docs, byte_values, LENGTH, CORE), in_other_documents=False)
    entries = repeats.stored(repeats.distinct_paths(shared), "distinct")
    whole = shared.join(entries.filter("n > 1").select("core", "path"), ["core", "path"], "left_semi")
    whole = whole.select("doc", F.col("start").cast("bigint").alias("first"), (F.col("start") + F.col("windows") - 1 + LENGTH).cast("bigint").alias("last"))

    opened = repeats.gather(entries.filter("branches").select("doc", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("last")))
    suffixes = repeats.stored(_sorted_suffixes(docs, opened), "suffixes")
    near, single = suffixes.filter("digest is null"), suffixes.filter("digest is not null")
    elsewhere = repeats.stored(single.groupBy("digest", "proof").agg(F.count("*").alias("n")).filter("n > 1").select("digest", "proof"), "elsewhere")
    far = single.join(elsewhere, ["digest", "proof"], "left_semi")
    columns = ["doc", "first", "last"]
    return repeats.gather(whole.union(near.select(columns)).union(far.select(columns)))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_bytes: bool = False) -> DataFrame:
    """Each document's byte count, removed bytes and runs, and digest of the bytes kept; ``with_bytes`` adds these as ``kept_bytes``.

    A cut may fall inside a letter of several bytes, so what is kept is binary.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept_bytes": []}
            for i, places in enumerate(batch.column(2)):
                data, _ = column_bytes(batch.column(1).slice(i, 1))
                gone = repeats.covered(len(data), places.as_py())
                kept = data[~gone].tobytes()
                out["n_bytes"].append(len(data))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                if with_bytes:
                    out["kept_bytes"].append(kept)
            yield pa.RecordBatch.from_pydict({"doc": batch.column(0)} | {k: v for k, v in out.items() if k != "kept_bytes" or with_bytes})

    kind = source.schema["doc"].dataType.simpleString()
    joined = repeats.with_places(source, repeated_strings(source), "left").select("doc", "text", "places")
    schema = f"doc {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept_bytes binary" * with_bytes
    return joined.mapInArrow(run, schema).withColumnRenamed("doc", id_col)
