"""Remove long word passages that an earlier document has too, by compacting a De Bruijn graph.

The edges of the graph are windows of fifty words. A passage without branches is
a chain of edges that documents share as a whole; Spark joins compact it into a
single entry, whatever the number of documents. Only where passages end or
branch are edges compared one by one, and the source coordinates of each edge
decide which document keeps it.

Defined cases: null and blank texts have no words. Texts shorter than a window
are left as they are. A row without id is left as it is; rows that share an id
should be one document, and otherwise lose the words found in any of them.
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
from earlysignal.llm.textbytes import column_bytes, steps, word_spans

#: Words of a window, and of the stretch that names it.
WINDOW, CORE = 50, 30


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, unchanged by case or place, and each text's first word."""
    starts, ends, first = word_spans(data, offsets)
    return Prefix(mix(data.astype(np.uint64) + np.uint64(1))).stretches(starts, ends), first


def _edges(docs: DataFrame, opened: DataFrame) -> DataFrame:
    """(core, edge, doc, at) of every window in the opened paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in steps(batch):
                values, first = word_values(data, offsets)
                prefix = Prefix(values)
                for i, places in enumerate(part.column(2).to_pylist()):
                    at = np.concatenate([np.arange(p["first"], p["last"]) for p in places])
                    begin = at[at + WINDOW <= first[i + 1] - first[i]] + first[i]
                    yield pa.RecordBatch.from_pydict({
                        "doc": part.column(0).take(pa.array(np.full(len(begin), i))), "at": pa.array(begin - first[i], pa.int64()),
                        "edge": pa.array(prefix.stretches(begin, begin + WINDOW).view(np.int64)), "proof": pa.array(prefix.stretches(begin + 1, begin + WINDOW - 1).view(np.int64)),
                    })

    kind = docs.schema["doc"].dataType.simpleString()
    return repeats.with_places(docs, opened).select("doc", "text", "places").mapInArrow(run, f"doc {kind}, at bigint, edge bigint, proof bigint")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc, places): word ranges that a document of smaller id holds too; ``docs`` has the columns doc and text."""
    shared = repeats.shared_paths(repeats.corpus_paths(docs, word_values, WINDOW, CORE), in_other_documents=True)
    entries = repeats.stored(repeats.distinct_paths(shared), "distinct")
    owner = entries.filter("n > 1").select("core", "path", F.col("doc").alias("owner"), "branches")
    again = shared.join(owner, ["core", "path"])
    whole = again.filter("doc > owner").select("doc", F.col("start").cast("bigint").alias("first"), (F.col("start") + F.col("windows") - 1 + WINDOW).cast("bigint").alias("last"))

    # an earlier document may hold some windows of a path, so all its occurrences in its own first document are opened
    within = again.filter("branches AND doc = owner").select("doc", "start", "windows")
    branching = entries.filter("branches AND n = 1").select("doc", "start", "windows").union(within)
    opened = repeats.gather(branching.select("doc", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("last")))
    edges = repeats.stored(_edges(docs, opened), "edges")
    earliest = repeats.stored(edges.groupBy("edge", "proof").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).filter("owner < last").drop("last"), "earliest")
    single = edges.join(earliest, ["edge", "proof"]).filter("doc > owner").select("doc", F.col("at").alias("first"), (F.col("at") + WINDOW).alias("last"))
    return repeats.gather(whole.union(single))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Each document's word count, removed words and digest of the words kept; ``with_text`` adds these as ``kept_text``."""
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
            for i, places in enumerate(batch.column(2)):
                data, offsets = column_bytes(batch.column(1).slice(i, 1))
                starts, ends, _ = word_spans(data, offsets)
                gone = repeats.covered(len(starts), places.as_py())
                raw = data.tobytes()
                kept = b" ".join([raw[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())])
                out["n_words"].append(len(starts))
                out["n_removed"].append(int(gone.sum()))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    out["kept_text"].append(kept.decode())
            yield pa.RecordBatch.from_pydict({"doc": batch.column(0)} | {k: v for k, v in out.items() if k != "kept_text" or with_text})

    kind = source.schema["doc"].dataType.simpleString()
    joined = repeats.with_places(source, repeated_passages(source), "left").select("doc", "text", "places")
    schema = f"doc {kind}, n_words bigint, n_removed bigint, kept_sha256 string" + ", kept_text string" * with_text
    return joined.mapInArrow(run, schema).withColumnRenamed("doc", id_col)
