"""How sure test metrics are: bootstrap intervals over whole students, in one pass over the scores.

In every replicate a student counts as often as a hash of seed, student and
replicate says, with the odds of drawing from very many students (a Poisson
count of mean one). So all rows of a student count alike wherever they lie, and
neither row order nor partitioning changes a result. Each task adds up the
confusion cells of all replicates by itself; only these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import DEFAULT_SEED
from earlysignal.operators.evaluation import comparison_configurations, metrics_from_cells, model_comparison

METRICS = ("accuracy", "precision", "recall", "specificity", "f1")
CELLS = ("tn", "fp", "fn", "tp")
#: Each end of an interval then varies by about a fiftieth of the interval's width.
REPLICATES = 1000
LOW, HIGH = 0.025, 0.975

_ODDS = np.cumsum([exp(-1) / factorial(k) for k in range(16)])
#: Rows whose counts are drawn at a time: 8 MB for 1,000 replicates.
_STEP = 1024


def draw_counts(students: np.ndarray, replicates: int) -> np.ndarray:
    """How often each student (a 64-bit hash) counts in each replicate."""
    x = students.view(np.uint64)[:, None] + (np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[None, :]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # SplitMix64
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_ODDS, (x >> np.uint64(11)) * 2.0**-53, side="right")


def replicate_cells(rows: DataFrame, replicates: int = REPLICATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Confusion cells of each configuration and replicate; ``rows`` has configuration, id_student, target and predicted (0 or 1)."""
    cell = (2 * F.col("target") + F.col("predicted")).cast("int")
    source = rows.select("configuration", cell.alias("cell"), F.xxhash64(F.lit(seed), "id_student").alias("student"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            cells, students = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for at in range(0, len(batch), _STEP):
                part = slice(at, at + _STEP)
                counts = draw_counts(students[part], replicates)
                for name in set(names[part]):
                    total = sums.setdefault(name, np.zeros((len(CELLS), replicates), np.int64))
                    for k in range(len(CELLS)):
                        total[k] += counts[(names[part] == name) & (cells[part] == k)].sum(axis=0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"configuration": [name] * replicates, "replicate": pa.array(range(replicates), pa.int32())} | dict(zip(CELLS, map(pa.array, total))))

    schema = "configuration string, replicate int, " + ", ".join(f"{c} bigint" for c in CELLS)
    return source.mapInArrow(run, schema).groupBy("configuration", "replicate").agg(*[F.sum(c).alias(c) for c in CELLS])


def metric_intervals(scores: DataFrame, best: DataFrame, replicates: int = REPLICATES, seed: int = DEFAULT_SEED, split: str = "test") -> DataFrame:
    """Each tested configuration's metrics with a 95% interval and the number of students behind it; thresholds stay as tuned."""
    configurations = comparison_configurations(best)  # four rows
    rows = scores.where(F.col("split") == split).join(F.broadcast(configurations), "model")
    rows = rows.select("configuration", "id_student", "target", (F.col("probability") >= F.col("threshold")).cast("int").alias("predicted"))
    long = lambda df, value: df.unpivot(["configuration"], list(METRICS), "metric", value)
    drawn = long(metrics_from_cells(replicate_cells(rows, replicates, seed)).select("configuration", *METRICS), "value")
    ends = drawn.groupBy("configuration", "metric").agg(F.percentile("value", [LOW, HIGH]).alias("ends"))  # one value per replicate
    students = rows.groupBy("configuration").agg(F.countDistinct("id_student").alias("students"))
    values = long(model_comparison(scores, best, split).select("configuration", *METRICS), "value")
    out = values.join(ends, ["configuration", "metric"]).join(students, "configuration")
    return out.select("configuration", "metric", "value", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"), "students")
