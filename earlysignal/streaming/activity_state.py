"""A stored, incrementally merged per-enrolment click state in buckets.

Layout under the store folder:

* ``state/<run>/bucket=B``: the rows of one bucket after a batch that touched it.
  A row holds an enrolment's click sums and its distinct
  window click rows, which tell its days and sites and any repeats in later batches.
* ``arrivals/<run>``: the distinct window click rows of many waiting batches, each with the first batch that brought it.
* ``commits/<number>``: a small text file per merged batch, written last. It names
  the batches merged so far, the source whose batches are numbered, the run that holds the
  current rows of each bucket, and the arrivals not yet folded into buckets; the newest one is the table.

Buckets follow the cohort first, so the clicks of a day touch the buckets of the
presentations that run on it. A batch reads and rewrites only the buckets of its
own rows. Where many batches wait, one job finds the rows that each of them is the first to
bring; then each is committed by itself, in order. Readers merge the rows of committed batches
into the buckets by key, until the buckets are rewritten once with all of them.
A batch that stops before its commit leaves files that nothing names;
merging it again gives the same table, and a committed batch is skipped.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import ACTIVITY_GROUPS, COHORT, DEFAULT_CONFIG, KEY, FeatureConfig
from earlysignal.functions.expressions import ratio_or_zero
from earlysignal.functions.joins import broadcast_if_small
from earlysignal.operators.activity import in_window, resource_lookup, windowed_clicks
from earlysignal.sources.storage import list_files, read_small_file, write_small_file

#: Buckets that cohorts are spread over, and buckets of the students of each.
COHORT_BUCKETS, STUDENT_BUCKETS = 256, 4

SUMS = ("total", "recommended", *(f"g_{g}" for g in ACTIVITY_GROUPS))
CLICK = ("id_site", "date", "sum_click")
STATE_SCHEMA = (
    "code_module STRING, code_presentation STRING, id_student BIGINT, "
    + ", ".join(f"{c} BIGINT" for c in SUMS)
    + ", clicks ARRAY<STRUCT<id_site: BIGINT, date: BIGINT, sum_click: BIGINT>>, bucket INT"
)


def bucket_of_key() -> F.Column:
    cohort, student = (F.pmod(F.xxhash64(*c), F.lit(n)) for c, n in ((COHORT, COHORT_BUCKETS), (("id_student",), STUDENT_BUCKETS)))
    return (cohort * STUDENT_BUCKETS + student).cast("int")


def _with_batch(ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """``ranges`` of merged batches with one more."""
    if ranges and ranges[-1][1] == batch_id - 1:
        return [*ranges[:-1], [ranges[-1][0], batch_id]]
    return [*ranges, [batch_id, batch_id]]


class ActivityStateStore:
    """Per-key window click state kept current by merging batches of click rows."""

    def __init__(self, spark: SparkSession, path: str, vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG):
        self.spark, self.path, self.cfg = spark, path.rstrip("/"), cfg
        self._head: dict | None = None
        self._resources = broadcast_if_small(self._weights(vle).checkpoint())

    def _weights(self, vle: DataFrame) -> DataFrame:
        """Per resource, how often a click on it counts to each sum; a resource listed twice counts twice."""
        group = F.col("activity_group")
        return resource_lookup(vle, self.cfg).groupBy(*COHORT, "id_site").agg(
            F.count(F.lit(1)).alias("total"), F.count_if("recommended_flag").alias("recommended"), *[F.count_if(group == g).alias(f"g_{g}") for g in ACTIVITY_GROUPS])

    def _newest(self) -> dict:
        """The newest commit: its number, source, merged batches as ranges, and the run of each bucket."""
        names = list_files(self.spark, f"{self.path}/commits")
        if not names:
            return {"number": 0, "source": None, "batches": [], "runs": {}, "arrivals": None}
        return json.loads(read_small_file(self.spark, f"{self.path}/commits/{names[-1]}"))

    def committed(self) -> list[int]:
        """Numbers of the merged batches."""
        return sorted(n for first, last in self._newest()["batches"] for n in range(first, last + 1))

    def _read(self, runs: dict[str, str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        folders = [f"{self.path}/state/{run}/bucket={bucket}" for bucket, run in sorted(runs.items())]
        return self.spark.read.schema(STATE_SCHEMA.rsplit(",", 1)[0]).parquet(*folders)

    def _head_for(self, source: str) -> dict:
        """The newest commit, with its arrivals folded into buckets; fails if it is of another source."""
        self._head = self._head or self._newest()
        if self._head["source"] not in (None, source):
            raise ValueError(f"the store {self.path} holds the batches of another source; give this one a store of its own")
        if self._head.get("arrivals"):
            self._fold()
        return self._head

    def _commit(self, **changes) -> None:
        head = self._head | changes | {"number": self._head["number"] + 1}
        write_small_file(self.spark, f"{self.path}/commits/{head['number']:010d}", json.dumps(head))
        self._head = head

    def merge(self, clicks: DataFrame, batch_id: int, source: str = "") -> bool:
        """Merge one batch of raw click rows; returns False when the batch was already committed.

        Batch numbers only tell batches of one ``source`` apart, so a store refuses those of another. One
        process at a time may merge into a store.
        """
        head = self._head_for(source)
        if any(first <= batch_id <= last for first, last in head["batches"]):
            return False
        runs = head["runs"] | self._rewrite(windowed_clicks(clicks, self.cfg), head["runs"])
        self._commit(source=source, batches=_with_batch(head["batches"], batch_id), runs=runs)
        return True

    def merge_waiting(self, clicks: DataFrame, batch: F.Column, source: str = "") -> list[int]:
        """Merge all batches of ``clicks`` that are not merged yet, in the order of their numbers ``batch``.

        Each has a commit of its own, after which the table holds that batch and those before it. Returns their numbers.
        """
        done = self._head_for(source)["batches"]
        numbers = [r[0] for r in clicks.select(batch.alias("batch")).distinct().orderBy("batch").collect()]  # one row per batch
        waiting = [n for n in numbers if not any(first <= n <= last for first, last in done)]
        if not waiting:
            return []
        merged = reduce(F.Column.__or__, [F.col("batch").between(first, last) for first, last in done], F.lit(False))
        rows = clicks.withColumn("batch", batch).where(in_window("date", self.cfg) & ~merged)
        path = f"{self.path}/arrivals/{uuid.uuid4().hex}"
        rows.groupBy(*KEY, *CLICK).agg(F.min("batch").alias("batch")).write.parquet(path)
        for n in waiting:
            self._commit(source=source, batches=_with_batch(self._head["batches"], n), arrivals={"path": path, "last": n})
        self._fold()
        return waiting

    def _arrived(self, arrivals: dict) -> DataFrame:
        """Rows of the arrivals' committed batches."""
        return self.spark.read.parquet(arrivals["path"]).where(F.col("batch") <= arrivals["last"])

    def _fold(self) -> None:
        head = self._head
        self._commit(runs=head["runs"] | self._rewrite(self._arrived(head["arrivals"]), head["runs"]), arrivals=None)

    def _rewrite(self, batch: DataFrame, runs: dict[str, str]) -> dict[str, str]:
        """Write the buckets that ``batch`` touches anew; returns the run that now holds each of them."""
        touched = {str(r[0]) for r in batch.select(bucket_of_key()).distinct().collect()}  # at most all bucket numbers
        if not touched:
            return {}
        run = uuid.uuid4().hex
        merged = self._merged(self._read({b: r for b, r in runs.items() if b in touched}), batch)
        merged.withColumn("bucket", bucket_of_key()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/state/{run}")
        return dict.fromkeys(touched, run)

    def _merged(self, old: DataFrame, batch: DataFrame) -> DataFrame:
        """``old`` state with the rows of ``batch`` that it doesn't hold yet."""
        unlisted = {"total": 1, "g_other_activity": 1}
        counted = F.struct(*[F.coalesce(c, F.lit(unlisted.get(c, 0))).alias(c) for c in SUMS])
        known = batch.join(self._resources, [*COHORT, "id_site"], "left").withColumn("counted", counted)
        click = F.struct(*[F.col(c).cast("bigint").alias(c) for c in CLICK])
        arrived = known.groupBy(*KEY).agg(F.collect_set(F.struct(click.alias("click"), "counted")).alias("arrived"))
        both = old.join(arrived, list(KEY), "full_outer").withColumn("clicks", F.coalesce("clicks", F.array().cast(old.schema["clicks"].dataType)))
        fresh = both.withColumn("fresh", F.expr("coalesce(filter(arrived, x -> not array_contains(clicks, x.click)), array())"))

        def added(c: str) -> F.Column:
            return F.expr(f"aggregate(fresh, 0L, (sum, x) -> sum + coalesce(x.click.sum_click, 0L) * x.counted.{c})")

        return fresh.select(*KEY, *[(F.coalesce(c, F.lit(0)) + added(c)).alias(c) for c in SUMS], F.concat("clicks", "fresh.click").alias("clicks"))

    def features(self) -> DataFrame:
        """The 17 window click features per key from the newest commit."""
        s, days = self.cfg.suffix, F.array_distinct("clicks.date")
        total, active = F.col("total"), F.size(days).cast("bigint")
        head = self._newest()
        state = self._read(head["runs"])
        if head.get("arrivals"):
            state = self._merged(state, self._arrived(head["arrivals"]))
        return state.select(
            *KEY, total.alias(f"total_clicks{s}"), F.array_min(days).alias(f"first_activity_day{s}"),
            active.alias(f"active_days{s}"), F.size(F.array_distinct("clicks.id_site")).cast("bigint").alias(f"unique_sites{s}"),
            F.col("recommended").alias(f"recommended_clicks{s}"),
            *[F.col(f"g_{g}").alias(f"{g}_clicks{s}") for g in ACTIVITY_GROUPS],
            ratio_or_zero(total, active).alias(f"clicks_per_active_day{s}"),
            (F.lit(self.cfg.window_end) - F.array_max(days)).cast("bigint").alias(f"days_since_last_activity{s}"),
            ratio_or_zero(F.col("recommended"), total).alias(f"recommended_click_ratio{s}"),
        )
