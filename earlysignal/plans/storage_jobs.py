"""Stored outputs: the reusable feature store, report CSV exports and the compacted click log."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlysignal.config import COHORT, DEFAULT_CONFIG, KEY, FeatureConfig
from earlysignal.operators import activity, catalog, features, literature, profiling, validation
from earlysignal.plans.feature_jobs import build_feature_store
from earlysignal.sources import load_course_tables, new_run_dir, shared_dir
from earlysignal.sources.csv_ingest import CSV_OPTIONS
from earlysignal.sources.storage import list_dirs, path_exists
from earlysignal.sources.tables import CourseTables, load_table


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count and an order-independent digest (sum of 64-bit row hashes, as a decimal).

    The hash function skips NULLs, so each column's NULL flag is hashed too: a
    value that moves to a neighbouring column changes the digest.
    """
    h = F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).cast("string").alias("digest"))


def input_fingerprints(tables: CourseTables) -> dict[str, list]:
    parts = [table_fingerprint(df).withColumn("table", F.lit(n)) for n, df in tables.as_dict().items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["table"]: [int(r["rows"]), r["digest"]] for r in union.collect()}  # six rows


@dataclass
class FeatureStoreResult:
    features: DataFrame
    row_counts: DataFrame
    reused: bool
    version: str


def refresh_feature_store(
    spark: SparkSession, folder: str, store: str, cfg: FeatureConfig = DEFAULT_CONFIG, force: bool = False
) -> FeatureStoreResult:
    """Reuse the stored feature table when inputs and settings match its manifest, else rebuild it.

    Each build goes to a new version folder; its manifest is written last, so
    an interrupted build is never reused.
    """
    tables = load_course_tables(spark, folder)
    manifest = {"window": [cfg.window_start, cfg.window_end], "columns": cfg.feature_columns(),
                "inputs": input_fingerprints(tables)}
    wanted = json.dumps(manifest, sort_keys=True)
    store = store.rstrip("/")
    if not force:
        for version in reversed(list_dirs(spark, store)):
            base = f"{store}/{version}"
            if not all(path_exists(spark, f"{base}/{p}") for p in ("_manifest", "features", "row_counts")):
                continue
            try:
                stored = spark.read.json(f"{base}/_manifest").first()["manifest"]
                if stored == wanted:
                    return FeatureStoreResult(spark.read.parquet(f"{base}/features"),
                                              spark.read.parquet(f"{base}/row_counts"), True, base)
            except Exception:  # an unreadable part means the version cannot be trusted
                continue
    version = f"{store}/{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    ft, counts, _ = build_feature_store(spark, folder, version, cfg)
    spark.createDataFrame([(wanted,)], "manifest STRING").coalesce(1).write.json(f"{version}/_manifest")
    return FeatureStoreResult(ft, counts, False, version)


def feature_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table from a store keyed by the input folder, rebuilt only when inputs or settings change."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return refresh_feature_store(spark, folder, f"{shared_dir(spark)}/feature_store/{key}").features


REPORT_TABLES = ("class_balance", "row_count_audit", "missing_value_counts", "feature_catalog", "signal_summary",
                 "literature_matrix")


def export_report_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the report tables as headed CSV, one folder each (replacing older output); list rows written."""
    tables = load_course_tables(spark, folder)
    ft = features.feature_table(tables).cache()
    frames = {
        "class_balance": profiling.class_balance(ft),
        "row_count_audit": validation.row_count_audit(tables),
        "missing_value_counts": profiling.missing_value_counts(ft),
        "feature_catalog": catalog.feature_catalog(ft, activity.activity_duplicate_count(tables.student_vle)),
        "signal_summary": profiling.signal_summary(ft),
        "literature_matrix": literature.literature_matrix(load_table(spark, folder, "paper_catalog"),
                                                          load_table(spark, folder, "paper_text")),
    }
    rows = []
    for name in REPORT_TABLES:
        path = f"{out.rstrip('/')}/{name}"
        frames[name].write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        written = spark.read.options(**CSV_OPTIONS).option("multiLine", True).csv(path).count()
        rows.append((name, written))
    ft.unpersist()
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT")


def report_table_export(spark: SparkSession, folder: str) -> DataFrame:
    return export_report_tables(spark, folder, new_run_dir(spark, "report_tables"))


def compact_click_log(spark: SparkSession, clicks: DataFrame, out: str) -> DataFrame:
    """Write the click log without exact repeats, partitioned by cohort, as a new version; return it.

    Readers take the newest version that is complete, so a new one replaces the
    old at the moment its last file is in place, and one that was interrupted
    is never read. Each task gets a range of students and days, sorts it, leaves
    out repeats of the row before and writes the rest in that order, so a large
    cohort is split over several tasks and a later reader finds a student's rows together.
    """
    out = out.rstrip("/")
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    student_day = (*KEY, "date")
    order = Window.partitionBy(*student_day).orderBy(*[c for c in clicks.columns if c not in student_day])
    numbered = clicks.repartitionByRange(*student_day).select("*", F.row_number().over(order).alias("number"), F.rank().over(order).alias("rank"))
    distinct = numbered.where("number = rank").select(*clicks.columns)  # of equal rows, the first has its rank as its number
    distinct.write.partitionBy(*COHORT).parquet(f"{out}/{version}")
    return read_compacted(spark, out)


def read_compacted(spark: SparkSession, out: str) -> DataFrame:
    complete = [v for v in list_dirs(spark, out) if path_exists(spark, f"{out.rstrip('/')}/{v}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete version of the click log in {out}")
    version = max(complete)
    df = spark.read.parquet(f"{out.rstrip('/')}/{version}")
    return df.select("code_module", "code_presentation", "id_student", "id_site", "date", "sum_click", "load_ts")


def click_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    return compact_click_log(spark, load_table(spark, folder, "student_vle"), new_run_dir(spark, "click_log"))
