"""A stored feature table of which a refresh rebuilds only the cohorts whose input changed.

Layout under the store folder:

* ``parts/run=R``: the feature rows that refresh R built, in a folder per cohort;
* ``manifests/N``: for each cohort its input fingerprint and the run that holds
  its rows. The newest complete manifest is the table.

A manifest is written last. When a run stops before that, the old manifest still
describes the old rows, and the next refresh finds the same cohorts changed.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import COHORT, DEFAULT_CONFIG, KEY, FeatureConfig
from earlysignal.functions.joins import broadcast_if_small
from earlysignal.operators.features import feature_table
from earlysignal.sources import load_course_tables, new_run_dir
from earlysignal.sources.storage import list_dirs, path_exists
from earlysignal.sources.tables import CourseTables

MANIFEST = "code_module STRING, code_presentation STRING, fingerprint STRING, run STRING"


def cohort_fingerprints(tables: CourseTables, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One fingerprint per cohort over the settings and its rows in all six tables; submissions count to their assessment's cohort."""
    of_assessment = tables.assessments.select("id_assessment", *COHORT).dropDuplicates()
    rows = tables.as_dict() | {"student_assessment": tables.student_assessment.join(broadcast_if_small(of_assessment), "id_assessment")}

    def digests(name: str, df: DataFrame) -> DataFrame:
        # the hash skips NULLs, so their places are hashed too
        row = F.xxhash64(*[x for c in sorted(df.columns) for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)")
        return df.groupBy(*COHORT).agg(F.concat_ws(":", F.lit(name), F.count(F.lit(1)), F.sum(row)).alias("part"))

    parts = reduce(DataFrame.unionByName, [digests(n, df) for n, df in rows.items()])
    settings = F.lit(repr(cfg))
    return parts.groupBy(*COHORT).agg(F.sha2(F.concat(settings, F.array_join(F.array_sort(F.collect_list("part")), ";")), 256).alias("fingerprint"))


def _manifest(spark: SparkSession, store: str) -> DataFrame:
    complete = [n for n in list_dirs(spark, f"{store}/manifests") if path_exists(spark, f"{store}/manifests/{n}/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(f"{store}/manifests/{max(complete)}")


def read_cohort_store(spark: SparkSession, store: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored feature table as of the newest manifest; later refreshes don't change what was read."""
    parts = spark.read.parquet(f"{store}/parts")
    current = _manifest(spark, store).select(*COHORT, "run")  # a row per cohort
    return parts.join(broadcast_if_small(current), [*COHORT, "run"], "left_semi").select(*cfg.feature_columns())


def refresh_cohort_store(spark: SparkSession, tables: CourseTables, store: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild the cohorts whose fingerprint changed and return them; the files of all others stay as they are."""
    now, old = cohort_fingerprints(tables, cfg), _manifest(spark, store)
    run = f"r{uuid.uuid4().hex}"
    kept = now.join(old, [*COHORT, "fingerprint"], "left").withColumn("new", F.col("run").isNull())
    manifest = kept.select(*COHORT, "fingerprint", F.coalesce("run", F.lit(run)).alias("run"), "new").checkpoint()
    changed = manifest.where("new").select(*COHORT)
    if not changed.isEmpty() or old.count() != manifest.count():
        few = broadcast_if_small(changed)
        of_changed = {n: df.join(few, list(COHORT), "left_semi") for n, df in tables.as_dict().items() if n != "student_assessment"}
        # folders are named by copies of the codes: a code read from a folder's name may turn into a number
        folders = {f"of_{c}": F.col(c) for c in COHORT}
        built = feature_table(replace(tables, **of_changed), cfg).withColumns(folders)
        built.write.partitionBy(*folders).parquet(f"{store}/parts/run={run}")
        number = len(list_dirs(spark, f"{store}/manifests"))
        manifest.drop("new").write.parquet(f"{store}/manifests/{number:08d}")
    return changed


def refresh_after_new_clicks(spark: SparkSession, tables: CourseTables, store: str, since: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh the store with the clicks landed before ``since`` (UTC), then with all, and report per cohort what the second run changed."""
    landed = F.unix_micros("load_ts") < F.unix_micros(F.to_timestamp(F.lit(f"{since}+00:00")))
    refresh_cohort_store(spark, replace(tables, student_vle=tables.student_vle.where(landed)), store, cfg)
    before = read_cohort_store(spark, store, cfg)
    refreshed = refresh_cohort_store(spark, tables, store, cfg)
    values = F.struct(*cfg.activity_columns())
    both = read_cohort_store(spark, store, cfg).select(*KEY, values.alias("now")).join(before.select(*KEY, values.alias("before")), list(KEY), "left")
    rows = both.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("enrolments"), F.count_if(~F.col("now").eqNullSafe(F.col("before"))).alias("changed_enrolments"))
    flags = broadcast_if_small(refreshed.withColumn("refreshed", F.lit(True)))
    return rows.join(flags, list(COHORT), "left").select(*COHORT, F.coalesce("refreshed", F.lit(False)).alias("refreshed"), "enrolments", "changed_enrolments")


def cohort_store_refresh(spark: SparkSession, folder: str, since: str = "2023-11-01 00:00:00") -> DataFrame:
    """Which cohorts a refresh rebuilds after new clicks landed, and how many enrolments that changes."""
    return refresh_after_new_clicks(spark, load_course_tables(spark, folder), new_run_dir(spark, "cohort_store"), since)
