"""Batch upserts of click rows grouped by the UTC day they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import DEFAULT_CONFIG, FeatureConfig
from earlysignal.sources import new_run_dir
from earlysignal.sources.tables import load_table
from earlysignal.streaming.activity_state import ActivityStateStore

#: Commit id of the rows without a landing time; they are merged first.
NO_LANDING_DAY = -1


def landing_day(ts: str = "load_ts") -> F.Column:
    """Number of the UTC calendar day a row landed (days since 1970-01-01), whatever the session time zone."""
    return F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("bigint")


def upsert_by_landing_day(store: ActivityStateStore, clicks: DataFrame) -> list[int]:
    """Merge click rows in landing-day order, one commit per UTC day.

    A restarted run skips the days already recorded and safely redoes an
    interrupted one. Days on which no click of the window landed are only
    recorded. Returns the commit ids merged by this call.
    """
    return store.merge_waiting(clicks, F.coalesce(landing_day(), F.lit(NO_LANDING_DAY)).cast("bigint"))


def incremental_activity_upsert(spark: SparkSession, folder: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the window click features current by merging the click log in landing-day order."""
    store = ActivityStateStore(spark, new_run_dir(spark, "activity_upsert"), load_table(spark, folder, "vle"), cfg)
    upsert_by_landing_day(store, load_table(spark, folder, "student_vle"))
    return store.features()
