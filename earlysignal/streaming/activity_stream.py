"""Structured Streaming job that keeps the window click features current as click rows land.

The click log is read as a file stream; every micro-batch is merged into an
``ActivityStateStore`` through ``foreachBatch``. The stream's checkpoint
records which files each micro-batch holds, and the store records which
micro-batches are merged, so a stopped query restarts where it left off and
no row is counted twice. A new checkpoint numbers its micro-batches from zero
again, so it needs a new store; the old one refuses it. Late rows need no watermark: the state keeps every
distinct window row, and a row merges whenever it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from earlysignal.config import DEFAULT_CONFIG, FeatureConfig
from earlysignal.streaming.activity_state import ActivityStateStore


def start_activity_stream(
    spark: SparkSession, source: str, schema: StructType, vle: DataFrame, store_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1, cfg: FeatureConfig = DEFAULT_CONFIG, available_now: bool = True,
) -> tuple[StreamingQuery, ActivityStateStore]:
    """Start the stream over Parquet files at ``source``; returns the query and its state store."""
    store = ActivityStateStore(spark, store_dir, vle, cfg)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        stream = spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()["value"]  # the id that a restart keeps
        store.merge(batch, int(epoch_id), stream)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), store
