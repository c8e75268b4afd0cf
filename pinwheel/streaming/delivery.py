"""Handing micro-batches to sinks, with their batch ids."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed to the shared folder).

    Set before a query first starts on a checkpoint; the provider is recorded there.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def foreach_batch(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `sink(batch_df, batch_id)` once per micro-batch.

    A checkpoint is required: a restart resumes after the last committed batch,
    and a batch that failed midway is re-run with the same id, so sinks can use
    the id to make their writes idempotent.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@contextmanager
def drain_only(spark: SparkSession):
    """Within the block, queries run no micro-batch without new data.

    For runs that stop once the input is drained and have no event-time
    watermark: Spark would otherwise end them with one more batch that only
    expires state, which the next run does anyway. With an event-time
    watermark that batch also records the advanced watermark a restarted run
    starts from, so do not use it there. The session setting is restored
    afterwards.
    """
    before = spark.conf.get(_NO_DATA_BATCHES, None)
    spark.conf.set(_NO_DATA_BATCHES, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_NO_DATA_BATCHES)
        else:
            spark.conf.set(_NO_DATA_BATCHES, before)


def run_available(
    df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, skip_idle_batch: bool = False
) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed.

    `skip_idle_batch` (only for queries without an event-time watermark) runs
    the query under `drain_only`.
    """
    if skip_idle_batch:
        with drain_only(df.sparkSession):
            q = foreach_batch(df, sink, checkpoint, trigger={"availableNow": True})
            q.awaitTermination()
    else:
        q = foreach_batch(df, sink, checkpoint, trigger={"availableNow": True})
        q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return q


def batch_files_sink(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A sink writing each micro-batch to `path/batch_id=N`, replacing that folder on a re-run.

    Re-running a batch rewrites only its own folder, so the output holds each
    batch exactly once; reading `path` gives the id back as column `batch_id`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def read_batch_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """What `batch_files_sink` wrote, with `batch_id` as BIGINT."""
    df = spark.read.format(fmt).load(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))
