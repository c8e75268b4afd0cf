"""Publishing records to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinwheel.operators.records import to_messages
from pinwheel.schema import RECORD_FIELDS


def kafka_sink_options(servers: str, topic: str) -> dict:
    """Options of Spark's Kafka sink for one topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def kafka_sink(df: DataFrame, servers: str, topic: str, fields=RECORD_FIELDS, checkpoint: str | None = None):
    """Publish one keyless UTF-8 JSON message per row (needs the spark-sql-kafka connector).

    A batch DataFrame is published at once. A streaming one needs `checkpoint`
    and returns its StreamingQuery.
    """
    messages, options = to_messages(df, fields), kafka_sink_options(servers, topic)
    if not df.isStreaming:
        messages.write.format("kafka").options(**options).save()
        return None
    if not checkpoint:
        raise ValueError("a checkpoint location is required to publish a stream")
    return messages.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint).start()


def topic_files_sink(df: DataFrame, path: str, topic: str, fields=RECORD_FIELDS) -> None:
    """Append the messages Kafka would receive to Parquet files, in the Kafka source's columns.

    Each writing task stands in for a topic partition; offsets are unique within one call only.
    """
    messages = to_messages(df, fields).withColumns(
        {
            "topic": F.lit(topic),
            "partition": F.spark_partition_id(),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp(),
            "timestampType": F.lit(0),
        }
    )
    messages.write.mode("append").parquet(path)
