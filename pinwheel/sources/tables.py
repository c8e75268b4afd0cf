"""The tables a deployment reads, stored as Parquet named `<table>.parquet` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PIN_REQUESTS = "pin_requests"
PIN_MESSAGES = "pin_messages"
PIN_ARCHIVE = "pin_archive"
ARCHIVE_OBJECTS = "archive_objects"
SERVED_PINS = "served_pins"
TOPIC_COMMITS = "topic_commits"


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of the folder `tables`."""
    return spark.read.parquet(table_path(tables, name))
