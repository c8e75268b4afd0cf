"""The older one-object-per-record archive, seen through its versioned object listing.

A listing row is (version_id, object_key, last_modified, size_bytes, body), the
key being raw_data/year=YYYY/month=MM/day=DD/<storage id>.json.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinwheel.functions.dates import key_segment
from pinwheel.functions.records import as_generated, is_json_object, read_fields, scalar_int, scalar_text
from pinwheel.operators.dedup import first_per_key
from pinwheel.schema import ARCHIVE_COLUMNS, INT_FIELDS, RECORD_FIELDS
from pinwheel.sources.archive import as_date

KEY_PREFIX = "raw_data"


def day_prefix(day, prefix: str = KEY_PREFIX) -> str:
    d = as_date(day)
    return f"{prefix}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}/"


def versions_of_day(listing: DataFrame, day, prefix: str = KEY_PREFIX) -> DataFrame:
    """Object versions whose key lies in the day's folder (a prefix filter the scan can push down)."""
    return listing.filter(F.col("object_key").startswith(day_prefix(day, prefix)))


def latest_objects(listing: DataFrame) -> DataFrame:
    """The object store as a reader sees it: per key, a version with the greatest last_modified."""
    newest = first_per_key(listing, ["object_key"], ["last_modified"], descending=True)
    return newest.select(
        "object_key",
        key_segment("object_key", "year").alias("year"),
        key_segment("object_key", "month").alias("month"),
        key_segment("object_key", "day").alias("day"),
        "last_modified",
        "body",
    )


def object_records(objects: DataFrame, body: str = "body") -> DataFrame:
    """Archive rows read from object bodies: text fields as text, integers only from JSON integers.

    Bodies that are not JSON objects give no row; ingest_ts and seq are NULL.
    Two passes over a body read all fields, as VARIANTs and as text; the
    per-field reads work on those small values.
    """
    extra = [c for c in objects.columns if c not in ARCHIVE_COLUMNS and c != body]
    parsed = objects.filter(is_json_object(body)).select(
        *extra, "year", "month", "day",
        read_fields(body).alias("__r"),
        read_fields(body, kind="string").alias("__s"),
    )
    kinds = parsed.select(
        *extra, "year", "month", "day",
        *[F.col(f"__s.{f}").alias(f"__text_{f}") for f in RECORD_FIELDS],
        *[F.schema_of_variant(F.col(f"__r.{f}")).alias(f"__kind_{f}") for f in RECORD_FIELDS],
    )
    fields = [
        (scalar_int if f in INT_FIELDS else scalar_text)(F.col(f"__text_{f}"), F.col(f"__kind_{f}")).alias(f)
        for f in RECORD_FIELDS
    ]
    return kinds.select(
        as_generated(
            *fields,
            F.lit(None).cast("timestamp").alias("ingest_ts"),
            F.lit(None).cast("bigint").alias("seq"),
            "year",
            "month",
            "day",
            *extra,
        )
    )
