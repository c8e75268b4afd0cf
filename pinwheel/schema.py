"""Record layouts and cleaning rules of the pin pipeline.

One place for the field lists, Spark schemas and the placeholder strings, so
ingest, archive, batch and stream code agree on them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 11 fields of a pin record, in the record model's order.
RECORD_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Integer fields of the record model; every other field is text.
INT_FIELDS = ("index", "downloaded")

# Archive bookkeeping added by the archiver, then the folder partition values.
ARCHIVE_EXTRA = ("ingest_ts", "seq")
FOLDER_COLUMNS = ("year", "month", "day")
ARCHIVE_COLUMNS = RECORD_FIELDS + ARCHIVE_EXTRA + FOLDER_COLUMNS

# The ten columns of a clean pin row, in output order.
CLEAN_COLUMNS = (
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
    "category",
)

# Columns that identify a pin for deduplication.
DEDUP_KEYS = ("unique_id", "title", "description", "tag_list")

# Columns of which a record needs at least two to be kept.
CONTENT_COLUMNS = ("title", "description", "tag_list")

# Strings the scraper wrote for "missing", per column.
PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "follower_count": "User Info Error",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "image_src": "Image src error.",
}

# Text removed from save_location and is_image_or_video when cleaning.
SAVE_PREFIX = "Local save in "
STORY_MARKER = "(story page format)"


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True)


# The record as it travels on the topic: nullable, 32-bit integers.
RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.IntegerType(), True) if f in INT_FIELDS else _text(f) for f in RECORD_FIELDS]
)

# A raw archive row as stored: 64-bit integers, arrival time and number, folder values.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField(f, T.LongType(), True) if f in INT_FIELDS else _text(f) for f in RECORD_FIELDS]
    + [
        T.StructField("ingest_ts", T.TimestampType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
    + [_text(f) for f in FOLDER_COLUMNS]
)

# A clean pin row.
CLEAN_SCHEMA = T.StructType(
    [
        _text("unique_id"),
        _text("title"),
        _text("description"),
        T.StructField("follower_count", T.LongType(), True),
        _text("tag_list"),
        _text("is_image_or_video"),
        _text("image_src"),
        T.StructField("downloaded", T.BooleanType(), True),
        _text("save_location"),
        _text("category"),
    ]
)

# Columns of Spark's Kafka source; file stand-ins of the topic use the same.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

MESSAGE_ID = ("topic", "partition", "offset")


@dataclass(frozen=True)
class CleaningRules:
    """What the shared cleaning does, so the operators also fit other tables."""

    placeholders: dict = field(default_factory=lambda: dict(PLACEHOLDERS))
    keys: tuple = DEDUP_KEYS
    content: tuple = CONTENT_COLUMNS
    at_least: int = 2
    save_prefix: str = SAVE_PREFIX
    story_marker: str = STORY_MARKER
    columns: tuple = CLEAN_COLUMNS
    count_mode: str = "scaled"


PIN_RULES = CleaningRules()
LITERAL_RULES = CleaningRules(count_mode="literal")
