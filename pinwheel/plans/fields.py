"""Jobs over archive rows that apply one cleaning step or one field rule.

Each job takes the folder holding the tables and returns a DataFrame; the
field-rule jobs report each distinct input value once with its result, which
is how the rules are reviewed against the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel import operators as ops
from pinwheel.functions import (
    expand_count_suffix as expand_count_suffix_col,
    flag_to_bool as flag_to_bool_col,
    folder_values,
    object_key,
    parse_count as parse_count_col,
    parse_count_literal as parse_count_literal_col,
    sanitize_id as sanitize_id_col,
    strip_marker as strip_marker_col,
    strip_prefix as strip_prefix_col,
)
from pinwheel.plans import sql_parts as _s
from pinwheel.schema import ARCHIVE_COLUMNS, DEDUP_KEYS, RECORD_FIELDS
from pinwheel.session import work_folder
from pinwheel.sinks.kafka import topic_files_sink
from pinwheel.sources.tables import PIN_ARCHIVE, read_table


def _archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, PIN_ARCHIVE)


def value_rule(df: DataFrame, column: str, rule, alias: str, keep_null: bool = False) -> DataFrame:
    """Each distinct value of `column` with `rule` applied (one aggregate, then a projection)."""
    values = df.select(column)
    if not keep_null:
        values = values.filter(F.col(column).isNotNull())
    return values.distinct().select(column, rule(F.col(column)).alias(alias))


def null_sentinels(spark: SparkSession, tables: str) -> DataFrame:
    """Archive rows with the five placeholders turned into NULL."""
    return ops.null_sentinels(_archive(spark, tables)).select(*ARCHIVE_COLUMNS)


def require_non_null(spark: SparkSession, tables: str) -> DataFrame:
    """Archive rows as stored, keeping those with two of title, description, tag_list."""
    return ops.require_non_null(_archive(spark, tables)).select(*ARCHIVE_COLUMNS)


def project_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Archive rows reduced to the ten clean columns, values as stored."""
    return ops.project_clean(_archive(spark, tables))


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One archive row per dedup key as stored, the earliest arrival winning."""
    return ops.dedup_rows(_archive(spark, tables), DEDUP_KEYS, ("ingest_ts", "seq")).select(*ARCHIVE_COLUMNS)


def latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per folder day and storage id, the latest arrival, as the object store kept it."""
    keyed = _archive(spark, tables).filter(F.col("unique_id").isNotNull()).withColumn(
        "storage_id", sanitize_id_col("unique_id")
    )
    return ops.latest_per_key(keyed, ["year", "month", "day", "storage_id"]).select(*ARCHIVE_COLUMNS, "storage_id")


def preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first twenty archive rows by arrival number."""
    return ops.preview(_archive(spark, tables), 20, ("seq",)).select(*ARCHIVE_COLUMNS)


def expand_count_suffix(spark: SparkSession, tables: str) -> DataFrame:
    """Each follower-count text with k, M and B spelled out as zeros."""
    return value_rule(_archive(spark, tables), "follower_count", expand_count_suffix_col, "expanded")


def parse_count(spark: SparkSession, tables: str) -> DataFrame:
    """Each follower-count text with its whole-number value."""
    return value_rule(_archive(spark, tables), "follower_count", parse_count_col, "value")


def parse_count_literal(spark: SparkSession, tables: str) -> DataFrame:
    """Each follower-count text with its legacy 32-bit literal reading."""
    return value_rule(_archive(spark, tables), "follower_count", parse_count_literal_col, "value")


def strip_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Each save location with its path."""
    return value_rule(_archive(spark, tables), "save_location", strip_prefix_col, "path")


def strip_marker(spark: SparkSession, tables: str) -> DataFrame:
    """Each media type without the story-page marker."""
    return value_rule(_archive(spark, tables), "is_image_or_video", strip_marker_col, "media")


def flag_to_bool(spark: SparkSession, tables: str) -> DataFrame:
    """Each downloaded value, NULL included, with its boolean."""
    return value_rule(_archive(spark, tables), "downloaded", flag_to_bool_col, "flag", keep_null=True)


def sanitize_id(spark: SparkSession, tables: str) -> DataFrame:
    """Each pin id with its storage id."""
    return value_rule(_archive(spark, tables), "unique_id", sanitize_id_col, "storage_id")


def partition_key(spark: SparkSession, tables: str) -> DataFrame:
    """Folder values and object key each archived record gets from its arrival time and id."""
    df = _archive(spark, tables).filter(F.col("ingest_ts").isNotNull() & F.col("unique_id").isNotNull())
    y, m, d = folder_values("ingest_ts")
    return df.select(
        "seq", "unique_id", y.alias("year"), m.alias("month"), d.alias("day"),
        object_key("ingest_ts", "unique_id").alias("object_key"),
    )


def encode_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each archive row's record as JSON text in model order, with its arrival number."""
    return ops.encode_json(_archive(spark, tables), keep=("seq",), fields=RECORD_FIELDS)


def publish_records(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the archive's records to a topic in files, for a replay; returns the messages' values."""
    topic = work_folder(spark, "published")
    topic_files_sink(_archive(spark, tables), topic, "pins")
    return spark.read.parquet(topic).select(F.col("value").cast("string").alias("value"))


def clean_records(spark: SparkSession, tables: str) -> DataFrame:
    """The shared cleaning over the whole archive."""
    return ops.clean_records(_archive(spark, tables), order_by=("ingest_ts", "seq"))


# Expected-result SQL (DuckDB, tables as views named after them): what each job returns, stated in a second engine.


NULL_SENTINELS_SQL = _s.nulled_archive()

REQUIRE_NON_NULL_SQL = f"SELECT {_s.ARCHIVE_COLS} FROM pin_archive WHERE {_s.CONTENT_OK}"

PROJECT_CLEAN_SQL = f"SELECT {_s.CLEAN_COLS} FROM pin_archive"

DEDUP_ROWS_SQL = f"""
SELECT {_s.ARCHIVE_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {_s.KEYS}
    ORDER BY ingest_ts ASC NULLS LAST, seq ASC NULLS LAST, category ASC NULLS LAST, index ASC NULLS LAST,
      follower_count ASC NULLS LAST, is_image_or_video ASC NULLS LAST, image_src ASC NULLS LAST,
      downloaded ASC NULLS LAST, save_location ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST,
      day ASC NULLS LAST) AS rn
  FROM pin_archive) WHERE rn = 1
"""

LATEST_PER_KEY_SQL = f"""
SELECT {_s.ARCHIVE_COLS}, storage_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, month, day, storage_id
    ORDER BY ingest_ts DESC NULLS LAST, seq DESC NULLS LAST, category ASC NULLS LAST, index ASC NULLS LAST,
      unique_id ASC NULLS LAST, title ASC NULLS LAST, description ASC NULLS LAST, follower_count ASC NULLS LAST,
      tag_list ASC NULLS LAST, is_image_or_video ASC NULLS LAST, image_src ASC NULLS LAST,
      downloaded ASC NULLS LAST, save_location ASC NULLS LAST) AS rn
  FROM (SELECT *, {_s.storage_id()} AS storage_id FROM pin_archive WHERE unique_id IS NOT NULL))
WHERE rn = 1
"""

PREVIEW_SQL = f"SELECT {_s.ARCHIVE_COLS} FROM pin_archive ORDER BY seq ASC NULLS LAST LIMIT 20"

EXPAND_COUNT_SUFFIX_SQL = f"""
SELECT follower_count, {_s.expand('follower_count')} AS expanded
FROM (SELECT DISTINCT follower_count FROM pin_archive WHERE follower_count IS NOT NULL)
"""

PARSE_COUNT_SQL = f"""
SELECT follower_count, {_s.parse_count('follower_count')} AS value
FROM (SELECT DISTINCT follower_count FROM pin_archive WHERE follower_count IS NOT NULL)
"""

PARSE_COUNT_LITERAL_SQL = f"""
SELECT follower_count, {_s.parse_count_literal('follower_count')} AS value
FROM (SELECT DISTINCT follower_count FROM pin_archive WHERE follower_count IS NOT NULL)
"""

STRIP_PREFIX_SQL = """
SELECT save_location, replace(save_location, 'Local save in ', '') AS path
FROM (SELECT DISTINCT save_location FROM pin_archive WHERE save_location IS NOT NULL)
"""

STRIP_MARKER_SQL = """
SELECT is_image_or_video, replace(is_image_or_video, '(story page format)', '') AS media
FROM (SELECT DISTINCT is_image_or_video FROM pin_archive WHERE is_image_or_video IS NOT NULL)
"""

FLAG_TO_BOOL_SQL = """
SELECT downloaded, CASE WHEN downloaded IS NULL THEN NULL ELSE downloaded <> 0 END AS flag
FROM (SELECT DISTINCT downloaded FROM pin_archive)
"""

SANITIZE_ID_SQL = f"""
SELECT unique_id, {_s.storage_id()} AS storage_id
FROM (SELECT DISTINCT unique_id FROM pin_archive WHERE unique_id IS NOT NULL)
"""

_Y, _M, _D = _s.folder_text("ingest_ts")
PARTITION_KEY_SQL = f"""
SELECT seq, unique_id, {_Y} AS year, {_M} AS month, {_D} AS day,
  'raw_data/year=' || {_Y} || '/month=' || {_M} || '/day=' || {_D} || '/' || {_s.storage_id()} || '.json' AS object_key
FROM pin_archive WHERE ingest_ts IS NOT NULL AND unique_id IS NOT NULL
"""

CLEAN_RECORDS_SQL = f"""
WITH n AS ({_s.nulled_archive()}),
f AS (SELECT * FROM n WHERE {_s.CONTENT_OK}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY {_s.KEYS}
    ORDER BY ingest_ts ASC NULLS LAST, seq ASC NULLS LAST, category ASC NULLS LAST,
      follower_count ASC NULLS LAST, is_image_or_video ASC NULLS LAST, image_src ASC NULLS LAST,
      downloaded ASC NULLS LAST, save_location ASC NULLS LAST) AS rn
  FROM f)
SELECT {_s.clean_projection()} FROM r WHERE rn = 1
"""
