"""The daily batch job and the jobs that read, repair and compare archive days.

The daily job takes a day (yesterday in UTC by default). The table-folder jobs
run for the most recent folder day in the archive, the day a scheduled run
would have just closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel import operators as ops
from pinwheel.functions import folder_date, json_field_text, key_segment, sanitize_id, utc_date
from pinwheel.plans import sql_parts as _s
from pinwheel.schema import ARCHIVE_COLUMNS, LITERAL_RULES, PIN_RULES, CleaningRules
from pinwheel.sinks.archive import compact_day, refile_archive_store
from pinwheel.session import work_folder
from pinwheel.sources.archive import as_date, latest_day, read_archive, rows_of_day, write_archive
from pinwheel.sources.archive import scan_day as scan_day_folder
from pinwheel.sources.objects import latest_objects, object_records, versions_of_day
from pinwheel.sources.tables import ARCHIVE_OBJECTS, PIN_ARCHIVE, read_table


def clean_day(day_rows: DataFrame, rules: CleaningRules = PIN_RULES) -> DataFrame:
    """The daily clean of one day's archive rows.

    The object store held one object per storage id and day, so the latest
    arrival per storage id stands in for it; the shared rules then apply (their
    dedup finds nothing more, so it is not run again).
    """
    needed = [c for c in day_rows.columns if c in set(rules.columns) | {"ingest_ts", "seq"}]
    keyed = day_rows.select(*needed).filter(F.col("unique_id").isNotNull()).withColumn("storage_id", sanitize_id("unique_id"))
    latest = ops.latest_per_key(keyed, ["storage_id"])
    out = ops.null_sentinels(latest, rules.placeholders)
    out = ops.require_non_null(out, rules.content, rules.at_least)
    return ops.project_clean(ops.normalise_fields(out, rules), rules.columns)


def run_daily(spark: SparkSession, root: str, day=None, fmt: str = "json", rules: CleaningRules = PIN_RULES) -> DataFrame:
    """The scheduled daily job over a folder archive: one day's folder (yesterday in UTC by default), cleaned.

    Only that day's folder is listed and read; a day without a folder gives
    no rows.
    """
    return clean_day(scan_day_folder(spark, root, day, fmt), rules)


def clean_days(archive: DataFrame, rules: CleaningRules = PIN_RULES, order_by=("ingest_ts", "seq")) -> DataFrame:
    """The daily clean of every folder day at once, labelled by day; the latest by `order_by` counts.

    Days are independent, so the whole archive is one job keyed by
    (day, storage id) rather than one job per day.
    """
    needed = [c for c in archive.columns if c in {*rules.columns, *order_by, "year", "month", "day"}]
    keyed = archive.select(*needed).filter(F.col("unique_id").isNotNull()).withColumn("storage_id", sanitize_id("unique_id"))
    latest = ops.latest_per_key(keyed, ["year", "month", "day", "storage_id"], order_by)
    out = ops.null_sentinels(latest, rules.placeholders)
    out = ops.require_non_null(out, rules.content, rules.at_least)
    return ops.normalise_fields(out, rules).select("year", "month", "day", *rules.columns)


def clean_object_day(listing: DataFrame, day, rules: CleaningRules = PIN_RULES) -> DataFrame:
    """The daily clean over the one-object-per-record store: newest version per key, then the rules."""
    newest = latest_objects(versions_of_day(listing, day))
    records = object_records(newest).filter(F.col("unique_id").isNotNull())
    out = ops.null_sentinels(records, rules.placeholders)
    out = ops.require_non_null(out, rules.content, rules.at_least)
    return ops.normalise_fields(out, rules).select("object_key", *rules.columns)


def _archive(spark, tables):
    return read_table(spark, tables, PIN_ARCHIVE)


def _run_day(archive: DataFrame, day):
    return as_date(day) if day is not None else latest_day(archive)


def scan_day(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """All archive rows filed under one day (the latest archived day unless given)."""
    archive = _archive(spark, tables)
    return rows_of_day(archive, _run_day(archive, day)).select(*ARCHIVE_COLUMNS)


def daily_clean(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """The daily job: one day's archive rows cleaned to clean pin rows."""
    archive = _archive(spark, tables)
    return clean_day(rows_of_day(archive, _run_day(archive, day)))


def daily_clean_literal(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """The daily job with the legacy 32-bit literal count reading."""
    archive = _archive(spark, tables)
    return clean_day(rows_of_day(archive, _run_day(archive, day)), LITERAL_RULES)


def daily_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The daily job for every archived day, written by day and read back."""
    out = work_folder(spark, "backfill")
    write_backfill(spark, tables, out)
    return read_backfill(spark, out)


def write_backfill(spark: SparkSession, tables: str, out: str, fmt: str = "parquet") -> None:
    """Write the backfill partitioned by day, replacing only the days it holds."""
    (
        clean_days(_archive(spark, tables))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day")
        .format(fmt)
        .save(out)
    )


def read_backfill(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Clean rows written by `write_backfill`, folder values read back as zero-padded text."""
    from pyspark.sql import types as T

    from pinwheel.schema import CLEAN_SCHEMA

    schema = T.StructType(CLEAN_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ("year", "month", "day")])
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select("year", "month", "day", *[f.name for f in CLEAN_SCHEMA.fields])


def _objects(spark, tables):
    return read_table(spark, tables, ARCHIVE_OBJECTS)


def _latest_object_day(listing: DataFrame):
    return latest_day(
        listing.select(*[key_segment("object_key", c).alias(c) for c in ("year", "month", "day")])
    )


def scan_object_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The object store as a reader sees it: the newest version of each object."""
    return latest_objects(_objects(spark, tables))


def daily_clean_objects(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """The daily job over the one-object-per-record store for one day."""
    listing = _objects(spark, tables)
    d = as_date(day) if day is not None else _latest_object_day(listing)
    return clean_object_day(listing, d)


def scan_day_both_layouts(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """One day's rows from the JSON Lines archive and the object store together."""
    archive = _archive(spark, tables)
    d = _run_day(archive, day)
    lines = rows_of_day(archive, d).select(*ARCHIVE_COLUMNS)
    objects = object_records(latest_objects(versions_of_day(_objects(spark, tables), d))).select(*ARCHIVE_COLUMNS)
    return lines.unionByName(objects)


def migrate_object_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Every object of the old one-object-per-record store as archive rows, newest version per key.

    What moving the old store into the JSON Lines archive writes; see
    `write_migrated_objects`.
    """
    return object_records(latest_objects(_objects(spark, tables))).select(*ARCHIVE_COLUMNS)


def write_migrated_objects(spark: SparkSession, tables: str, root: str) -> None:
    """Append the old store's records to the day folders of the archive at `root`."""
    write_archive(migrate_object_archive(spark, tables), root)


def _as_archive(spark: SparkSession, rows: DataFrame) -> str:
    """The rows in an archive of day folders; returns its root."""
    root = work_folder(spark, "archive")
    write_archive(rows.select(*ARCHIVE_COLUMNS), root)
    return root


def archive_compact_day(spark: SparkSession, tables: str, day=None) -> DataFrame:
    """One archived day after its files were replaced by a few large ones without retried-write repeats."""
    archive = _archive(spark, tables)
    day = _run_day(archive, day)
    root = _as_archive(spark, rows_of_day(archive, day))
    compact_day(spark, root, day)
    return scan_day_folder(spark, root, day).select(*ARCHIVE_COLUMNS)


def refile_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The archive after its misfiled rows were moved to the folder of their arrival date; other days stay untouched."""
    root = _as_archive(spark, _archive(spark, tables))
    refile_archive_store(spark, root)
    return read_archive(spark, root).select(*ARCHIVE_COLUMNS)


def misfiled_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Archive rows whose folder day is not the UTC date of their arrival, with the days off."""
    df = _archive(spark, tables).filter(F.col("ingest_ts").isNotNull())
    arrived = utc_date("ingest_ts")
    filed = folder_date()
    wrong = filed.isNull() | (filed != arrived)
    return df.filter(wrong).select(
        "year", "month", "day", "ingest_ts", "seq", "unique_id",
        F.date_diff(filed, arrived).cast("int").alias("days_off"),
    )


def object_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Object keys whose versions carry two or more pin ids, with the ids and version count."""
    listing = _objects(spark, tables).select("object_key", json_field_text("body", "unique_id").alias("uid"))
    # Distinct (key, id) pairs first: a hot key with many versions of one id shrinks map-side.
    per_key = listing.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.collect_set("uid")).alias("ids"),
    )
    return per_key.filter(F.size("ids") >= 2).select("object_key", "ids", "n_versions")


def infer_archive_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The field types the stored object bodies imply, inferred rather than declared.

    One row per top-level field: its merged type over all bodies that carry it,
    how many object bodies carry it, and how many hold JSON null there.
    """
    # Bodies that are not JSON objects give no map and so no rows.
    as_map = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    fields = _objects(spark, tables).select(F.explode(as_map).alias("field", "value"))
    return fields.groupBy("field").agg(
        F.schema_of_variant_agg("value").alias("type"),
        F.count(F.lit(1)).alias("bodies"),
        F.count_if(F.is_variant_null("value")).alias("nulls"),
    )


def record_schema_of(inferred: DataFrame):
    """A Spark schema from `infer_archive_schema` output (one row per field, so small)."""
    from pyspark.sql import types as T

    fields = []
    for row in inferred.orderBy("field").collect():
        t = row["type"].upper()
        if t in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
            dt = T.LongType()
        elif t.startswith("DECIMAL") or t in ("DOUBLE", "FLOAT"):
            dt = T.DoubleType()
        elif t == "BOOLEAN":
            dt = T.BooleanType()
        else:
            dt = T.StringType()
        fields.append(T.StructField(row["field"], dt, True))
    return T.StructType(fields)


# Expected-result SQL (DuckDB, tables as views named after them): what each job returns, stated in a second engine.

_LATEST = _s.LATEST_ARCHIVE_DAY
_DAY_ROWS = f"SELECT * FROM pin_archive WHERE {_s.on_day(_LATEST)}"

SCAN_DAY_SQL = f"SELECT {_s.ARCHIVE_COLS} FROM pin_archive WHERE {_s.on_day(_LATEST)}"


def _daily_sql(count: str, partition: str, lead: str) -> str:
    exclude = ("ingest_ts", "seq", "index", "year", "month", "day") + tuple(c.strip() for c in partition.split(","))
    return f"""
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY {partition}
    ORDER BY ingest_ts DESC NULLS LAST, seq DESC NULLS LAST{_s.tie_order(_s.ARCHIVE_COLS, exclude)}) AS rn
  FROM (SELECT *, {_s.storage_id()} AS storage_id FROM ({{rows}}) WHERE unique_id IS NOT NULL)),
n AS (SELECT * REPLACE ({', '.join(f'{_s.nulled(c)} AS {c}' for c in _s.PLACEHOLDERS)}) FROM k WHERE rn = 1)
SELECT {lead}{_s.clean_projection(count)} FROM n WHERE {_s.CONTENT_OK}
"""


DAILY_CLEAN_SQL = _daily_sql("bigint", "storage_id", "").replace("{rows}", _DAY_ROWS)
DAILY_CLEAN_LITERAL_SQL = _daily_sql("int", "storage_id", "").replace("{rows}", _DAY_ROWS)
#: The daily clean of every day among the archive rows that stand for `{rows}`.
DAYS_SQL = _daily_sql("bigint", "year, month, day, storage_id", "year, month, day, ")
DAILY_BACKFILL_SQL = DAYS_SQL.replace("{rows}", "SELECT * FROM pin_archive")

SCAN_OBJECT_ARCHIVE_SQL = _s.latest_objects()

_OBJECT_DAY = (
    "(SELECT max(TRY_CAST(y || '-' || m || '-' || d AS DATE)) FROM (SELECT "
    f"{_s.key_segment('object_key', 'year')} AS y, {_s.key_segment('object_key', 'month')} AS m, "
    f"{_s.key_segment('object_key', 'day')} AS d FROM archive_objects))"
)

DAILY_CLEAN_OBJECTS_SQL = f"""
WITH o AS ({_s.latest_objects(f"starts_with(object_key, {_s.day_prefix(_OBJECT_DAY)})")}),
r AS (SELECT object_key, {_s.object_fields('j')} FROM (SELECT *, {_s.valid_json('body')} AS j FROM o) WHERE {_s.is_object('j')}),
n AS (SELECT * REPLACE ({', '.join(f'{_s.nulled(c)} AS {c}' for c in _s.PLACEHOLDERS)}) FROM r WHERE unique_id IS NOT NULL)
SELECT object_key, {_s.clean_projection()} FROM n WHERE {_s.CONTENT_OK}
"""

SCAN_DAY_BOTH_LAYOUTS_SQL = f"""
SELECT {_s.ARCHIVE_COLS} FROM pin_archive WHERE {_s.on_day(_LATEST)}
UNION ALL
SELECT {_s.object_fields('j')}, NULL::TIMESTAMPTZ AS ingest_ts, NULL::BIGINT AS seq, year, month, day
FROM (SELECT *, {_s.valid_json('body')} AS j
      FROM ({_s.latest_objects(f"starts_with(object_key, {_s.day_prefix(_LATEST)})")}))
WHERE {_s.is_object('j')}
"""

ARCHIVE_COMPACT_DAY_SQL = f"SELECT DISTINCT {_s.ARCHIVE_COLS} FROM pin_archive WHERE {_s.on_day(_LATEST)}"

_FY, _FM, _FD = _s.folder_text("ingest_ts")
REFILE_ARCHIVE_SQL = f"""
SELECT category, index, unique_id, title, description, follower_count, tag_list, is_image_or_video,
  image_src, downloaded, save_location, ingest_ts, seq,
  CASE WHEN ingest_ts IS NULL THEN year ELSE {_FY} END AS year,
  CASE WHEN ingest_ts IS NULL THEN month ELSE {_FM} END AS month,
  CASE WHEN ingest_ts IS NULL THEN day ELSE {_FD} END AS day
FROM pin_archive
"""

MISFILED_ROWS_SQL = f"""
SELECT year, month, day, ingest_ts, seq, unique_id, CAST(fd - {_s.utc_date('ingest_ts')} AS INTEGER) AS days_off
FROM (SELECT *, {_s.folder_date()} AS fd FROM pin_archive WHERE ingest_ts IS NOT NULL)
WHERE fd IS NULL OR fd <> {_s.utc_date('ingest_ts')}
"""

MIGRATE_OBJECT_ARCHIVE_SQL = f"""
SELECT {_s.object_fields('j')}, NULL::TIMESTAMPTZ AS ingest_ts, NULL::BIGINT AS seq, year, month, day
FROM (SELECT *, {_s.valid_json('body')} AS j FROM ({_s.latest_objects()}))
WHERE {_s.is_object('j')}
"""

OBJECT_KEY_COLLISIONS_SQL = f"""
SELECT object_key, list_sort(list(DISTINCT uid) FILTER (WHERE uid IS NOT NULL)) AS ids, count(*) AS n_versions
FROM (SELECT object_key, {_s.json_text_field(_s.valid_json('body'), 'unique_id')} AS uid FROM archive_objects)
GROUP BY object_key HAVING count(DISTINCT uid) >= 2
"""
