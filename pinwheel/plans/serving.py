"""The serving table: repairing it, and bringing batch and stream rows into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel import operators as ops
from pinwheel.functions.text import strip_marker
from pinwheel.plans import sql_parts as _s
from pinwheel.plans.fields import CLEAN_RECORDS_SQL
from pinwheel.plans.topic import one_side_only, stream_rules_batch
from pinwheel.schema import CLEAN_COLUMNS, DEDUP_KEYS
from pinwheel.session import materialize
from pinwheel.sinks.served_keys import add_served_keys, maybe_served
from pinwheel.sources.tables import PIN_ARCHIVE, PIN_MESSAGES, SERVED_PINS, read_table


def _served(spark, tables):
    return read_table(spark, tables, SERVED_PINS).select(*CLEAN_COLUMNS)


def missing_keys(incoming: DataFrame, served: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """Rows of `incoming` whose dedup key (NULL equal to NULL) has no row in `served`."""
    served_keys = ops.key_columns(served, keys)
    return incoming.join(served_keys, ops.null_safe_join_condition(incoming, served_keys, keys), "left_anti")


def merge_serving(served: DataFrame, incoming: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """One row per dedup key: a served row where the key is served, else the incoming row."""
    kept = ops.any_per_key(served, keys)
    new = ops.any_per_key(missing_keys(incoming, served, keys), keys)
    return kept.unionByName(new)


def serving_dedup_repair(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table with rows identical in every column collapsed, written anew."""
    return materialize(ops.distinct_rows(_served(spark, tables)), spark, "served")


def upgrade_rows(served: DataFrame) -> DataFrame:
    """Rows of older cleaners in today's format, those that thereby become identical as one.

    They left a blank before the path in `save_location`, and the story-page
    marker or its brackets in `is_image_or_video`.
    """
    media = F.replace(strip_marker("is_image_or_video"), F.lit("()"), F.lit(""))
    return ops.distinct_rows(served.withColumns({"save_location": F.ltrim("save_location"), "is_image_or_video": media}))


def serving_upgrade(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table with the rows of older cleaners brought to today's format, written anew."""
    return materialize(upgrade_rows(_served(spark, tables)), spark, "served")


def serving_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Dedup keys of the serving table held by more than one distinct row, with counts.

    Sizes what an upsert by key would collapse, and shows the rows that
    disagree (an older cleaner's paths, edited fields) rather than plain
    replays.
    """
    served = _served(spark, tables)
    # Distinct rows first (replays collapse map-side), then per key.
    per_row = served.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*DEDUP_KEYS).agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.filter(F.col("variants") >= 2)


def serving_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table plus each clean archive row whose key it lacks."""
    served = _served(spark, tables)
    clean = ops.clean_records(read_table(spark, tables, PIN_ARCHIVE), order_by=("ingest_ts", "seq"))
    return materialize(served.unionByName(missing_keys(clean, served)), spark, "served")


def append_backfill(spark: SparkSession, tables: str, served: DataFrame, append) -> DataFrame:
    """Append to the serving table the clean archive rows whose key it lacks; returns them.

    `served` is the serving table as it stands and `append(df)` writes to it
    (for example `sinks.jdbc_sink` bound to its connection). The rows are
    written aside first, so the append does not read the table it grows; a
    second run finds nothing to add.
    """
    clean = ops.clean_records(read_table(spark, tables, PIN_ARCHIVE), order_by=("ingest_ts", "seq"))
    rows = materialize(missing_keys(clean, served.select(*CLEAN_COLUMNS)), spark, "serving-backfill")
    append(rows)
    return rows


def serving_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after an idempotent upsert of the stream leg's rows."""
    incoming = stream_rules_batch(read_table(spark, tables, PIN_MESSAGES))
    return materialize(merge_serving(_served(spark, tables), incoming), spark, "served")


def serving_append(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after appending the stream leg's rows as they come, without dedup."""
    incoming = stream_rules_batch(read_table(spark, tables, PIN_MESSAGES))
    return materialize(_served(spark, tables).unionByName(incoming), spark, "served")


def batch_stream_key_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Dedup keys kept by the batch clean of the archive but not the stream clean of the topic, and back."""
    batch = ops.clean_records(read_table(spark, tables, PIN_ARCHIVE), order_by=None).select(*DEDUP_KEYS)
    stream = stream_rules_batch(read_table(spark, tables, PIN_MESSAGES)).select(*DEDUP_KEYS)
    return one_side_only(batch, stream, list(DEDUP_KEYS), "batch_only", "stream_only")


def repair_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """Replace a serving table's contents with its distinct rows.

    The distinct rows are written to the shared checkpoint folder first, so the
    overwrite does not read the table it truncates.
    """
    current = spark.read.jdbc(url, table, properties=properties)
    repaired = materialize(ops.distinct_rows(current), spark, "serving-repair")
    repaired.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties)
    return repaired


def merge_batch_sink(look_up, append, key_filter: str):
    """A foreachBatch sink that appends only rows whose dedup key is not yet served.

    `look_up(keys)` returns the served rows that may have these keys, and
    `append(df)` writes to the serving table (see `sinks.jdbc_lookup` and
    `sinks.jdbc_sink`). Only keys that the Bloom filter in the folder
    `key_filter` has are looked up, so a batch doesn't read the whole table. For
    a table that already has rows, fill the filter by `sinks.add_served_keys` first.

    Keys enter the filter before their rows are appended, so none is served
    without being in it. A batch delivered again finds its keys and adds nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(ops.any_per_key(batch.select(*CLEAN_COLUMNS), DEDUP_KEYS), spark, "merge")
        served = look_up(maybe_served(rows, key_filter).select(*DEDUP_KEYS))
        new = materialize(missing_keys(rows, served), spark, "merge-new")
        add_served_keys(new, key_filter)
        append(new)

    return write


# Expected-result SQL (DuckDB, tables as views named after them): what each job returns, stated in a second engine.

SERVING_DEDUP_REPAIR_SQL = f"SELECT DISTINCT {_s.CLEAN_COLS} FROM served_pins"

SERVING_KEY_CONFLICTS_SQL = f"""
SELECT {_s.KEYS}, sum(copies)::BIGINT AS "rows", count(*) AS variants
FROM (SELECT {_s.CLEAN_COLS}, count(*) AS copies FROM served_pins GROUP BY ALL)
GROUP BY {_s.KEYS} HAVING count(*) >= 2
"""

_SAME_KEY = " AND ".join(f"s.{k} IS NOT DISTINCT FROM c.{k}" for k in DEDUP_KEYS)

SERVING_BACKFILL_SQL = f"""
WITH c AS ({CLEAN_RECORDS_SQL})
SELECT {_s.CLEAN_COLS} FROM served_pins
UNION ALL
SELECT {_s.CLEAN_COLS} FROM c WHERE NOT EXISTS (SELECT 1 FROM served_pins s WHERE {_SAME_KEY})
"""

_STREAM_KEYS = f"""
SELECT DISTINCT {_s.KEYS} FROM (
  SELECT unique_id, {_s.nulled('title')} AS title, {_s.nulled('description')} AS description,
    {_s.nulled('tag_list')} AS tag_list
  FROM (SELECT {', '.join(_s.parsed_fields('j'))} FROM ({_s.DECODED_MESSAGES})))
WHERE {_s.CONTENT_OK}
"""
_BATCH_KEYS = f"SELECT DISTINCT {_s.KEYS} FROM ({CLEAN_RECORDS_SQL})"

BATCH_STREAM_KEY_DIFF_SQL = f"""
SELECT {_s.KEYS}, 'batch_only' AS side FROM ({_BATCH_KEYS} EXCEPT {_STREAM_KEYS})
UNION ALL
SELECT {_s.KEYS}, 'stream_only' AS side FROM ({_STREAM_KEYS} EXCEPT {_BATCH_KEYS})
"""

# The stream leg's dedup keys; used to check the stream jobs, whose surviving rows are open.
STREAM_CLEAN_KEYS_SQL = _STREAM_KEYS

SERVING_UPGRADE_SQL = f"""
SELECT DISTINCT {_s.CLEAN_COLS} FROM (SELECT * REPLACE (ltrim(save_location, ' ') AS save_location,
  replace(replace(is_image_or_video, {_s.q(_s.STORY_MARKER)}, ''), '()', '') AS is_image_or_video) FROM served_pins)
"""
