"""Jobs over the topic export: parsing, checking, positions, lateness and completeness.

Per-partition sequence questions (late messages, offset gaps) are answered in
fixed-size offset blocks: a window runs inside each (topic, partition, block)
and a small per-block summary carries what earlier or later blocks hold. One
Kafka partition, however large, is never a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel import operators as ops
from pinwheel.functions import read_record_field, sanitize_id, utc_date
from pinwheel.functions.dates import folder_date
from pinwheel.operators.dedup import first_per_key
from pinwheel.plans import sql_parts as _s
from pinwheel.schema import MESSAGE_ID
from pinwheel.session import materialize, work_folder
from pinwheel.sources.tables import PIN_ARCHIVE, PIN_MESSAGES, TOPIC_COMMITS, read_table
from pinwheel.streaming.archiver import archived_rows, classify_messages, quarantined_rows

# Offsets per block for the per-partition sequence jobs.
OFFSET_BLOCK = 1 << 20


def _messages(spark, tables):
    return read_table(spark, tables, PIN_MESSAGES)


def parse_json(spark: SparkSession, tables: str) -> DataFrame:
    """Every message with its value read as a record (the stream leg's parse)."""
    return ops.parse_json(_messages(spark, tables), "value", keep=MESSAGE_ID)


def validate_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Every message checked against the record model, with the fields at fault; failing ones are also set aside."""
    checked = materialize(ops.validate_records(_messages(spark, tables), "value", keep=MESSAGE_ID), spark, "checked-messages")
    ops.rejected(checked).select(*MESSAGE_ID, "errors").write.parquet(work_folder(spark, "quarantine"))
    return checked


def invalid_message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that cannot become archive records, each with the first reason that applies, as set aside."""
    return materialize(quarantined_rows(classify_messages(_messages(spark, tables))), spark, "quarantine")


def hot_pins_top20(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The pin ids with the most messages, ranked."""
    ids = _messages(spark, tables).select(read_record_field(F.col("value").cast("string"), "unique_id").alias("unique_id"))
    counts = ids.filter(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("unique_id").asc()).limit(n)
    # The window sees at most n rows.
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("unique_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "unique_id", "messages")


def topic_partition_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: messages, share of the topic, distinct pins, and the busiest pin's share.

    Shows where a hot pin concentrates load before it reaches a keyed
    shuffle. Pins are counted per (partition, id) first, reduced map-side;
    the busiest pin per partition is a partial top-1, not a collected group.
    """
    msgs = _messages(spark, tables).select(
        "topic", "partition", read_record_field(F.col("value").cast("string"), "unique_id").alias("unique_id")
    )
    per_pin = msgs.groupBy("topic", "partition", "unique_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.max(F.when(F.col("unique_id").isNotNull(), F.struct("n", "unique_id")))
    per_part = per_pin.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("messages"), F.count("unique_id").alias("pins"), busiest.alias("top")
    )
    total = F.sum("messages").over(Window.partitionBy("topic"))
    return per_part.select(
        "topic", "partition", "messages",
        (F.col("messages") / total).alias("share_of_topic"),
        "pins", F.col("top.unique_id").alias("top_pin"),
        F.coalesce("top.n", F.lit(0).cast("bigint")).alias("top_pin_messages"),
    )


def approx_distinct_pins_daily(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of message time: exact message count and approximate distinct pins."""
    msgs = _messages(spark, tables).select(
        utc_date("timestamp").alias("event_date"),
        read_record_field(F.col("value").cast("string"), "unique_id").alias("unique_id"),
    )
    return msgs.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("unique_id", rsd).alias("approx_pins"),
    )


def late_messages_of(messages: DataFrame, block: int = OFFSET_BLOCK, allowed_seconds: int = 3600) -> DataFrame:
    """Messages stamped more than `allowed_seconds` before a message at a smaller offset of their partition."""
    m = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "block", F.floor(F.col("offset") / F.lit(block))
    )
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("before_in_block", F.max("timestamp").over(inside))
    blocks = m.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("topic", "partition", "block", F.max("block_max").over(earlier).alias("before_block"))
    j = m.join(blocks, ["topic", "partition", "block"], "left")
    peak = F.greatest("before_in_block", "before_block")
    gap = F.unix_micros(peak) - F.unix_micros("timestamp")
    return j.filter(peak.isNotNull() & (gap > F.lit(allowed_seconds * 1_000_000))).select(
        "topic", "partition", "offset", "timestamp",
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def late_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages stamped more than an hour before an earlier message of their partition."""
    return late_messages_of(_messages(spark, tables))


def offset_gaps_of(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and greatest offset of each partition."""
    offs = messages.select("topic", "partition", "offset").distinct().withColumn(
        "block", F.floor(F.col("offset") / F.lit(block))
    )
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    within = offs.select("topic", "partition", "offset", F.lead("offset").over(inside).alias("next_offset"))
    blocks = offs.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    following = Window.partitionBy("topic", "partition").orderBy("block")
    across = blocks.select(
        "topic", "partition", F.col("last_offset").alias("offset"), F.lead("first_offset").over(following).alias("next_offset")
    )
    pairs = within.filter(F.col("next_offset").isNotNull()).unionByName(across.filter(F.col("next_offset").isNotNull()))
    return pairs.filter(F.col("next_offset") > F.col("offset") + 1).select(
        "topic", "partition",
        (F.col("offset") + 1).alias("first_missing"),
        (F.col("next_offset") - 1).alias("last_missing"),
    )


def offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Ranges of offsets missing inside each partition of the topic export."""
    return offset_gaps_of(_messages(spark, tables))


def latest_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Per (group, topic, partition), the offset of the latest commit (greatest offset among ties)."""
    if group_id is not None:
        commits = commits.filter(F.col("group_id") == group_id)
    latest = first_per_key(
        commits,
        ["group_id", "topic", "partition"],
        ["committed_at", "committed_offset"],
        descending=True,
    )
    return latest.select("group_id", "topic", "partition", "committed_offset")


def resume_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """(topic, partition, resume_offset) where the group will resume; one row per partition."""
    return latest_commits(commits, group_id).select(
        "topic", "partition", F.col("committed_offset").alias("resume_offset")
    )


def from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after the resume offset of their partition; all of a partition with no position.

    `positions` has one row per topic partition, a count bounded by the
    topic's configuration rather than its volume, so Spark broadcasts it by
    its measured size. The join also works against a stream.
    """
    j = messages.join(positions, ["topic", "partition"], "left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return j.filter(keep).select(*messages.columns)


def before_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages below the resume offset of their partition (what a group had already read)."""
    j = messages.join(positions, ["topic", "partition"], "inner")
    return j.filter(F.col("offset") < F.col("resume_offset")).select(*messages.columns)


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per group and partition: resume offset, end of the topic and the messages between."""
    commits = latest_commits(read_table(spark, tables, TOPIC_COMMITS))
    ends = _messages(spark, tables).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    j = commits.join(ends, ["topic", "partition"], "left").withColumn("end_offset", F.coalesce("end_offset", F.lit(0).cast("bigint")))
    return j.select(
        "group_id", "topic", "partition", "committed_offset", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def one_side_only(left: DataFrame, right: DataFrame, keys, left_name: str, right_name: str) -> DataFrame:
    """Key tuples present in exactly one of two inputs (NULL equal to NULL), labelled by side.

    One union and one aggregate: each side is reduced map-side before the
    shuffle, and there is no join.
    """
    tagged = left.select(*keys, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*keys, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    seen = tagged.groupBy(*keys).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r"))
    return seen.filter(F.col("__l") + F.col("__r") == 1).select(
        *keys, F.when(F.col("__l") == 1, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side")
    )


def topic_archive_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """(day, storage id) pairs seen in the topic or in the archive but not both."""
    topic = archived_rows(classify_messages(_messages(spark, tables))).select(
        utc_date("ingest_ts").alias("event_date"), sanitize_id("unique_id").alias("storage_id")
    )
    archive = (
        read_table(spark, tables, PIN_ARCHIVE)
        .filter(F.col("unique_id").isNotNull())
        .select(folder_date().alias("event_date"), sanitize_id("unique_id").alias("storage_id"))
    )
    return one_side_only(topic, archive, ["event_date", "storage_id"], "topic_only", "archive_only")


def stream_rules_batch(messages: DataFrame) -> DataFrame:
    """The stream leg's rows computed as a batch: parse, then the shared cleaning, any survivor per key."""
    return ops.clean_records(ops.parse_json(messages, "value", keep=()), order_by=None)



# Expected-result SQL (DuckDB, tables as views named after them): what each job returns, stated in a second engine.

_DECODED = _s.DECODED_MESSAGES
_ID = 'topic, "partition", "offset"'

PARSE_JSON_SQL = f"SELECT {_ID}, {', '.join(_s.parsed_fields('j'))} FROM ({_DECODED})"

VALIDATE_TOPIC_SQL = f"""
SELECT {_ID}, {', '.join(_s.RECORD_FIELDS)}, {_s.errors_list()} AS errors
FROM (SELECT {_ID}, {', '.join(_s.checked_fields('j'))} FROM ({_DECODED}))
"""

INVALID_MESSAGE_QUARANTINE_SQL = f"""
SELECT {_ID}, reason FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
    WHEN j IS NULL THEN 'not_json'
    WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
    WHEN json_extract_string(j, '$.unique_id') IS NULL THEN 'no_unique_id' END AS reason
  FROM ({_DECODED}))
WHERE reason IS NOT NULL
"""

HOT_PINS_TOP20_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY messages DESC, unique_id ASC) AS INTEGER) AS "rank", unique_id, messages
FROM (SELECT unique_id, count(*) AS messages FROM (
        SELECT {_s.parsed_fields('j')[2]} FROM ({_DECODED}))
      WHERE unique_id IS NOT NULL GROUP BY unique_id)
QUALIFY "rank" <= 20
"""

LATE_MESSAGES_SQL = f"""
SELECT {_ID}, "timestamp", CAST(floor((epoch_us(m) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM pin_messages)
WHERE m IS NOT NULL AND epoch_us(m) - epoch_us("timestamp") > 3600000000
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing
FROM (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM pin_messages))
WHERE nxt > "offset" + 1
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset, row_number() OVER (PARTITION BY group_id, topic, "partition"
    ORDER BY committed_at DESC NULLS LAST, committed_offset DESC NULLS LAST, metadata ASC NULLS LAST) AS rn
  FROM topic_commits),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM pin_messages GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset, coalesce(e.end_offset, 0) AS end_offset,
  coalesce(e.end_offset, 0) - c.committed_offset AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition" WHERE rn = 1
"""

TOPIC_ARCHIVE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT {_s.utc_date('"timestamp"')} AS event_date,
             {_s.storage_id("json_extract_string(j, '$.unique_id')")} AS storage_id
           FROM ({_DECODED}) WHERE {_s.archivable()}),
a AS (SELECT DISTINCT {_s.folder_date()} AS event_date, {_s.storage_id()} AS storage_id
      FROM pin_archive WHERE unique_id IS NOT NULL)
SELECT event_date, storage_id, 'topic_only' AS side FROM (SELECT * FROM t EXCEPT SELECT * FROM a)
UNION ALL
SELECT event_date, storage_id, 'archive_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM t)
"""

TOPIC_PARTITION_SKEW_SQL = f"""
WITH m AS (SELECT topic, "partition", {_s.parsed_fields('j')[2]} FROM ({_DECODED})),
p AS (SELECT topic, "partition", unique_id, count(*) AS n FROM m GROUP BY ALL),
t AS (SELECT topic, "partition", unique_id AS top_pin, n AS top_pin_messages FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, unique_id DESC) AS rn
        FROM p WHERE unique_id IS NOT NULL) WHERE rn = 1),
a AS (SELECT topic, "partition", sum(n)::BIGINT AS messages, count(unique_id) AS pins FROM p GROUP BY ALL)
SELECT a.topic, a."partition", messages, messages / sum(messages) OVER (PARTITION BY a.topic) AS share_of_topic,
  pins, top_pin, coalesce(top_pin_messages, 0) AS top_pin_messages
FROM a LEFT JOIN t ON a.topic = t.topic AND a."partition" = t."partition"
"""
