"""Data-quality and volume reports over the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel import operators as ops
from pinwheel.functions import parse_count
from pinwheel.plans import sql_parts as _s
from pinwheel.schema import ARCHIVE_COLUMNS, DEDUP_KEYS, PLACEHOLDERS
from pinwheel.sources.tables import PIN_ARCHIVE, read_table

DAY = ("year", "month", "day")


def _archive(spark, tables):
    return read_table(spark, tables, PIN_ARCHIVE)


def placeholder_counts(archive: DataFrame, placeholders: dict = PLACEHOLDERS) -> DataFrame:
    """Per folder day and placeholder field, rows carrying the placeholder exactly (zeros included)."""
    sums = [F.count_if(F.col(c) == F.lit(p)).alias(c) for c, p in placeholders.items()]
    per_day = archive.groupBy(*DAY).agg(*sums)
    return per_day.unpivot(list(DAY), list(placeholders), "field", "n")


def placeholder_counts_daily(spark: SparkSession, tables: str) -> DataFrame:
    """How many archive rows per folder day carry each of the five placeholders."""
    return placeholder_counts(_archive(spark, tables))


def duplicate_rate_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per folder day: raw rows, distinct rows and distinct dedup keys after placeholders."""
    # Copies per distinct row, then rows per dedup key, then both per day: one scan and no join.
    rows = _archive(spark, tables).groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    keyed = ops.null_sentinels(rows.select(*DAY, *DEDUP_KEYS, "copies"))
    keys = keyed.groupBy(*DAY, *DEDUP_KEYS).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    return keys.groupBy(*DAY).agg(
        F.sum("copies").cast("bigint").alias("raw_rows"),
        F.sum("rows").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )


def count_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Follower-count texts that are neither the placeholder nor parseable, with their row counts."""
    counts = (
        _archive(spark, tables)
        .filter(F.col("follower_count").isNotNull())
        .groupBy("follower_count")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    failed = (F.col("follower_count") != F.lit(PLACEHOLDERS["follower_count"])) & parse_count("follower_count").isNull()
    return counts.filter(failed)


def archive_category_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per folder day and category as stored: rows and distinct pins."""
    per_pin = _archive(spark, tables).groupBy(*DAY, "category", "unique_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pin.groupBy(*DAY, "category").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("unique_id").alias("pins")
    )


def follower_count_quantiles(spark: SparkSession, tables: str, accuracy: int = 1_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of parsed follower counts.

    `accuracy` 1000 keeps each rank within 0.001 n of the exact one, ten times
    inside the 0.01 n the report needs; each map task sends one sketch of that
    size to the final merge, so a finer accuracy would only grow that merge.
    """
    values = _archive(spark, tables).select(parse_count("follower_count").alias("v")).filter(F.col("v").isNotNull())
    q = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("n", *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def popular_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Tags of each category ranked by how many pins carry them."""
    tagged = _archive(spark, tables).where(F.col("unique_id").isNotNull() & (F.col("tag_list") != PLACEHOLDERS["tag_list"]))
    tags = tagged.select("category", "unique_id", F.explode(F.split("tag_list", ",")).alias("tag")).where("tag != ''")
    counts = tags.distinct().groupBy("category", "tag").agg(F.count(F.lit(1)).alias("pins"))
    # A rank depends on the pins alone, and a category has few different numbers of pins however many tags it has.
    more = Window.partitionBy("of").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy(F.col("category").alias("of"), F.col("pins").alias("n")).agg(F.count(F.lit(1)).alias("tags"))
    ranks = ranks.select("of", "n", (F.coalesce(F.sum("tags").over(more), F.lit(0)) + 1).alias("rank"))
    return counts.join(ranks, F.expr("category <=> of and pins = n")).select("category", "tag", "pins", "rank")


# Expected-result SQL (DuckDB, tables as views named after them): what each job returns, stated in a second engine.

PLACEHOLDER_COUNTS_DAILY_SQL = "\nUNION ALL\n".join(
    f"SELECT year, month, day, '{c}' AS field, count_if({c} = {_s.q(p)}) AS n FROM pin_archive GROUP BY year, month, day"
    for c, p in PLACEHOLDERS.items()
)

DUPLICATE_RATE_DAILY_SQL = f"""
WITH r AS (SELECT year, month, day, count(*) AS raw_rows FROM pin_archive GROUP BY ALL),
d AS (SELECT year, month, day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM pin_archive) GROUP BY ALL),
k AS (SELECT year, month, day, count(*) AS distinct_keys FROM (
        SELECT DISTINCT year, month, day, unique_id, {_s.nulled('title')}, {_s.nulled('description')}, {_s.nulled('tag_list')}
        FROM pin_archive) GROUP BY ALL)
SELECT r.year, r.month, r.day, raw_rows, distinct_rows, coalesce(distinct_keys, 0) AS distinct_keys
FROM r JOIN d ON r.year = d.year AND r.month = d.month AND r.day = d.day
LEFT JOIN k ON r.year = k.year AND r.month = k.month AND r.day = k.day
"""

COUNT_PARSE_FAILURES_SQL = f"""
SELECT follower_count, count(*) AS "rows" FROM pin_archive
WHERE follower_count IS NOT NULL AND follower_count <> {_s.q(PLACEHOLDERS['follower_count'])}
  AND ({_s.parse_count('follower_count')}) IS NULL
GROUP BY follower_count
"""

ARCHIVE_CATEGORY_DAILY_SQL = """
SELECT year, month, day, category, count(*) AS "rows", count(DISTINCT unique_id) AS pins
FROM pin_archive GROUP BY year, month, day, category
"""

POPULAR_TAGS_SQL = f"""
WITH t AS (SELECT category, unique_id, unnest(string_split(tag_list, ',')) AS tag FROM pin_archive
           WHERE unique_id IS NOT NULL AND tag_list <> {_s.q(PLACEHOLDERS['tag_list'])}),
c AS (SELECT category, tag, count(DISTINCT unique_id) AS pins FROM t WHERE tag <> '' GROUP BY category, tag)
SELECT category, tag, pins, rank() OVER (PARTITION BY category ORDER BY pins DESC) AS rank FROM c
"""
