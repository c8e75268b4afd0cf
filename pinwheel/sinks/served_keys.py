"""A Bloom filter of served keys beside the serving table, so an upsert looks up few rows of it.

A key sets a few bits of one 64-bit word, both chosen by hashes. The words are
rows of a Parquet folder, to which each batch appends those that its keys set, some
ten bytes a key. A key that the filter lacks is certainly not served; one that it
has nearly always is, and only such keys are looked up in the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.schema import DEDUP_KEYS
from pinwheel.sources.manifest import matching_paths

BITS = 5
#: Words of a filter. A word is shared by so many keys more as there are more keys than words.
WORDS = 1 << 30
#: Ids in one query to the database.
IDS_AT_ONCE = 500

_SET = " | ".join(f"shiftleft(1L, int(shiftrightunsigned(__h, {6 * i}) & 63))" for i in range(BITS))


def _placed(rows: DataFrame, keys, words: int) -> DataFrame:
    """`rows` with the word of their key and the bits that it sets there."""
    columns = [F.col(k) for k in keys]
    hashed = rows.withColumns({"word": F.pmod(F.xxhash64(*columns), F.lit(words)), "__h": F.xxhash64(F.lit("bits"), *columns)})
    return hashed.withColumn("bits", F.expr(_SET)).drop("__h")


def add_served_keys(rows: DataFrame, path: str, keys=DEDUP_KEYS, words: int = WORDS) -> None:
    """Add the keys of `rows` to the filter at `path`, a new one if there is none; adding them again does no harm."""
    _placed(rows.select(*keys), keys, words).groupBy("word").agg(F.bit_or("bits").alias("bits")).write.mode("append").parquet(path)


def merge_key_filter(spark: SparkSession, path: str, to: str) -> None:
    """Write the filter at `path` to a new folder `to` with one row per word, after many small batches."""
    spark.read.parquet(path).groupBy("word").agg(F.bit_or("bits").alias("bits")).write.parquet(to)


def maybe_served(rows: DataFrame, path: str, keys=DEDUP_KEYS, words: int = WORDS) -> DataFrame:
    """The rows whose key the filter has; all others are certainly not served. Without a filter at `path` there are none."""
    spark = rows.sparkSession
    if not matching_paths(spark, f"{path.rstrip('/')}/part-*"):
        return rows.limit(0)
    known = spark.read.parquet(path).select(F.col("word").alias("__word"), F.col("bits").alias("__bits"))
    placed = _placed(rows, keys, words)
    return placed.join(known, F.expr("word = __word and bits & __bits = bits"), "left_semi").select(*rows.columns)


def id_conditions(keys: DataFrame, at_once: int = IDS_AT_ONCE) -> list[str]:
    """SQL conditions that together pick the rows with the unique_ids of `keys`, as many as a micro-batch has."""
    ids = [r[0] for r in keys.select("unique_id").distinct().collect()]
    known = sorted(i for i in ids if i is not None)
    quoted = ["'" + i.replace("'", "''") + "'" for i in known]
    found = [f"unique_id IN ({', '.join(quoted[a : a + at_once])})" for a in range(0, len(quoted), at_once)]
    return found + ["unique_id IS NULL"] * (None in ids)


def jdbc_lookup(url: str, table: str, properties: dict | None = None):
    """A function that reads, from a database table, the rows with the unique_ids of some keys."""

    def look_up(keys: DataFrame) -> DataFrame:
        conditions = id_conditions(keys) or ["1 = 0"]
        return keys.sparkSession.read.jdbc(url, table, predicates=conditions, properties=properties)

    return look_up
