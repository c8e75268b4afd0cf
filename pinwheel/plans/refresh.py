"""Keeping the clean days current as an archive grows.

The clean table is kept by day with a manifest of its own (see
`sources.manifest`). Each day's folder is named by a fingerprint of the archive
files that it was made from, so a refresh knows without reading any row which
days have changed, cleans only these, and replaces them all in one step.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.functions import sanitize_id, utc_date
from pinwheel.plans import sql_parts as _s
from pinwheel.plans.daily import DAYS_SQL, clean_days
from pinwheel.schema import ARCHIVE_COLUMNS, CLEAN_COLUMNS, CLEAN_SCHEMA, FOLDER_COLUMNS, PIN_RULES, CleaningRules
from pinwheel.session import work_folder
from pinwheel.sources.archive import read_folders, write_archive, write_folders
from pinwheel.sources.manifest import REWRITE, Day, live_folders, publish, read_manifest
from pinwheel.sources.tables import PIN_ARCHIVE, read_table

_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in FOLDER_COLUMNS)])


def refresh_clean_days(spark: SparkSession, archive: str, clean: str, fmt: str = "json", rules: CleaningRules = PIN_RULES) -> list[str]:
    """Clean the days of the archive folder that changed since the last refresh into the folder `clean`; returns them.

    Days that the archive has lost leave the clean table too. Appends may go on
    meanwhile. Without a change nothing is written.
    """
    version, known = read_manifest(spark, clean)
    files: dict[str, list] = {}
    for folder in live_folders(spark, archive) or []:
        files.setdefault(folder.day, []).append(folder)
    made = {day: REWRITE + hashlib.sha256("\n".join(sorted(f"{f.writer}/{f.batch}" for f in own)).encode()).hexdigest()[:32] for day, own in files.items()}
    changed = sorted(day for day, name in made.items() if day not in known or known[day].writer != name)
    if not changed and known.keys() <= made.keys():
        return []
    if changed:
        rows = clean_days(read_folders(spark, archive, [f for day in changed for f in files[day]], fmt), rules)
        names = F.create_map(*(F.lit(text) for day in changed for text in (day, made[day])))
        write_folders(rows, clean, names[_day()], 0, "parquet")
    publish(spark, clean, version + 1, {day: Day(name) for day, name in made.items()})
    return changed


def _day():
    return F.concat_ws("/", *(F.concat(F.lit(f"{c}="), c) for c in FOLDER_COLUMNS))


def read_clean_days(spark: SparkSession, clean: str) -> DataFrame:
    """The clean table: the ten columns and the folder day."""
    return read_folders(spark, clean, live_folders(spark, clean) or [], "parquet", _SCHEMA)


def clean_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What readers of the clean table must apply: rows to put in place of a pin's row of a day, and rows to delete."""
    keys = [*FOLDER_COLUMNS, "storage_id"]
    sides = [df.withColumn("storage_id", sanitize_id("unique_id")).select(*keys, F.struct(*CLEAN_COLUMNS).alias(name)) for df, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], keys, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("new").isNull(), "delete").otherwise("upsert")
    return both.select(*keys, change.alias("change"), *(F.col(f"new.{c}").alias(c) for c in CLEAN_COLUMNS))


def daily_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Changes to the clean days when the archive's latest day of arrivals comes in.

    The rows that arrived before are archived and cleaned first. The rest is then
    appended, and only the days that it touches are cleaned again.
    """
    rows = read_table(spark, tables, PIN_ARCHIVE).select(*ARCHIVE_COLUMNS)
    last = rows.agg(F.max(utc_date("ingest_ts"))).first()[0]
    late = F.coalesce(utc_date("ingest_ts") == F.lit(last), F.lit(False))
    base = work_folder(spark, "refresh")
    archive, clean = f"{base}/raw_data", f"{base}/clean"
    write_archive(rows.where(~late), archive)
    refresh_clean_days(spark, archive, clean)
    before = {f.day: f for f in live_folders(spark, clean) or []}
    write_archive(rows.where(late), archive)
    changed = set(refresh_clean_days(spark, archive, clean))
    after = [f for f in live_folders(spark, clean) or [] if f.day in changed]
    old, new = (read_folders(spark, clean, folders, "parquet", _SCHEMA) for folders in ([f for day, f in before.items() if day in changed], after))
    return clean_changes(old, new)


_LATE = f"coalesce({_s.utc_date('ingest_ts')} = (SELECT max({_s.utc_date('ingest_ts')}) FROM pin_archive), false)"
_STATES = [DAYS_SQL.replace("{rows}", f"SELECT * FROM pin_archive WHERE {condition}") for condition in (f"NOT {_LATE}", "true")]
_CLEAN = ", ".join(CLEAN_COLUMNS)
DAILY_REFRESH_SQL = f"""
WITH o AS (SELECT *, {_s.storage_id()} AS storage_id FROM ({_STATES[0]})),
n AS (SELECT *, {_s.storage_id()} AS storage_id FROM ({_STATES[1]}))
SELECT year, month, day, storage_id, 'upsert' AS change, {_CLEAN} FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL
SELECT year, month, day, storage_id, 'delete', {', '.join(f'NULL AS {c}' for c in CLEAN_COLUMNS)}
FROM o WHERE (year, month, day, storage_id) NOT IN (SELECT (year, month, day, storage_id) FROM n)
"""
