"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinwheel.functions.text import sanitize_id

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, as DATE."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding the TIMESTAMP."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def folder_values(ts) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day text of the UTC date of `ts`."""
    d = utc_date(ts)
    return (
        F.lpad(F.year(d).cast("string"), 4, "0"),
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    )


def folder_date(year="year", month="month", day="day") -> Column:
    """The DATE named by folder values; NULL when they do not form a valid date."""
    y, m, d = (_col(c).try_cast("int") for c in (year, month, day))
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def day_folder(day) -> str:
    """Relative folder of a date: 'year=YYYY/month=MM/day=DD'."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def object_key(ts, unique_id, prefix: str = "raw_data") -> Column:
    """Key of the one-object-per-record archive for a record archived at `ts`."""
    y, m, d = folder_values(ts)
    return F.concat(
        F.lit(f"{prefix}/year="), y, F.lit("/month="), m, F.lit("/day="), d,
        F.lit("/"), sanitize_id(unique_id), F.lit(".json"),
    )


def key_segment(key, name: str) -> Column:
    """Text after 'name=' up to the next '/', NULL when the key has no such segment."""
    found = F.regexp_extract(_col(key), rf"(^|/){name}=([^/]*)", 2)
    return F.when(_col(key).rlike(rf"(^|/){name}="), found)
