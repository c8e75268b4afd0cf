"""DuckDB expressions shared by the expected-result SQL of the jobs.

The expected-result SQL states, in a second engine, what each job returns; tests
run it over the same tables and compare. Tables are views named after them.
"""

from __future__ import annotations

from pinwheel.schema import CLEAN_COLUMNS, INT_FIELDS, PLACEHOLDERS, RECORD_FIELDS, SAVE_PREFIX, STORY_MARKER

ARCHIVE_COLS = (
    "category, index, unique_id, title, description, follower_count, tag_list, is_image_or_video, "
    "image_src, downloaded, save_location, ingest_ts, seq, year, month, day"
)
CLEAN_COLS = ", ".join(CLEAN_COLUMNS)
KEYS = "unique_id, title, description, tag_list"


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def nulled(col: str) -> str:
    return f"nullif({col}, {q(PLACEHOLDERS[col])})" if col in PLACEHOLDERS else col


def nulled_archive(source: str = "pin_archive") -> str:
    """SELECT of the archive columns with placeholders as NULL."""
    cols = ", ".join(f"{nulled(c)} AS {c}" if c in PLACEHOLDERS else c for c in ARCHIVE_COLS.split(", "))
    return f"SELECT {cols} FROM {source}"


CONTENT_OK = "((title IS NOT NULL)::INT + (description IS NOT NULL)::INT + (tag_list IS NOT NULL)::INT) >= 2"

_SCALED = r"^([0-9]+(\.[0-9]+)?)([kMB]?)$"


def parse_count(x: str) -> str:
    t = f"trim({x})"
    return (
        f"CASE WHEN regexp_matches({t}, '{_SCALED}') THEN TRY_CAST(floor("
        f"TRY_CAST(regexp_extract({t}, '{_SCALED}', 1) AS DECIMAL(24,6)) * "
        f"CASE regexp_extract({t}, '{_SCALED}', 3) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 "
        f"WHEN 'B' THEN 1000000000 ELSE 1 END) AS BIGINT) END"
    )


def expand(x: str) -> str:
    return f"replace(replace(replace({x}, 'k', '000'), 'M', '000000'), 'B', '000000000')"


def parse_count_literal(x: str) -> str:
    t = f"trim({expand(x)})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+([.][0-9]*)?$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def clean_projection(count: str = "bigint") -> str:
    fc = parse_count("follower_count") if count == "bigint" else parse_count_literal("follower_count")
    return (
        f"unique_id, title, description, {fc} AS follower_count, tag_list, "
        f"replace(is_image_or_video, {q(STORY_MARKER)}, '') AS is_image_or_video, image_src, "
        f"CASE WHEN downloaded IS NULL THEN NULL ELSE downloaded <> 0 END AS downloaded, "
        f"replace(save_location, {q(SAVE_PREFIX)}, '') AS save_location, category"
    )


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def folder_text(ts: str) -> tuple[str, str, str]:
    u = f"timezone('UTC', {ts})"
    return f"strftime({u}, '%Y')", f"strftime({u}, '%m')", f"strftime({u}, '%d')"


def folder_date(y: str = "year", m: str = "month", d: str = "day") -> str:
    return (
        f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({y} AS INTEGER), TRY_CAST({m} AS INTEGER), "
        f"TRY_CAST({d} AS INTEGER)) AS DATE)"
    )


LATEST_ARCHIVE_DAY = "(SELECT max(TRY_CAST(year || '-' || month || '-' || day AS DATE)) FROM pin_archive)"


def on_day(day_expr: str) -> str:
    return (
        f"year = strftime({day_expr}, '%Y') AND month = strftime({day_expr}, '%m') "
        f"AND day = strftime({day_expr}, '%d')"
    )


def storage_id(x: str = "unique_id") -> str:
    return f"replace({x}, '-', '_')"


def json_text_field(t: str, name: str) -> str:
    """A top-level field as text for scalars, NULL for arrays, objects, null or missing."""
    return (
        f"CASE WHEN json_type({t}, '$.{name}') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN','HUGEINT') "
        f"THEN json_extract_string({t}, '$.{name}') END"
    )


def json_int_field(t: str, name: str) -> str:
    return (
        f"CASE WHEN json_type({t}, '$.{name}') IN ('BIGINT','UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({t}, '$.{name}') AS BIGINT) END"
    )


def valid_json(x: str) -> str:
    """The text when it is well-formed JSON, else NULL; JSON functions below take this form."""
    return f"CASE WHEN json_valid({x}) THEN {x} END"


def is_object(j: str) -> str:
    return f"coalesce(json_type({j}) = 'OBJECT', false)"


_INT_TEXT = r"^[ \t\n\r\f]*([+-]?[0-9]+)[ \t\n\r\f]*$"


def checked_fields(t: str) -> list[str]:
    """The 11 record fields as the record-model check types them (NULL when failing)."""
    whole = (
        f"({is_object(t)} AND len(json_keys({t})) = len(list_distinct(json_keys({t}))))"
    )
    out = []
    for f in RECORD_FIELDS:
        kind = f"json_type({t}, '$.{f}')"
        s = f"json_extract_string({t}, '$.{f}')"
        if f in INT_FIELDS:
            e = (
                f"CASE WHEN {kind} IN ('BIGINT','UBIGINT','HUGEINT') THEN TRY_CAST({s} AS INTEGER) "
                f"WHEN {kind} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS INTEGER) "
                f"WHEN {kind} = 'VARCHAR' AND regexp_matches({s}, '{_INT_TEXT}') "
                f"THEN TRY_CAST(regexp_extract({s}, '{_INT_TEXT}', 1) AS INTEGER) END"
            )
        else:
            e = f"CASE WHEN {kind} IN ('VARCHAR','BIGINT','UBIGINT','HUGEINT','DOUBLE','BOOLEAN') THEN {s} END"
        out.append(f"CASE WHEN {whole} THEN {e} END AS {f}")
    return out


def errors_list() -> str:
    items = ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in RECORD_FIELDS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def parsed_fields(t: str) -> list[str]:
    """The 11 fields as the stream leg's parse reads them."""
    out = []
    for f in RECORD_FIELDS:
        kind = f"json_type({t}, '$.{f}')"
        if f in INT_FIELDS:
            e = f"CASE WHEN {kind} IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract_string({t}, '$.{f}') AS INTEGER) END"
        else:
            e = (
                f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string({t}, '$.{f}') "
                f"WHEN {kind} IN ('NULL') OR {kind} IS NULL THEN NULL "
                f"ELSE json_extract({t}, '$.{f}')::VARCHAR END"
            )
        out.append(f"CASE WHEN {is_object(t)} THEN {e} END AS {f}")
    return out




def tie_order(columns: str, exclude: tuple) -> str:
    """ORDER BY tail: the listed columns not excluded, ascending with NULL last."""
    return "".join(f", {c} ASC NULLS LAST" for c in columns.split(", ") if c not in exclude)


def key_segment(key: str, name: str) -> str:
    return f"CASE WHEN regexp_matches({key}, '(^|/){name}=') THEN regexp_extract({key}, '(^|/){name}=([^/]*)', 2) END"


LISTING_COLS = "version_id, object_key, last_modified, size_bytes, body"


def latest_objects(where: str = "TRUE") -> str:
    """Newest version per object key (ties by the remaining listing columns), with key folder values."""
    return f"""
SELECT object_key, {key_segment('object_key', 'year')} AS year, {key_segment('object_key', 'month')} AS month,
  {key_segment('object_key', 'day')} AS day, last_modified, body
FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key
    ORDER BY last_modified DESC NULLS LAST{tie_order(LISTING_COLS, ('object_key', 'last_modified'))}) AS rn
  FROM archive_objects WHERE {where})
WHERE rn = 1"""


def object_fields(body: str = "body") -> str:
    cols = []
    for f in RECORD_FIELDS:
        cols.append(f"{json_int_field(body, f) if f in INT_FIELDS else json_text_field(body, f)} AS {f}")
    return ", ".join(cols)


def day_prefix(day_expr: str) -> str:
    return (
        f"'raw_data/year=' || strftime({day_expr}, '%Y') || '/month=' || strftime({day_expr}, '%m') "
        f"|| '/day=' || strftime({day_expr}, '%d') || '/'"
    )


def archivable(j: str = "j") -> str:
    return f"(value IS NOT NULL AND {is_object(j)} AND json_extract_string({j}, '$.unique_id') IS NOT NULL)"


# Topic messages with the value as text `t` (NULL when not UTF-8) and as checked JSON `j`.
DECODED_MESSAGES = (
    "SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM (SELECT *, TRY(decode(value)) AS t FROM pin_messages)"
)


def resume_positions(group_id: str) -> str:
    return f"""
SELECT topic, "partition", committed_offset AS resume_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
    ORDER BY committed_at DESC NULLS LAST, committed_offset DESC NULLS LAST, metadata ASC NULLS LAST) AS rn
  FROM topic_commits WHERE group_id = {q(group_id)})
WHERE rn = 1"""
