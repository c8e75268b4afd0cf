"""Field-level jobs over the archive match their expected-result SQL."""

import os

import pytest

from pinwheel.plans import fields
from compare import assert_same, duckdb_over

CASES = [
    ("null_sentinels", fields.NULL_SENTINELS_SQL),
    ("require_non_null", fields.REQUIRE_NON_NULL_SQL),
    ("project_clean", fields.PROJECT_CLEAN_SQL),
    ("dedup_rows", fields.DEDUP_ROWS_SQL),
    ("latest_per_key", fields.LATEST_PER_KEY_SQL),
    ("preview", fields.PREVIEW_SQL),
    ("expand_count_suffix", fields.EXPAND_COUNT_SUFFIX_SQL),
    ("parse_count", fields.PARSE_COUNT_SQL),
    ("parse_count_literal", fields.PARSE_COUNT_LITERAL_SQL),
    ("strip_prefix", fields.STRIP_PREFIX_SQL),
    ("strip_marker", fields.STRIP_MARKER_SQL),
    ("flag_to_bool", fields.FLAG_TO_BOOL_SQL),
    ("sanitize_id", fields.SANITIZE_ID_SQL),
    ("partition_key", fields.PARTITION_KEY_SQL),
    ("clean_records", fields.CLEAN_RECORDS_SQL),
]


@pytest.fixture(scope="module")
def con(tables):
    return duckdb_over(tables)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, con, name, sql):
    assert_same(getattr(fields, name)(spark, tables), con, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(getattr(fields, name)(spark, odd), duckdb_over(odd), sql)
