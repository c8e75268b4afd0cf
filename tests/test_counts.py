"""Follower-count parsing on hand-built texts, including odd ones."""

import pytest
from pyspark.sql import functions as F

from pinwheel.functions import expand_count_suffix, parse_count, parse_count_literal

# text, expanded, literal, scaled
CASES = [
    ("613", "613", 613, 613),
    ("25k", "25000", 25000, 25000),
    ("4M", "4000000", 4000000, 4000000),
    ("2B", "2000000000", 2000000000, 2000000000),
    ("3B", "3000000000", None, 3000000000),
    ("1.5k", "1.5000", 1, 1500),
    ("2.25M", "2.25000000", 2, 2250000),
    ("1.2345k", "1.2345000", 1, 1234),
    ("1k2", "10002", 10002, None),
    ("k", "000", 0, None),
    ("-5", "-5", -5, None),
    ("5K", "5K", None, None),
    ("1,200", "1,200", None, None),
    ("n/a", "n/a", None, None),
    (" 12k ", " 12000 ", 12000, 12000),
    ("0012", "0012", 12, 12),
    ("3.", "3.", 3, None),
    (".5", ".5", None, None),
    ("", "", None, None),
    ("User Info Error", "User Info Error", None, None),
    ("٣٤", "٣٤", None, None),
    ("1 2", "1 2", None, None),
    ("\t5", "\t5", None, None),
    ("99999999999B", "99999999999000000000", None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select(
        "t",
        expand_count_suffix("t").alias("e"),
        parse_count_literal("t").alias("lit"),
        parse_count("t").alias("sc"),
    ).collect()
    return {r["t"]: r for r in rows}


@pytest.mark.parametrize("text,expanded,literal,scaled", CASES)
def test_count_rules(parsed, text, expanded, literal, scaled):
    row = parsed[text]
    assert row["e"] == expanded
    assert row["lit"] == literal
    assert row["sc"] == scaled


def test_types(spark):
    df = spark.createDataFrame([("1k",)], "t string")
    out = df.select(parse_count("t").alias("a"), parse_count_literal("t").alias("b"))
    assert dict(out.dtypes) == {"a": "bigint", "b": "int"}


def test_counts_stay_in_codegen(spark):
    df = spark.createDataFrame([("1k",)], "t string").select(parse_count("t"), F.col("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
