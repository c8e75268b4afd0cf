"""The Bloom filter of served keys: it never lacks one, and rarely has another."""

from pinwheel.sinks import served_keys


def test_filter_has_every_key_and_few_others(spark, scratch):
    rows = spark.range(4000).selectExpr("if(id % 7 = 0, null, string(id)) as unique_id", "id as n", "1 as word")
    known, others = rows.where("n < 2000"), rows.where("n >= 2000")
    assert served_keys.maybe_served(known, scratch + "/keys", ["unique_id", "n"]).count() == 0
    for part in (known.where("n < 900"), known.where("n >= 900"), known.where("n < 10")):
        served_keys.add_served_keys(part, scratch + "/keys", ["unique_id", "n"], words=500)
    served_keys.merge_key_filter(spark, scratch + "/keys", scratch + "/merged")
    for path in ("/keys", "/merged"):
        found = served_keys.maybe_served(rows, scratch + path, ["unique_id", "n"], words=500)
        assert found.columns == rows.columns
        assert found.where("n < 2000").count() == 2000 and found.where("n >= 2000").count() < 0.1 * others.count()


def test_conditions_name_every_id_once(spark):
    keys = spark.createDataFrame([("a",), ("it's",), (None,), ("b",), ("a",)], "unique_id string")
    assert served_keys.id_conditions(keys, 2) == ["unique_id IN ('a', 'b')", "unique_id IN ('it''s')", "unique_id IS NULL"]
    assert served_keys.id_conditions(keys.limit(0)) == []
