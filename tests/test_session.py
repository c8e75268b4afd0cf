"""Where jobs keep intermediate tables: the session's checkpoint folder."""

from pinwheel.session import checkpoint_root, materialize, work_folder


def test_uses_the_sessions_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_work_folders_are_new_and_inside_the_root(spark):
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark)) and b.startswith(checkpoint_root(spark))


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice").filter("id % 2 = 0")
    out = materialize(df, spark, "test")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Filter" not in out._jdf.queryExecution().optimizedPlan().toString()
