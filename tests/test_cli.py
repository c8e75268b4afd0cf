"""The command-line runner: job discovery and one job written to a folder."""

import pytest

from pinwheel.__main__ import  main


def test_runs_a_job_into_a_new_folder(spark, tables, scratch):
    assert main(["daily_clean", tables, f"{scratch}/out", "--day", "2024-02-10"]) == 0
    from pinwheel.plans.daily import daily_clean

    assert spark.read.parquet(f"{scratch}/out").count() == daily_clean(spark, tables, "2024-02-10").count()
    with pytest.raises(Exception):
        main(["daily_clean", tables, f"{scratch}/out", "--day", "2024-02-10"])


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "a", "b"])
