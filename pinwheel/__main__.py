"""Run one job over a folder of tables and write its result.

    python -m pinwheel JOB TABLES OUT [--format parquet] [--day YYYY-MM-DD]
    spark-submit --py-files pinwheel.zip pinwheel/__main__.py JOB TABLES OUT

JOB is a job name such as clean_records, daily_clean or stream_clean (see
`python -m pinwheel --list`). The session comes from the environment
(spark-submit or a local default); the result is written to OUT, which must
not exist unless `--mode overwrite` or `--mode append` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pinwheel.plans import daily, fields, ingest, reports, serving, streams, topic

MODULES = (fields, daily, ingest, topic, reports, serving, streams)


def find_job(name: str):
    """The job function called `name`: public, taking (spark, tables) and nothing else required."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = inspect.signature(fn).parameters
            required = [p for p in params.values() if p.default is inspect.Parameter.empty]
            if list(params)[:2] == ["spark", "tables"] and len(required) == 2:
                return fn
    return None


def job_names() -> list[str]:
    names = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and find_job(name) is fn:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pinwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--day", help="day for the daily jobs (default: the latest archived day)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("JOB, TABLES and OUT are required")
    fn = find_job(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pinwheel-{args.job}").getOrCreate()
    kwargs = {"day": args.day} if args.day and "day" in inspect.signature(fn).parameters else {}
    fn(spark, args.tables, **kwargs).write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
