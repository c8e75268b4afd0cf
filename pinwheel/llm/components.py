"""Connected components of a table of links, by alternating star contraction.

Each round points every node at the smallest neighbour it knows of, first over
its larger neighbours and then over its smaller ones, until all links point at
the smallest node of their component. Rounds grow with the logarithm of the
longest chain. Every round is written to the shared checkpoint folder, so a
lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """`links` hold the larger node in `a`."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """The component of every node that links lead from to a smaller one.

    `links` has two columns of one orderable type, in any order and with
    repeats; rows with a NULL or with equal ends link nothing. Returns `node`
    and `component`, its component's smallest node, once per node; that smallest
    node itself has no row. No links give an empty table.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns[:2])
    now = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    now, seen = materialize(now, spark, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        now = materialize(_small_star(_large_star(now)), spark, "links")
