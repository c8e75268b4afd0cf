"""Running totals over a whole table in order, however long a group is.

Rows are dealt out by ranges of the order, so one group may spread over many
tasks. Each task totals its own rows first. What goes before them is then added
from one row per task, which says how its last group stood.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.session import materialize

#: How totals are built, and how one is taken back.
_WAYS = {"sum": (np.add, np.subtract), "xor": (np.bitwise_xor, np.bitwise_xor)}


def _total(batches: Iterator[pa.RecordBatch], group: list[str], values: list[str], way: str) -> Iterator[pa.RecordBatch]:
    """Totals within this task, with its number, the row's place in it, and whether the row is of the task's first group."""
    add, take = _WAYS[way]
    last, carry, of_first, row = None, np.zeros(len(values), np.int64), True, 0
    part = TaskContext.get().partitionId()
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = np.stack([np.zeros(n, np.int64), *(batch.column(c).to_numpy(zero_copy_only=False) for c in group)], axis=1)
        new = np.ones(n, dtype=bool)
        new[0] = last is not None and (keys[0] != last).any()
        new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
        first = of_first & (np.cumsum(new) == 0)
        begins = np.maximum.accumulate(np.where(new, np.arange(n), -1))
        totals = []
        for i, column in enumerate(values):
            run = np.append(0, add.accumulate(batch.column(column).to_numpy(zero_copy_only=False)))
            totals.append(np.where(begins < 0, add(run[1:], carry[i]), take(run[1:], run[np.maximum(begins, 0)])))
        last, carry, of_first = keys[-1], np.array([t[-1] for t in totals]), first[-1]
        places = [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(row, row + n)), pa.array(first)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, totals), *places], names=[*batch.schema.names, *(f"total_{c}" for c in values), "part", "row", "of_first"])
        row += n


def _carry(batches: Iterator[pa.RecordBatch], values: list[str], way: str, before: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds `before`, what earlier tasks hold of each task's first group."""
    for batch in batches:
        own = batch.column("part").to_numpy()[batch.column("of_first").to_numpy(zero_copy_only=False)]
        out = []
        for i, column in enumerate(values):
            total = batch.column(f"total_{column}").to_numpy().copy()
            first = batch.column("of_first").to_numpy(zero_copy_only=False)
            total[first] = _WAYS[way][0](total[first], before[own, i])
            out.append(pa.array(total))
        kept = batch.num_columns - len(values) - 3
        yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *out], names=batch.schema.names[:-3])


def running_totals(df: DataFrame, spark: SparkSession, group: list[str], order: list, values: list[str], way: str = "sum") -> DataFrame:
    """`df` with `total_<value>` for each of `values`: its total over the rows of the group up to this one.

    `group` and `values` are columns of 64-bit integers without NULL; totals wrap
    at 64 bits. Rows that are equal in `order` count in any order. `way` is "sum"
    or "xor". What reaches the driver is one row per task.
    """
    places = [*group, *order]
    ranged = df.repartitionByRange(*places).sortWithinPartitions(*places) if places else df
    totals = [T.StructField(f"total_{c}", T.LongType()) for c in values]
    marks = [T.StructField("part", T.IntegerType()), T.StructField("row", T.LongType()), T.StructField("of_first", T.BooleanType())]
    local = materialize(ranged.mapInArrow(partial(_total, group=group, values=values, way=way), T.StructType([*df.schema.fields, *totals, *marks])), spark, "totals")

    key = F.array(F.lit(0).cast("long"), *(F.col(c) for c in group))
    end = F.struct(key.alias("key"), F.array(*(F.col(f"total_{c}") for c in values)).alias("totals"), "of_first")
    ends = local.groupBy("part").agg(F.min_by(key, "row").alias("first"), F.max_by(end, "row").alias("last")).orderBy("part").collect()
    before = np.zeros((max((r["part"] for r in ends), default=0) + 1, len(values)), np.int64)
    held, known = None, before[0]
    for r in ends:
        if r["first"] == held:
            before[r["part"]] = known
        known = np.array(r["last"]["totals"], np.int64)
        if r["last"]["of_first"]:
            known = _WAYS[way][0](known, before[r["part"]])
        held = r["last"]["key"]
    return local.mapInArrow(partial(_carry, values=values, way=way, before=before), T.StructType([*df.schema.fields, *totals]))
