"""Groups of near-duplicate vectors, by random-hyperplane hashing.

Vectors of one label are linked if their cosine, in double precision, is at
least MIN_COSINE. Identical vectors are folded into one with a count first. The
rest are hashed in several tables by the signs of their products with random
hyperplanes; those that share a bucket in any table are compared exactly.

Buckets get more bits as the number of vectors grows, so that their expected
size stays the same, and the number of tables follows from the bits: a pair at
the threshold shares no bucket with a probability of at most MISSED. A bucket
of near copies can still be large. Above BLOCK vectors it is cut into blocks, and
each pair of blocks is a group of its own. Comparisons yield counts and a
spanning forest of the links, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.llm.components import connected_components
from pinwheel.llm.runs import key_runs
from pinwheel.llm.text import mix
from pinwheel.session import materialize
from pinwheel.sources.tables import read_table

MIN_COSINE = 0.98
BUCKET = 64
BLOCK = 4096
MISSED = 1e-5
SEED = 20


def hash_shape(n: int) -> tuple[int, int]:
    """Bits of a bucket and tables for `n` vectors."""
    bits = min(40, max(4, math.ceil(math.log2(max(n, 1) / BUCKET))))
    shared = (1 - math.acos(MIN_COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - shared))


@lru_cache(maxsize=4)
def _hyperplanes(width: int, n: int) -> np.ndarray:
    return np.random.default_rng([SEED, width]).standard_normal((n, width)).T


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of label and vector, NULL for vectors that link with nothing."""
    for batch in batches:
        digests, packed = [], []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("embedding")):
            values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.empty(0)
            good = label is not None and len(values) and np.isfinite(values).all() and values.any()
            packed.append(values.tobytes() if good else None)
            digests.append(hashlib.blake2b(packed[-1], digest_size=16, key=label.to_bytes(8, "little", signed=True)).digest() if good else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary()), pa.array(digests, pa.binary())], names=["vec_id", "label", "vector", "digest"])


def _buckets(batches: Iterator[pa.RecordBatch], bits: int, tables: int, dtype: str, with_vectors: bool) -> Iterator[pa.RecordBatch]:
    """Each vector once per table, with its bucket and its codes in all tables."""
    for batch in batches:
        vectors = [np.frombuffer(v, dtype) for v in batch.column("vector").to_pylist()]
        widths = np.array([len(v) for v in vectors])
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            x = np.array([vectors[i] for i in own], dtype=np.float64)
            signs = (x @ _hyperplanes(int(width), bits * tables) > 0).reshape(len(own), tables, bits)
            codes = (signs * (np.uint64(1) << np.arange(bits, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
            rows = batch.take(pa.array(own))
            label = mix(rows.column("label").to_numpy().astype(np.int64).view(np.uint64) + np.uint64(width << 40))
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            for t in range(tables):
                key = pa.array(mix(mix(label + np.uint64(t)) ^ codes[:, t]).view(np.int64))
                if with_vectors:
                    yield pa.RecordBatch.from_arrays([key, pa.array(np.full(len(own), t, np.int32)), rows.column("id"), rows.column("copies"), rows.column("vector"), packed], names=["key", "t", "id", "copies", "vector", "codes"])
                else:
                    yield pa.RecordBatch.from_arrays([key], names=["key"])


def _links(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[pa.RecordBatch]:
    """Per bucket: rows (a, NULL, n) with the links of `a` found here first, and links (a, b, 0) that connect what is linked."""
    for table, bounds in key_runs(batches):
        ids, copies, t = (table.column(n).to_numpy() for n in ("id", "copies", "t"))
        block, same = table.column("block").to_numpy(), table.column("within").to_numpy()
        vectors, codes = (table.column(n).combine_chunks() for n in ("vector", "codes"))
        out = [[], [], []]
        for first, end in bounds.tolist():
            x = np.array([np.frombuffer(v.as_buffer(), dtype) for v in vectors[first:end]], dtype=np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            seen = np.array([np.frombuffer(v.as_buffer(), np.uint64, t[first]) for v in codes[first:end]])
            n, own, side = end - first, slice(first, end), block[first:end]
            counts, parent = np.zeros(n, np.int64), np.arange(n)
            for at in range(0, n, 512):
                i, j = np.nonzero(x[at : at + 512] @ x.T >= MIN_COSINE)
                i += at
                wanted = (i < j) & (same[first] | (side[i] != side[j]))
                i, j = i[wanted], j[wanted]
                new = ~(seen[i] == seen[j]).any(axis=1)  # not yet met in an earlier table
                i, j = i[new], j[new]
                np.add.at(counts, i, copies[own][j])
                np.add.at(counts, j, copies[own][i])
                while len(i):  # join the trees of linked vectors
                    i, j = parent[i], parent[j]
                    apart = i != j
                    i, j = np.minimum(i, j)[apart], np.maximum(i, j)[apart]
                    np.minimum.at(parent, j, i)
                    while (up := parent[parent] != parent).any():
                        parent[up] = parent[parent[up]]
            linked, child = np.flatnonzero(counts), np.flatnonzero(parent != np.arange(n))
            out[0] += [ids[own][linked], ids[own][child]]
            out[1] += [np.full(len(linked), -1), ids[own][parent[child]]]
            out[2] += [counts[linked], np.zeros(len(child), np.int64)]
        if out[0]:
            a, b, n = (np.concatenate(c) for c in out)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=n > 0), pa.array(n)], names=["a", "b", "n"])


def near_duplicate_vectors(vectors: DataFrame, spark: SparkSession) -> DataFrame:
    """Per row of `vectors`: vec_id, n_links, component_id and kept.

    `n_links` counts the other rows linked directly, `component_id` is the
    smallest vec_id that links lead to, itself included, and `kept` marks that
    vector. Vectors that are NULL, empty or zero, hold a NULL or non-finite
    component or have no label link with nothing; so do those without a vec_id.
    Vectors of different lengths are never linked. Other columns are ignored.
    """
    kind = vectors.schema["embedding"].dataType.elementType
    dtype = "f4" if isinstance(kind, T.FloatType) else "f8"
    vectors = vectors.select("vec_id", F.col("label").cast("long"), F.col("embedding").cast(f"array<{'float' if dtype == 'f4' else 'double'}>"))
    all_rows = materialize(vectors.mapInArrow(_fold, "vec_id long, label long, vector binary, digest binary"), spark, "vectors")
    usable = all_rows.where("digest is not null and vec_id is not null")
    distinct = usable.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    distinct = materialize(distinct, spark, "distinct")
    bits, tables = hash_shape(distinct.count())
    buckets = partial(_buckets, bits=bits, tables=tables, dtype=dtype)
    one = distinct.select("id", "copies", "label", "vector")
    large = one.mapInArrow(partial(buckets, with_vectors=False), "key long").groupBy("key").count().where(F.col("count") > BLOCK)
    large = large.select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    filed = one.mapInArrow(partial(buckets, with_vectors=True), "key long, t int, id long, copies long, vector binary, codes binary").join(large, "key", "left")
    filed = filed.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.expr("int(pmod(xxhash64(id), blocks))"))
    filed = filed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("within", F.col("other") == F.col("block"))
    filed = filed.withColumn("key", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))).drop("blocks", "other")
    found = filed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(partial(_links, dtype=dtype), "a long, b long, n long")
    found = materialize(found, spark, "links")

    components = connected_components(found.where("b is not null").select("a", "b"), spark)
    links = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = distinct.select("digest", "id", "copies").join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = all_rows.select("vec_id", F.expr("if(vec_id is null, null, digest)").alias("digest")).join(groups, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"), spark)
