"""Groups of near-duplicate documents, by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles (A-Z read as a-z); one
with fewer words is its whole word sequence. Two documents are linked if the
sets' intersection holds at least 85 percent of their union.

1. Each text becomes a signature of SIZE MinHash values of 8 bits. Documents
   with equal sets are folded into one representative first, so that mass
   copies cost one row each and never meet in a pair.
2. Signatures that differ in at most MAX_ERRORS values differ in at most one
   value of some chunk, by the pigeonhole principle. So each signature is
   filed under one key per chunk and left-out value, and all pairs within the
   distance share a key. Linked pairs exceed the distance with a probability
   of 0.2 percent at the threshold itself, and hardly ever above it.
3. Under each key the document closest to what most signatures have, such as the
   original of many edited copies, is compared with the others near it, then
   likewise among those left: a row yields one pair, not one for each partner.
4. Pairs are confirmed on full shingle sets, unless links found before already
   join them. Documents that are still apart from one they were compared with,
   or that an earlier centre of a key left over, are then compared with every
   other near one of their keys, so that no link is lost by step 3. Few of these pairs are similar, so a longer sketch sorts
   out those that are far from it first.
5. Links are closed into components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.llm.components import connected_components
from pinwheel.llm.runs import fixed_rows, key_runs
from pinwheel.llm.text import hash_runs, hash_words, mix, text_slices
from pinwheel.session import materialize
from pinwheel.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 85
SIZE = 32
CHUNKS = 6
MAX_ERRORS = 2 * CHUNKS - 1
SKETCH = 512

_MULTIPLIERS = mix(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)
_PROFILE = "doc_id long, n_shingles long, content binary, signature binary, sketch binary"
_PROFILE_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("signature", pa.binary()), ("sketch", pa.binary())])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes."""
    words = hash_words(texts, lower=True)
    shingles = hash_runs(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        yield np.unique(shingles[a : b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS else hash_runs(words.hashes[a:b], b - a)[: b - a]


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(SIZE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (mix(least) & np.uint64(255)).astype(np.uint8).tobytes()


def _sketch(shingles: np.ndarray) -> bytes:
    """The least of the sorted shingles in each of SKETCH classes, as a value of 1 to 255; 0 for an empty class."""
    sketch = np.zeros(SKETCH, dtype=np.uint8)
    classes, least = np.unique(shingles % np.uint64(SKETCH), return_index=True)
    sketch[classes.astype(np.int64)] = mix(shingles[least]) % np.uint64(255) + np.uint64(1)
    return sketch.tobytes()


def _may_be_similar(sketches: np.ndarray, sizes: np.ndarray, one: int) -> np.ndarray:
    """Rows that differ from row `one` by at most five standard deviations more than a pair at the threshold.

    The classes in use are a sample of all shingles of the two, without replacement.
    """
    used = ((sketches > 0) | (sketches[one] > 0)).sum(axis=1)
    least = MIN_PERCENT / 100
    sampled = np.minimum(1, used * (1 + least) / (sizes + sizes[one]))
    return (sketches != sketches[one]).sum(axis=1) <= (1 - least) * used + 5 * np.sqrt(least * (1 - least) * used * (1 - sampled)) + 1


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = [(len(s), hashlib.blake2b(s, digest_size=16).digest(), _signature(s), _sketch(s)) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t.type) for c, t in zip(zip(*rows), list(_PROFILE_ARROW)[1:]))], schema=_PROFILE_ARROW)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row once per chunk and value left out of it, under the hash of the chunk's other values."""
    for batch in batches:
        signatures = fixed_rows(batch.column("signature"), np.uint8, SIZE).astype(np.uint64)
        for chunk in np.array_split(np.arange(SIZE), CHUNKS):
            for left_out in chunk:
                key = np.full(len(signatures), left_out + 1, dtype=np.uint64)
                for i in chunk[chunk != left_out]:
                    key = mix(key * np.uint64(257) + signatures[:, i])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(key), left_out, np.int32)), *batch.columns], names=["key", "left_out", *batch.schema.names])


def _first_shared(differs: np.ndarray) -> np.ndarray:
    """For rows of differing values, what the first key leaves out that the two signatures share; -1 without one."""
    starts = np.array([chunk[0] for chunk in np.array_split(np.arange(SIZE), CHUNKS)])
    errors = np.add.reduceat(differs.astype(np.int64), starts, axis=1)
    chunk, row = (errors <= 1).argmax(axis=1), np.arange(len(differs))
    inside = np.searchsorted(starts, np.arange(SIZE), side="right") - 1 == chunk[:, None]
    left_out = np.where(errors[row, chunk] == 0, starts[chunk], (differs & inside).argmax(axis=1))
    return np.where(errors[row, chunk] <= 1, left_out, -1)


def _pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (a, b)], names=["a", "b"])


def _most_usual(signatures: np.ndarray) -> int:
    """The row with most values that are the most frequent of their column."""
    if len(signatures) < 3:
        return 0
    usual = [np.bincount(column, minlength=256).argmax() for column in signatures.T]
    return int((signatures == usual).sum(axis=1).argmax())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (centre, other) of each key's most usual document and those near it, then the same among the rest.

    A document that isn't near a centre may be near one that went with it. It is marked by a pair with itself.
    """
    for table, bounds in key_runs(batches):
        ids, signatures, a, b = table.column("id").to_numpy(), fixed_rows(table.column("signature"), np.uint8, SIZE), [], []
        for first, end in bounds.tolist():
            left, gone = np.arange(first, end), False
            while len(left) > 1:
                centre = left[_most_usual(signatures[left])]
                near = (signatures[left] != signatures[centre]).sum(axis=1) <= MAX_ERRORS
                found = ids[left[near & (left != centre)]]
                a.append(np.full(len(found), ids[centre]))
                b.append(found)
                left = left[~near]
                if len(found) and not gone:
                    gone = True
                    a.append(ids[left])
                    b.append(ids[left])
        yield _pairs(a, b)


def _retries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a document to retry and each near one of its key that isn't in its component."""
    for table, bounds in key_runs(batches):
        ids, signatures = table.column("id").to_numpy(), fixed_rows(table.column("signature"), np.uint8, SIZE)
        sketches = fixed_rows(table.column("sketch"), np.uint8, SKETCH)
        retry, component = table.column("retry").to_numpy(), table.column("component").to_numpy()
        sizes, left_out = table.column("n").to_numpy(), table.column("left_out").to_numpy()
        for first, end in bounds.tolist():
            a, b, own = [], [], slice(first, end)
            for i in np.flatnonzero(retry[own]):
                near = (component[own] != component[own][i]) & ((signatures[own] != signatures[own][i]).sum(axis=1) <= MAX_ERRORS)
                near[:i] &= ~retry[own][:i]  # met before from the other side
                near[near] = _first_shared(signatures[own][near] != signatures[own][i]) == left_out[first]  # met under one key only
                if near.any():
                    near &= _may_be_similar(sketches[own], sizes[own], i)
                found = ids[own][near]
                a.append(np.minimum(found, ids[first + i]))
                b.append(np.maximum(found, ids[first + i]))
            if a:
                yield _pairs(a, b)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())], names=["doc_id", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            similar.append(100 * common >= MIN_PERCENT * (len(x) + len(y) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar, pa.bool_())], names=["a", "b", "similar"])


def confirm(pairs: DataFrame, docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Each pair `a`, `b` of document ids with whether their full shingle sets link them."""
    pairs = materialize(pairs, spark, "pairs")
    if pairs.isEmpty():
        return pairs.withColumn("similar", F.lit(False))
    wanted = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()).distinct()
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary")
    sets = materialize(sets, spark, "shingles")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return materialize(both.mapInArrow(_compare, "a long, b long, similar boolean"), spark, "compared")


def _in_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs that known links don't join yet."""
    a, b = components.toDF("a", "of_a"), components.toDF("b", "of_b")
    return pairs.join(a, "a", "left").join(b, "b", "left").where("coalesce(of_a, a) != coalesce(of_b, b)").select("a", "b")


def near_duplicate_groups(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    `component_id` is the smallest doc_id that links lead to, the document
    itself included; `kept` marks that document. Texts that are NULL or hold no
    word have no shingles and are linked with nothing. Rows that repeat a
    doc_id get a result row each, and links found for any of their texts
    hold for the doc_id. A NULL doc_id is its own NULL component, not kept.
    Columns other than `doc_id` and `text` are ignored.
    """
    docs = docs.select("doc_id", "text")
    profiles = materialize(docs.mapInArrow(_profiles, _PROFILE), spark, "profiles")
    sets = profiles.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n"))
    sets = materialize(sets, spark, "sets")
    one = sets.select("id", "signature")
    filed = one.mapInArrow(_keys, "key long, left_out int, id long, signature binary")
    stars = filed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_stars, "a long, b long")
    stars = materialize(stars.groupBy("a", "b").agg(F.count("*").alias("n")), spark, "stars")
    left_over, stars = stars.where("a = b").select(F.col("a").alias("id")), stars.where("a != b")

    # First each document with the centre it meets most often, then what these links leave apart.
    closest = stars.groupBy("b").agg(F.max(F.struct("n", "a")).alias("centre")).select(F.col("centre.a").alias("a"), "b")
    compared = confirm(_in_order(closest), docs, spark)
    components = connected_components(compared.where("similar").select("a", "b"), spark)
    rest = confirm(_apart(_in_order(stars).join(compared, ["a", "b"], "left_anti"), components), docs, spark)
    compared = compared.union(rest)
    if not rest.where("similar").isEmpty():
        components = connected_components(compared.where("similar").select("a", "b"), spark)

    failed = _apart(compared.where("not similar"), components)
    retry = failed.select(F.explode(F.array("a", "b")).alias("id")).union(left_over).distinct().withColumn("retry", F.lit(True))
    again = one.join(retry, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    again = again.select("id", "signature", F.coalesce("retry", F.lit(False)).alias("retry"), F.coalesce("component", "id").alias("component"))
    filed = again.mapInArrow(_keys, "key long, left_out int, id long, signature binary, retry boolean, component long")
    filed = filed.join(filed.where("retry").select("key").distinct(), "key", "left_semi")
    filed = filed.join(sets.select("id", "n", "sketch"), "id")
    near = filed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_retries, "a long, b long").distinct()
    more = confirm(near.join(compared, ["a", "b"], "left_anti"), docs, spark).where("similar")
    if not more.isEmpty():
        components = connected_components(compared.where("similar").union(more).select("a", "b"), spark)

    groups = sets.select("content", "id").join(components, F.col("id") == F.col("node"), "left")
    groups = groups.select("content", F.coalesce("component", "id").alias("component_id"))
    result = profiles.join(groups, "content", "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), spark)
