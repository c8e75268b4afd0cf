"""Quality scores by logistic regression over hashed word n-grams.

A text is read twice: by its words in lower case, and by their forms, in which
each run of letters of one case, of digits or of one symbol counts as a single
character, so that words never seen in training still tell shouting from prose. A
word that repeats the one before has a form of its own. Runs of one and two words
and of one to three forms are hashed into BUCKETS weights.

The weights are learned by follow-the-regularised-leader updates, one labelled
text at a time. Shards of SHARD texts are learned in parallel, each from the
average of what all shards knew after the round before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.llm.text import Words, hash_runs, hash_words, mix, text_slices
from pinwheel.session import materialize
from pinwheel.sources.tables import read_table

BUCKETS = 1 << 18
#: About as many labelled texts are learned from, chosen by a hash of doc_id; all of them if there are fewer.
SAMPLE = 20_000
SHARD = 2_500
ROUNDS = 4

#: Step size, its damping, and the weight of the absolute and squared penalties.
RATE, DAMPING, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.5

_LOWER, _UPPER, _DIGIT = b"aA0"
_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[ord("a") : ord("z") + 1] = _KINDS[128:] = _LOWER
_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_REPEATED = np.uint64(0x5EED)


def _forms(words: Words) -> np.ndarray:
    """The hash of each word's form."""
    kinds = _KINDS[words.data]
    first = np.ones(len(kinds), dtype=bool)
    first[1:] = kinds[1:] != kinds[:-1]
    first[words.start] = True
    ends = np.concatenate([[0], np.cumsum(first)])
    short = kinds[first].tobytes()
    text = pa.Array.from_buffers(pa.large_string(), len(words.offsets) - 1, [None, pa.py_buffer(ends[words.offsets].astype(np.int64).tobytes()), pa.py_buffer(short)])
    return hash_words(text).hashes


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets and values of all texts in a row, and where each text's begin.

    A value is the root of how often the text has the bucket's n-grams; each
    text's values are scaled to length 1. Only a text without words has none.
    """
    words = hash_words(texts, lower=True)
    forms = _forms(hash_words(texts))
    repeats = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    forms[repeats] = mix(forms[repeats] ^ _REPEATED)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found = []
    for kind, (hashes, longest) in enumerate(((words.hashes, 2), (forms, 3))):
        for n in range(1, longest + 1):
            if len(hashes) >= n:
                whole = owner[: len(owner) - n + 1] == owner[n - 1 :]  # not across two texts
                runs = hash_runs(hashes, n)[whole] + np.uint64(8 * kind + n)
                found.append((owner[: len(owner) - n + 1][whole].astype(np.uint64) * np.uint64(BUCKETS)) + mix(runs) % np.uint64(BUCKETS))
    keys, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), np.empty(0))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) * np.uint64(BUCKETS))
    sizes = np.diff(first)
    total = np.concatenate([[0], np.cumsum(counts)])
    length = np.sqrt(total[first[1:]] - total[first[:-1]])  # the squares of the roots are the counts
    return (keys % np.uint64(BUCKETS)).astype(np.int32), (np.sqrt(counts) / np.repeat(length, sizes)).astype(np.float32), first


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        buckets, values, first = features(batch.column("text"))
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()) for x in (buckets, values)]
        yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("good"), *packed], names=["order", "good", "buckets", "values"])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What the sums of adjusted gradients `z` and of squared gradients `n` stand for."""
    return np.where(np.abs(z) <= LASSO, 0.0, (np.sign(z) * LASSO - z) / ((DAMPING + np.sqrt(n)) / RATE + RIDGE))


def _learn(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each shard's sums after its texts, for the buckets that it changed; the last one is the bias."""
    shard, state = None, known

    def learned() -> pa.RecordBatch:
        changed = np.flatnonzero((state != known).any(axis=0))
        return pa.RecordBatch.from_arrays([pa.array(changed), *(pa.array(x[changed] - y[changed]) for x, y in zip(state, known))], names=["bucket", "z", "n"])

    for batch in batches:
        for of, good, buckets, values in zip(*(batch.column(c).to_pylist() for c in ("shard", "good", "buckets", "values"))):
            if of != shard:
                if shard is not None:
                    yield learned()
                shard, state = of, known.copy()
            at = np.append(np.frombuffer(buckets, np.int32), BUCKETS)
            x = np.append(np.frombuffer(values, np.float32), np.float32(1))
            z, n = state[:, at]
            w = _weights(z, n)
            gradient = (1 / (1 + math.exp(-max(-35.0, min(35.0, float(w @ x))))) - good) * x
            more = n + gradient**2
            state[:, at] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / RATE * w, more
    if shard is not None:
        yield learned()


def train(docs: DataFrame, labels: DataFrame, spark: SparkSession, sample: int = SAMPLE) -> np.ndarray:
    """Weights of all buckets and the bias, from the texts of `docs` that `labels` marks (quality: 1 is good, 0 bad).

    `sample` bounds how many texts are learned from, as a hash of doc_id picks
    them. A doc_id with two labels counts as bad. No labels give weights of 0.
    What reaches the driver is bounded by BUCKETS.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id", F.lit("order")).alias("order"), F.col("good").cast("int"), "text")
    described = materialize(texts.mapInArrow(_describe, "order long, good int, buckets binary, values binary"), spark, "labelled")
    shards = math.ceil(described.count() / SHARD)
    state = np.zeros((2, BUCKETS + 1))
    if not shards:
        return state[0]
    dealt = described.withColumn("shard", F.expr(f"int(pmod(order, {shards}))"))
    for turn in range(ROUNDS):
        order = F.xxhash64("order", F.lit(turn))
        ready = dealt.repartition(shards, "shard").sortWithinPartitions("shard", order)
        sums = ready.mapInArrow(partial(_learn, known=state), "bucket long, z double, n double").groupBy("bucket").agg(F.sum("z").alias("z"), F.sum("n").alias("n")).toArrow()
        state = state.copy()
        state[:, sums["bucket"].to_numpy()] += np.stack([sums["z"].to_numpy(), sums["n"].to_numpy()]) / shards
    return _weights(*state)


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        buckets, values, first = features(batch.column("text"))
        total = np.concatenate([[0], np.cumsum(weights[buckets] * values)])
        score = 1 / (1 + np.exp(-np.clip(total[first[1:]] - total[first[:-1]] + weights[-1], -35, 35)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`docs` with `score`, from 0 to 1: how likely each whole text is a good one. A column of that name is replaced.

    A NULL text, an empty one and one without words get the score of the bias alone.
    """
    docs = docs.drop("score")
    return docs.mapInArrow(partial(_score, weights=weights.astype(np.float32)), T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out from training to measure accuracy."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    weights = train(docs, read_table(spark, tables, "labels").where(~held_out), spark)
    return score_texts(docs, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
