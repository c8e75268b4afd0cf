"""Documents packed into as few fixed-length training sequences as they fit in.

Only lengths matter for packing, and there are at most CAPACITY of them. So the
instance is a histogram: how many pieces have each length. It has the same
bounded size for any corpus, is reduced and packed on the driver as counts of
equal sequences, and the pieces then take their places by rank within their
length, each task on its own.

The histogram is first reduced by Martello and Toth's dominance criterion: the
largest piece with a partner set that no other choice could better is fixed for
good together with it, until no such set is found. What is left is packed best
fit, largest pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel.llm.text import text_slices
from pinwheel.llm.tokens import word_encoder, word_vocabulary
from pinwheel.session import materialize
from pinwheel.sources.tables import read_table

CAPACITY = 2048
END = 0

Sequences = tuple[int, tuple[int, ...]]  # how many equal sequences, and the lengths in each


class _Counts:
    """Pieces left by length."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.of = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.of)

    def take(self, length: int, n: int) -> None:
        self.of[length] -= n
        if not self.of[length]:
            del self.of[length]
            self.lengths.remove(length)

    def largest_within(self, room: int) -> int | None:
        i = bisect_right(self.lengths, room)
        return self.lengths[i - 1] if i else None


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> tuple[list[Sequences], dict[int, int]]:
    """Sequences that some best packing holds, and the pieces left.

    For a piece of length x, a partner y dominates if it fills the sequence, or
    if it is the largest that fits and no two pieces fit in its stead. A piece
    that nothing fits beside stays alone.
    """
    left, fixed = _Counts(counts), []
    for x in sorted(counts, reverse=True):
        while n := left.of.get(x, 0):
            room = capacity - x
            y = left.largest_within(room)
            if y == x and n == 1:
                i = left.lengths.index(x)
                y = left.lengths[i - 1] if i else None
            if y is None:
                fixed.append((n, (x,)))
                left.take(x, n)
                continue
            least = left.lengths[0]
            spare = left.of[least] - (least == x)
            second = least if spare > 1 else next((z for z in left.lengths[1:3] if z != x or left.of[z] > 1), None)
            if y < room and second is not None and least + second <= room:
                break
            times = n // 2 if y == x else min(n, left.of[y])
            fixed.append((times, (x, y)))
            left.take(x, times)
            left.take(y, times)
    return fixed, left.of


def best_fit(counts: dict[int, int], capacity: int) -> list[Sequences]:
    """Best-fit decreasing over counts: each length goes where it leaves the least room."""
    rooms: list[int] = []
    open_at: dict[int, list[Sequences]] = {}

    def put(room: int, group: Sequences) -> None:
        if room not in open_at:
            insort(rooms, room)
            open_at[room] = []
        open_at[room].append(group)

    for x in sorted(counts, reverse=True):
        n, placed = counts[x], []
        while n:
            i = bisect_right(rooms, x - 1)
            if i == len(rooms):
                each = capacity // x
                if n >= each:
                    placed.append((capacity - each * x, (n // each, (x,) * each)))
                if n % each:
                    placed.append((capacity - n % each * x, (1, (x,) * (n % each))))
                break
            room = rooms[i]
            many, lengths = open_at[room].pop()
            if not open_at[room]:
                del open_at[room]
                rooms.remove(room)
            each = min(room // x, n)
            times = min(many, n // each)
            if times < many:
                put(room, (many - times, lengths))
            placed.append((room - each * x, (times, lengths + (x,) * each)))
            n -= times * each
        for room, group in placed:
            put(room, group)
    return [group for groups in open_at.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Sequences]:
    """Sequences that hold all pieces of the histogram."""
    fixed, left = fix_dominating_sets(counts, capacity)
    return fixed + best_fit(left, capacity)


def place_ranks(plan: list[Sequences]) -> np.ndarray:
    """Where the ranks of each length go, by length and rank.

    A row has a length, the first of the ranks that share a place in equal
    sequences, the first of these sequences, and the offset in them.
    """
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for x in lengths:
            rows.append((x, rank.get(x, 0), sequence, offset))
            rank[x], offset = rank.get(x, 0) + times, offset + x
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _placed(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    firsts = places[:, 0] << 44 | places[:, 1]
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        at = places[np.searchsorted(firsts, batch.column("length").to_numpy() << 44 | rank, side="right") - 1]
        columns = [batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(vocabulary), np.array([END], dtype="<u4").tobytes()
    part = None
    for batch in text_slices(batches):
        if part is None:
            from pyspark import TaskContext

            part = TaskContext.get().partitionId()
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at : at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), part))
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "ids_crc32", "part"])


def pack_documents(docs: DataFrame, spark: SparkSession, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most `capacity` tokens.

    A document is its token ids and an end id; a NULL or empty text is the end id
    alone. Only longer documents are cut, every `capacity` tokens. Per piece:
    doc_id, piece, start (its document's ids before it), length, ids_crc32,
    sequence_id, and offset in that sequence. Rows that repeat a doc_id, or have
    none, are packed like any other. No documents give no pieces.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(partial(_pieces, vocabulary=vocabulary, capacity=capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, part int")
    pieces = materialize(pieces, spark, "pieces")
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = place_ranks(plan_sequences(counts, capacity))

    # A rank within a length without bringing the length's pieces together: counts per part, then ranks inside it.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("row", F.row_number().over(inside) - 1).join(base, ["length", "part"]).withColumn("rank", F.col("base") + F.col("row"))

    return ranked.mapInArrow(partial(_placed, places=places), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), spark, word_vocabulary())
