"""Token ids of a corpus as compressed files, by a range asymmetric numeral system.

A table of token files is a folder of Parquet files written by Spark, so that it
works on any store and a lost executor leaves no half-written part. Each row is
one group of whole documents, in ascending doc_id order over parts and groups:

    part, first     the part's number, and the tokens of this part before the group
    doc_ids, lengths
    table           distinct ids and their frequencies, shared by the group's blocks
    blocks          tokens, crc32 (of the ids as little-endian unsigned 32-bit
                    integers) and data of each block of up to BLOCK_TOKENS ids

A block's data is a checkpoint, the states of its interleaved lanes, followed by
one stream of 32-bit words from which all lanes read in turn. Blocks don't depend
on each other, so any of them can be decoded alone, and lanes are decoded
together as one vector.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinwheel.llm.text import text_slices
from pinwheel.llm.tokens import word_encoder, word_vocabulary
from pinwheel.session import work_folder
from pinwheel.sources.tables import read_table

END = 1
GROUP_TOKENS = 1 << 20
BLOCK_TOKENS = 1 << 18
LANES = 1024

_BITS = np.uint64(20)  # frequencies of a table add up to 2 ** 20
_LOW = np.uint64(1 << 31)  # states stay in 2 ** 31 .. 2 ** 63
_WORD = np.uint64(32)
_ROW = "part int, first long, doc_ids array<long>, lengths array<long>, table binary, blocks array<struct<tokens:int,crc32:long,data:binary>>"
_BLOCKS = pa.list_(pa.struct([("tokens", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())]))
_ARROW = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("table", pa.binary()), ("blocks", _BLOCKS)])


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2 ** 20, none below 1."""
    total = 1 << int(_BITS)
    scaled = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    excess = int(scaled.sum()) - total
    for i in np.argsort(-scaled):
        change = min(excess, int(scaled[i]) - 1)
        scaled[i] -= change
        excess -= change
        if not excess:
            break
    return scaled.astype(np.uint64)


def encode_block(symbols: np.ndarray, frequency: np.ndarray, below: np.ndarray) -> bytes:
    """A block of symbols, which number the entries of the frequency table."""
    lanes = max(1, min(LANES, len(symbols) // 128))
    states, words = np.full(lanes, _LOW, dtype=np.uint64), []
    for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        own = symbols[at : at + lanes]
        f, x = frequency[own], states[: len(own)]
        full = x >= f << np.uint64(43)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        states[: len(own)] = (quotient << _BITS) + (x - quotient * f) + below[own]
    return np.uint32(lanes).tobytes() + states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, n: int, frequency: np.ndarray, below: np.ndarray, symbol_at: np.ndarray) -> np.ndarray:
    """The `n` symbols of a block; `symbol_at` has the symbol of each of the 2 ** 20 slots."""
    lanes = int(np.frombuffer(data, "<u4", 1)[0])
    states = np.frombuffer(data, "<u8", lanes, 4).astype(np.uint64)
    words, at = np.frombuffer(data, "<u4", offset=4 + 8 * lanes).astype(np.uint64), 0
    symbols = np.empty(n, dtype=np.int64)
    for first in range(0, n, lanes):
        x = states[: min(lanes, n - first)]
        slot = x & np.uint64((1 << 20) - 1)
        own = symbol_at[slot]
        symbols[first : first + len(x)] = own
        x[:] = frequency[own] * (x >> _BITS) + slot - below[own]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _WORD | words[at : at + len(low)]
        at += len(low)
    return symbols


def _group(part: int, first: int, doc_ids: list[int], documents: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(documents), dtype="<u4")
    counts = np.bincount(ids)  # ids are below the vocabulary's size
    distinct, symbols = np.flatnonzero(counts), (np.cumsum(counts > 0) - 1)[ids]
    frequency = scale_frequencies(counts[distinct])
    below = np.cumsum(frequency) - frequency
    table = zlib.compress(np.stack([np.diff(distinct, prepend=0).astype(np.uint64), frequency]).astype("<u4").tobytes())
    blocks = [
        {"tokens": len(ids[at : at + BLOCK_TOKENS]), "crc32": zlib.crc32(ids[at : at + BLOCK_TOKENS]), "data": encode_block(symbols[at : at + BLOCK_TOKENS], frequency, below)}
        for at in range(0, len(ids), BLOCK_TOKENS)
    ]
    row = (part, first, doc_ids, [len(d) // 4 for d in documents], table, blocks)
    return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, _ARROW)], schema=_ARROW)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, encoder, end = TaskContext.get().partitionId(), word_encoder(vocabulary), np.array([END], dtype="<u4").tobytes()
    first, size, doc_ids, documents = 0, 0, [], []
    for batch in text_slices(batches):
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
            doc_ids.append(doc_id)
            documents.append(ids + end)
            size += len(ids) // 4 + 1
            if size >= GROUP_TOKENS:
                yield _group(part, first, doc_ids, documents)
                first, size, doc_ids, documents = first + size, 0, [], []
    if documents:
        yield _group(part, first, doc_ids, documents)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            steps, frequency = np.frombuffer(zlib.decompress(row["table"]), "<u4").reshape(2, -1).astype(np.uint64)
            distinct, below = np.cumsum(steps).astype("<u4"), np.cumsum(frequency) - frequency
            symbol_at = np.repeat(np.arange(len(frequency)), frequency.astype(np.int64))
            blocks = []
            for block in row["blocks"]:
                blocks.append(distinct[decode_block(block["data"], block["tokens"], frequency, below, symbol_at)])
                if zlib.crc32(blocks[-1]) != block["crc32"]:
                    raise ValueError(f"token file part {row['part']}, group at {row['first']}: a block's checksum differs")
            ids, ends = np.concatenate(blocks), np.cumsum(row["lengths"])
            documents = [ids[end - n : end].tobytes() for n, end in zip(row["lengths"], ends.tolist())]
            starts = row["first"] + ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(documents), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(documents, pa.binary())],
                names=["part", "doc_id", "start", "n_tokens", "ids"],
            )


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode every text, add the end id, and write all ids to the new folder `path` in doc_id order.

    A NULL or empty text is the end id alone. Rows that repeat a doc_id are
    written one after the other; rows without one come first.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(partial(_encode, vocabulary=vocabulary), _ROW).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    files = spark.read.schema(_ROW).parquet(path)
    parts = files.select("part", F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))  # a row for each written part
    documents = files.mapInArrow(_decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(base), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written as token files and read back: where each begins, its length and a checksum."""
    path = work_folder(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, word_vocabulary())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
