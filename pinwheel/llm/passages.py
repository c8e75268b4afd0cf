"""Removal of passages that appeared earlier in the corpus, by suffix-automaton matching.

A window is WINDOW consecutive words of one document. Every word covered by a
window whose words also start earlier (in a smaller doc_id, or earlier in the
same document) is removed; windows are judged on the input, not on what is left.

The reference is the corpus itself, so it grows with the input and can't be sent
to every executor. It is cut into shards that hold all that a text can match:

1. Each window is filed under its least GRAM-word run (by hash; the leftmost on
   a tie). Equal windows have equal keys, and neighbouring windows mostly share
   theirs, so a text gives about one row for seven words.
2. Only keys found twice lead on. Their windows' words, one stretch per row, are
   folded into distinct stretches, each with its first place. All later places of
   a stretch are repeats as they stand, however many copies there are.
3. The distinct stretches of a key form a reference shard. In corpus order, each
   is streamed through the suffix automaton of those before it; where the
   matching statistic reaches WINDOW words, the window is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.llm.runs import key_runs
from pinwheel.llm.text import Words, hash_runs, hash_words, text_slices
from pinwheel.session import materialize
from pinwheel.sources.tables import read_table

WINDOW = 20
GRAM = 8

_PLACES = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("mask", T.IntegerType())]))


class SuffixAutomaton:
    """All substrings of the texts added so far; symbols are integers of 0 or more."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length, self._last, self._texts = [-1], [0], 0, 0

    def add(self, text: list[int]) -> None:
        for symbol in text:
            self._extend(symbol)
        self._texts += 1
        self._extend(-self._texts)  # an end mark of its own: no match runs across two texts

    def _extend(self, symbol: int) -> None:
        follow, link, length = self._next, self._link, self._length
        new, state = len(follow), self._last
        follow.append({})
        length.append(length[state] + 1)
        link.append(0)
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        self._last = new

    def matching_statistics(self, text: list[int]) -> Iterator[int]:
        """For each symbol, how many symbols up to it are the longest match with a text added before."""
        state = matched = 0
        for symbol in text:
            while state and symbol not in self._next[state]:
                state = self._link[state]
                matched = self._length[state]
            if symbol in self._next[state]:
                state, matched = self._next[state][symbol], matched + 1
            else:
                matched = 0
            yield matched


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one key: the text's number, the key, the first window's word, the number of windows."""
    grams, span = hash_runs(words.hashes, GRAM), WINDOW - GRAM + 1
    if len(grams) < span:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    least, chosen = grams[: len(grams) - span + 1].copy(), np.arange(len(grams) - span + 1)
    for i in range(1, span):
        smaller = grams[i : i + len(least)] < least
        least[smaller] = grams[i : i + len(least)][smaller]
        chosen[smaller] = np.flatnonzero(smaller) + i
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[: len(least)]
    valid = np.arange(len(least)) + WINDOW <= words.first[1:][text]
    at, text, chosen = np.flatnonzero(valid), text[valid], chosen[valid]
    if not len(at):
        return text, least[:0], at, at
    begins = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
    return text[begins], least[at[begins]], at[begins], np.diff(np.append(begins, len(at)))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = hash_words(batch.column("text"))
        text, key, at, windows = _stretches(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32)), pa.array(((1 << windows) - 1).astype(np.int32))],
            names=["key", "doc_id", "start", "mask"],
        )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key the row before or after has too, from rows sorted by key."""
    held, known = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        same = key[1:] == key[:-1]
        if held is not None:
            joined = held.column("key")[0].as_py() == key[0]
            if known or joined:
                yield held.select(["doc_id", "start", "mask"])
            known = joined
        wanted = np.append(False, same) | np.append(same, False)
        wanted[0] |= known
        known = bool(wanted[-1])
        wanted[-1] = False
        yield batch.filter(pa.array(wanted)).select(["doc_id", "start", "mask"])
        held = batch.slice(batch.num_rows - 1)
    if held is not None and known:
        yield held.select(["doc_id", "start", "mask"])


def _stretch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the stretches at the places listed in `places`."""
    for batch in text_slices(batches):
        words = hash_words(batch.column("text"))
        text, key, at, windows = _stretches(words)
        places = batch.column("places")
        of = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
        listed = of * (1 << 40) + places.flatten().field("start").to_numpy()
        wanted = np.isin(text * (1 << 40) + at - words.first[text], listed)
        text, key, at, windows = text[wanted], key[wanted], at[wanted], windows[wanted]
        stretches = [words.hashes[a : a + n + WINDOW - 1].tobytes() for a, n in zip(at.tolist(), windows.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(stretches, pa.binary()), batch.column("doc_id").take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32))],
            names=["key", "words", "doc_id", "start"],
        )


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per distinct stretch, which of its windows are in an earlier stretch of its key."""
    for table, bounds in key_runs(batches):
        masks = np.zeros(len(table), dtype=np.int32)
        column = table.column("words").combine_chunks()
        for first, end in bounds.tolist():
            shard = SuffixAutomaton()
            for i in range(first, end):
                text = np.frombuffer(column[i].as_buffer(), dtype=np.uint64).tolist()
                if i > first:
                    masks[i] = sum(1 << k - WINDOW + 1 for k, n in enumerate(shard.matching_statistics(text)) if n >= WINDOW)
                if i < end - 1:
                    shard.add(text)
        yield pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks(), table.column("start").combine_chunks(), pa.array(masks)], names=["doc_id", "start", "mask"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of windows marked in `places`, with the counts of words."""
    for batch in text_slices(batches):
        words, texts, removed = hash_words(batch.column("text")), batch.column("text").to_pylist(), [0] * batch.num_rows
        places = batch.column("places")
        starts, masks, offsets = places.flatten().field("start").to_numpy(), places.flatten().field("mask").to_numpy(), (places.offsets.to_numpy() - places.offsets[0].as_py())
        for i in np.flatnonzero(np.diff(offsets)).tolist():
            n, first = int(words.first[i + 1] - words.first[i]), words.first[i]
            mask = np.full(n + 1, -1, dtype=np.int32)
            here = slice(offsets[i], offsets[i + 1])
            inside = starts[here] < n
            np.bitwise_and.at(mask, starts[here][inside], masks[here][inside])
            mask[mask == -1] = 0
            change = np.zeros(n + WINDOW + 32, dtype=np.int64)
            for bit in range(WINDOW - GRAM + 1):
                at = np.flatnonzero(mask >> bit & 1) + bit
                change[at] += 1
                change[at + WINDOW] -= 1
            gone = np.cumsum(change)[:n] > 0
            removed[i] = int(gone.sum())
            if removed[i]:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                whole = texts[i].encode()
                base = int(words.offsets[i])
                at, kept = 0, []
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    kept.append(whole[at : int(words.start[first + a]) - base])
                    at = int(words.start[first + b]) - base if b < n else len(whole)
                texts[i] = b"".join([*kept, whole[at:]]).decode()
        counts = np.diff(words.first)
        names = [n for n in batch.schema.names if n != "places"]
        columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64())], names=[*names, "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and `n_words` and `n_removed`.

    `n_words` counts the words of the input text and `n_removed` those cut out;
    white space around kept words stays. A text that is NULL, empty or under
    WINDOW words stays as it is. Rows that repeat a doc_id count as one document
    at one place, so they don't remove each other; rows with a NULL doc_id are
    neither cut nor a reference. Other columns pass through; columns named
    `n_words`, `n_removed` or `places` are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "places")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    places = texts.mapInArrow(_keys, "key long, doc_id long, start int, mask int").repartition("key").sortWithinPartitions("key")
    places = materialize(places.mapInArrow(_repeated, "doc_id long, start int, mask int"), spark, "places")
    by_doc = F.collect_list(F.struct("start", "mask")).cast(_PLACES).alias("places")
    stretches = texts.join(places.groupBy("doc_id").agg(by_doc), "doc_id").mapInArrow(_stretch_words, "key long, words binary, doc_id long, start int")
    firsts = stretches.groupBy("key", "words").agg(F.min(F.struct("doc_id", "start")).alias("at")).select("key", "words", "at.*")
    firsts = firsts.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(_matches, "doc_id long, start int, mask int")
    marked = places.union(materialize(firsts, spark, "firsts")).groupBy("doc_id").agg(by_doc)
    joined = docs.join(marked, "doc_id", "left").withColumn("places", F.coalesce("places", F.array().cast(_PLACES)))
    joined = joined.select(*docs.columns, "places")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut, schema)


def passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those in passages that came earlier, and the SHA-256 of the words kept."""
    docs = remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"), spark)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
