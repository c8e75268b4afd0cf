"""Varied subword segmentations of a text that all decode to the same text.

Training on several segmentations of the same words makes a model less brittle.
Texts are encoded with the pieces of a SentencePiece BPE model. The agenda holds
all merges of neighbouring pieces, best first; each one taken from it is skipped
with probability `dropout`, decided by a hash of the seed, the doc_id, the word's
place in the text and the merge's turn. So a word is cut in different ways
throughout the corpus, while a seed gives the same result on every run. The words
of many texts take their turns together, as NumPy arrays. Without dropout the ids
are those of the library, except that the sign U+2581 in a text stays apart from
a space.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pinwheel.llm.text import mix, text_slices
from pinwheel.sources.tables import read_table

SPACE = "▁"
DROPOUT = 0.1
#: Longer words are merged one by one.
WORD = 64
#: Bytes of text handled at once.
SLICE_BYTES = 1 << 18

_NEVER = 1 << 62  # on the agenda: no merge; other entries hold the merge's rank above 32 bits of its place
_CHARACTERS = 0x110000
_SLOT_BITS = 20

_coders: dict[tuple[str, float, int], "PieceCoder"] = {}


def piece_model() -> str:
    """The path of the piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class MergeTable:
    """The piece that two neighbouring symbols make, as a hash table that looks up many pairs at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._bits = max(_SLOT_BITS, 2 + len(merged).bit_length())
        self._keys, self._merged = np.zeros(1 << self._bits, np.uint64), np.full(1 << self._bits, -1, np.int32)
        keys, slots = self._slots(left, right)
        todo = np.arange(len(keys))
        while len(todo):
            free = todo[self._keys[slots[todo]] == 0]
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots[todo]] == keys[todo]
            self._merged[slots[todo[placed]]] = merged[todo[placed]]
            todo = todo[~placed]
            slots[todo] = (slots[todo] + 1) % len(self._keys)

    def _slots(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)) + np.uint64(1)
        return keys, ((keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of the merged pieces, -1 for pairs that make none."""
        keys, slots = self._slots(left, right)
        held = self._keys[slots]
        found = np.where(held == keys, self._merged[slots], -1)
        todo = np.flatnonzero((held != keys) & (held != 0))
        while len(todo):
            slots[todo] = (slots[todo] + 1) % len(self._keys)
            held = self._keys[slots[todo]]
            hit = held == keys[todo]
            found[todo[hit]] = self._merged[slots[todo[hit]]]
            todo = todo[~hit & (held != 0)]
        return found


class PieceCoder:
    """Encodes and decodes with the pieces of one model, one dropout and one seed."""

    def __init__(self, path: str, dropout: float = 0.0, seed: int = 0) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self._id = {model.id_to_piece(i).replace(SPACE, " "): i for i in normal}
        self._rank = {piece: -model.get_score(i) for piece, i in self._id.items()}
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self._bytes = np.array([byte_ids[b] for b in range(256)])
        self._text = [b""] * len(ids)
        for piece, i in self._id.items():
            self._text[i] = piece.encode()
        for b, i in byte_ids.items():
            self._text[i] = bytes([b])
        self._dropout, self._seed = dropout, np.array([seed]).astype(np.uint64)
        self._per_log = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0
        # A symbol is a piece's id, or stands for a character that is no piece.
        self._n = len(ids)
        self._symbol = np.arange(self._n, self._n + _CHARACTERS)
        for piece, i in self._id.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        splits = [(piece[:k], piece[k:], i) for piece, i in self._id.items() for k in range(1, len(piece))]
        pairs = [(self._number(a), self._number(b), i) for a, b, i in splits if self._number(a) >= 0 and self._number(b) >= 0]
        self._merges = MergeTable(*np.array(pairs, dtype=np.int64).reshape(-1, 3).T)
        self._order = np.full(self._n + 1, _NEVER >> 32)  # the last one is for pairs that make no piece
        self._order[list(self._id.values())] = np.unique([self._rank[piece] for piece in self._id], return_inverse=True)[1]

    def _number(self, piece: str) -> int:
        """The symbol of a piece or character, -1 for other text."""
        return int(self._symbol[ord(piece)]) if len(piece) == 1 else self._id.get(piece, -1)

    def _gaps(self, key: np.ndarray, place: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How many merges of the word at `place` are made before its next skipped one, `n` being skipped already."""
        hashed = mix(mix(key + place.astype(np.uint64)) + n.astype(np.uint64))
        return (np.log(((hashed >> np.uint64(11)) + 0.5) * 2.0**-53) * self._per_log).astype(np.int64)

    def _merge_long(self, pieces: list[str | None], skipped: Collection[int]) -> list[str]:
        """For a long run without spaces, the agenda is a heap, so that time doesn't grow with the square."""
        rank, n, turn = self._rank, len(pieces), -1
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank[a + b], i, i + 1, a + b) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, merged = heapq.heappop(agenda)
            if pieces[i] is None or pieces[j] is None or after[i] != j or len(pieces[i]) + len(pieces[j]) != len(merged):
                continue  # one side has been merged since
            turn += 1
            if turn in skipped:
                continue
            pieces[i], pieces[j] = merged, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (both := merged + pieces[k]) in rank:
                    heapq.heappush(agenda, (rank[both], i, k, both))
            if (h := before[i]) >= 0 and (both := pieces[h] + merged) in rank:
                heapq.heappush(agenda, (rank[both], h, i, both))
        return [piece for piece in pieces if piece is not None]

    def _merge_words(self, symbols: np.ndarray, begin: np.ndarray, end: np.ndarray, key: np.ndarray, place: np.ndarray) -> None:
        """Merge within each word, in place: a piece stands where its first character was, -1 at its others."""
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        agenda, into = np.full(len(symbols), _NEVER), np.full(len(symbols), -1)

        def plan(left: np.ndarray, right: np.ndarray) -> None:
            into[left] = merged = self._merges.find(symbols[left], symbols[right])
            agenda[left] = self._order[merged] << 32 | left

        inside = np.zeros(len(symbols) + 1, dtype=np.int8)
        inside[begin] += 1
        inside[end - 1] -= 1
        left = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        plan(left, left + 1)
        skipped = np.zeros(len(begin), dtype=np.int64)
        skip_at = self._gaps(key, place, skipped) if self._dropout else np.full(len(begin), -1)
        turn = 0
        while len(begin):
            best = np.minimum.reduceat(agenda, begin)  # words in between are done and plan nothing
            live = best < _NEVER
            if not live.all():
                begin, end, key, place, skipped, skip_at, best = (a[live] for a in (begin, end, key, place, skipped, skip_at, best))
            i, skips = best & 0xFFFFFFFF, skip_at == turn
            agenda[i] = _NEVER
            at = np.flatnonzero(skips)
            if len(at):
                skipped[at] += 1
                skip_at[at] = turn + 1 + self._gaps(key[at], place[at], skipped[at])
            i, first, last = i[~skips], begin[~skips], end[~skips]
            j = after[i]
            symbols[i], symbols[j], agenda[j] = into[i], -1, _NEVER
            k = after[i] = after[j]
            more = k < last
            before[k[more]] = i[more]
            plan(i[more], k[more])
            more = i > first
            plan(before[i[more]], i[more])
            turn += 1

    def encode_all(self, texts: list[str | None], doc_ids: list[int | None]) -> list[np.ndarray]:
        """The ids of each text; an empty text or NULL has none."""
        texts = [" " + text if text else "" for text in texts]
        whole, ends = "".join(texts), np.cumsum([0, *map(len, texts)])
        if not whole:
            return [np.empty(0, np.uint32) for _ in texts]
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        # Pieces never join a space to what stands before it, so a word is a run of spaces and what follows.
        starts = codes == 32
        starts[1:] &= codes[:-1] != 32
        starts[ends[:-1][np.diff(ends) > 0]] = True
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(codes))
        text = np.searchsorted(ends, begin, side="right") - 1
        place = np.arange(len(begin)) - np.searchsorted(begin, ends)[text]
        key = mix(mix(np.array([i or 0 for i in doc_ids], dtype=np.int64).astype(np.uint64)) + self._seed)[text]

        symbols, long = self._symbol[codes], end - begin > WORD
        self._merge_words(symbols, *(a[~long] for a in (begin, end, key, place)))
        for w in np.flatnonzero(long).tolist():
            word, skipped = whole[begin[w] : end[w]], ()
            if self._dropout:
                skipped = set((np.cumsum(1 + self._gaps(key[w : w + 1], place[w : w + 1], np.arange(3 * len(word)))) - 1).tolist())
            pieces = self._merge_long(list(word), skipped)
            symbols[begin[w] : end[w]] = -1
            symbols[begin[w] + np.cumsum([0, *map(len, pieces[:-1])])] = [self._number(piece) for piece in pieces]

        sizes = (symbols >= 0).astype(np.int64)
        single = np.flatnonzero(symbols >= self._n)  # characters that are no piece are written as bytes
        written = [chr(c).encode() for c in codes[single].tolist()]
        sizes[single] = [len(b) for b in written]
        ids = np.repeat(symbols, sizes)
        ids[ids >= self._n] = self._bytes[np.frombuffer(b"".join(written), np.uint8)]
        return np.split(ids.astype(np.uint32), np.append(0, np.cumsum(sizes))[ends[1:-1]])

    def encode(self, text: str | None, doc_id: int | None = None) -> np.ndarray:
        """The ids of one text."""
        return self.encode_all([text], [doc_id])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        text = self._text
        return b"".join([text[i] for i in ids.tolist()])[1:].decode()


def _encode(batches: Iterator[pa.RecordBatch], model: str, dropout: float, seed: int) -> Iterator[pa.RecordBatch]:
    key = (model, dropout, seed)
    if key not in _coders:
        _coders[key] = PieceCoder(*key)
    coder = _coders[key]
    for batch in text_slices(batches, size=SLICE_BYTES):
        texts = batch.column("text").to_pylist()
        ids = coder.encode_all(texts, batch.column("doc_id").to_pylist())
        restored = [coder.decode(i) == (text or "") for i, text in zip(ids, texts)]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), lists, pa.array(restored)], names=["doc_id", "n_pieces", "ids", "restored"])


def encode_pieces(docs: DataFrame, model: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Per row of `docs`: doc_id, n_pieces, ids, and whether they decode to the text.

    A NULL or empty text has no ids. A repeated row gets the same ids each time.
    Columns other than `doc_id` and `text` are ignored.
    """
    encode = partial(_encode, model=model, dropout=dropout, seed=seed)
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces int, ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in one varied segmentation."""
    return encode_pieces(read_table(spark, tables, "documents"), piece_model())
