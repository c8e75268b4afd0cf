"""Licence notices in documents, found by how well known wordings predict them.

Spark selects the texts that hold a word licences use. Every such word of a text
is looked at with the words around it, across line breaks, as notices are often
wrapped. These words are compressed with each notice as a raw dictionary; only a
notice that shortens them can be among them. Those are compared word by word, and
the one that explains most of the text is reported with what the text adds and
leaves out. The search goes on right after its last word.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from pinwheel.llm.license_texts import NOTICES
from pinwheel.llm.text import text_slices
from pinwheel.sources.tables import read_table

#: Parts of single words, so that line breaks don't matter. Every notice needs one of them.
SIGNS = ("licens", "licenc", "permission", "redistribut", "reserved")
#: Differing words allowed for a word of the notice.
MAX_DIFFERENT = 0.25

_WORD = re.compile(r"[\w./:-]*\w")
_SIGN = re.compile("|".join(SIGNS))
_RESULT = "doc_id long, line int, license string, reduction double, exact boolean, added array<string>, missing array<string>"
_ARROW = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("license", pa.string()), ("reduction", pa.float64()), ("exact", pa.bool_()), ("added", pa.list_(pa.string())), ("missing", pa.list_(pa.string()))])

Notices = dict[str, tuple[str, ...]]
Match = tuple[str, float, bool, list[str], list[str]]


def align(notice: list[str], words: list[str], at: int) -> tuple[int, int, list[str], list[str]] | None:
    """The stretch of `words` around word `at` that differs least from a notice.

    Returns its first word, its end, and the words it adds and misses, or None if
    word `at` is outside of all that resembles the notice.
    """
    rows = [[max(0, j - at) for j in range(len(words) + 1)]]  # a stretch may begin anywhere up to `at`
    for i, word in enumerate(notice):
        above, row = rows[-1], [i + 1]
        for j, other in enumerate(words):
            row.append(above[j] if word == other else 1 + min(above[j + 1], row[j]))
        rows.append(row)
    i, j = len(notice), min(range(at + 1, len(words) + 1), key=rows[-1].__getitem__)
    added, missing, same = [], [], []
    while i:
        if j and notice[i - 1] == words[j - 1]:
            i, j = i - 1, j - 1
            same.append(j)
        elif j and rows[i][j] == 1 + rows[i][j - 1]:
            j -= 1
            added.append(words[j])
        else:
            i -= 1
            missing.append(notice[i])
    if not same or not same[-1] <= at <= same[0]:
        return None
    return same[-1], same[0] + 1, added[::-1], missing[::-1]


class NoticeScanner:
    """Finds a set of notices in texts."""

    def __init__(self, notices: Notices) -> None:
        self._plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self._notices = []
        for name, texts in notices.items():
            for text in texts:
                raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words = _WORD.findall(text.lower())
                self._notices.append((name, words, Counter(words), zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False, write_dict_id=False)))
        self._reach = max(int(len(words) * (1 + MAX_DIFFERENT)) for _, words, _, _ in self._notices)
        self._match = lru_cache(maxsize=5_000)(self.match)

    def _reduction(self, words: list[str], compressor: zstandard.ZstdCompressor) -> float:
        """The share of the compressed size of `words` that a notice saves."""
        data = " ".join(words).encode()
        return 1 - len(compressor.compress(data)) / len(self._plain.compress(data))

    def match(self, words: tuple[str, ...], at: int) -> tuple[int, int, Match] | None:
        """The notice that word `at` belongs to, with its first word and its end, or None."""
        best = None
        for name, notice, counts, compressor in self._notices:
            allowed = MAX_DIFFERENT * len(notice)
            reach = int(len(notice) + allowed)
            first = max(0, at - reach)
            near = words[first : at + reach]
            if (counts - Counter(near)).total() > allowed or self._reduction(near, compressor) <= 0:
                continue
            found = align(notice, near, at - first)
            if found is None:
                continue
            start, end, added, missing = found
            different = len(added) + len(missing)
            if different <= allowed and (best is None or different - len(notice) < best[0]):
                best = different - len(notice), (first + start, first + end, (name, self._reduction(near[start:end], compressor), not different, added, missing))
        return best and best[1]

    def scan(self, text: str) -> Iterator[tuple[int, Match]]:
        """Notices in a text, with the line where each begins."""
        text = text.lower()
        found = list(_WORD.finditer(text))
        words, places = [m.group() for m in found], [m.start() for m in found]
        done = line = counted = 0
        for sign in _SIGN.finditer(text):
            at = bisect_right(places, sign.start()) - 1
            if at < done:
                continue
            first = max(done, at - self._reach)
            match = self._match(tuple(words[first : at + self._reach]), at - first)
            if match:
                start, end, notice = match
                done = first + end
                line += text.count("\n", counted, places[first + start])
                counted = places[first + start]
                yield line, notice


@lru_cache(maxsize=4)
def _scanner(notices: tuple[tuple[str, tuple[str, ...]], ...]) -> NoticeScanner:
    return NoticeScanner(dict(notices))


def _scan(batches: Iterator[pa.RecordBatch], notices: tuple[tuple[str, tuple[str, ...]], ...]) -> Iterator[pa.RecordBatch]:
    scanner = _scanner(notices)
    for batch in text_slices(batches):
        rows = [(doc_id, line, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for line, found in scanner.scan(text)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _ARROW)], schema=_ARROW)


def find_licenses(docs: DataFrame, notices: Notices = NOTICES) -> DataFrame:
    """A row for each licence notice in `docs`.

    doc_id, line where it begins (from 0), license, reduction (the share of its
    compressed size that the known wording saves), exact, and the words that the
    text adds and misses. A line can hold any number of notices. NULL and empty texts have no notices; repeated rows have
    their notices each time. Columns other than `doc_id` and `text` are ignored.
    """
    signed = docs.select("doc_id", "text").where(" or ".join(f"contains(lower(text), '{sign}')" for sign in SIGNS))
    return signed.mapInArrow(partial(_scan, notices=tuple(notices.items())), _RESULT)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_licenses(read_table(spark, tables, "documents"))
