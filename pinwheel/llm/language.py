"""Language identification by interpolated Kneser-Ney models of character sequences.

Texts are read in lower case with every run of other characters than letters as
one space. Each language has a model of ORDER characters, fitted on at most
`sample` labelled texts of it. All languages share one sorted array of packed
character sequences per length, with the log probability under each language
beside it, so one binary search serves them all. The language with the least
cross-entropy per character wins. Texts that even it explains much worse than
the texts it was calibrated on are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinwheel.llm.text import text_slices
from pinwheel.sources.tables import read_table

ORDER = 4
#: Labelled texts per language that a model is fitted on, and calibrated on beside them.
SAMPLE = 1500
#: The share of calibration texts that sets a language's limit; the rest may be mislabelled.
USUAL = 0.95
UNKNOWN = "und"

_PIECE = 1 << 18  # characters looked up at once
_SLICE = 1 << 20  # bytes of text handled at once; their arrays take some fifty times as much


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single spaces of all texts, each after ORDER - 1 zeros, and each text's number of them.

    Letters beyond U+FFFF are folded into a range of 16 bits that no letter has.
    """
    pad = "\0" * (ORDER - 1)
    codes = [np.frombuffer((pad + (t or "").replace("\0", " ").lower()).encode("utf-32-le", "replace"), "<u4") for t in texts]
    sizes = np.array([len(c) for c in codes], dtype=np.int64)
    codes = np.concatenate(codes) if codes else np.empty(0, "<u4")
    letter = _letters()[codes]
    keep = letter | (codes == 0)
    keep[1:] |= letter[:-1]
    symbols = np.where(letter, np.where(codes > 0xFFFF, 0xE000 | codes & 0xFFF, codes), np.where(codes == 0, 0, 32)).astype(np.uint64)
    kept = np.concatenate([[0], np.cumsum(keep)])
    ends = np.cumsum(sizes)
    return symbols[keep], kept[ends] - kept[ends - sizes]


def packed_sequences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every character that isn't padding, it and the ORDER - 1 before it in one integer; and where it is."""
    packed = symbols.copy()
    for i in range(1, ORDER):
        packed[i:] |= symbols[:-i] << np.uint64(16 * i)
    at = np.flatnonzero(symbols)
    return packed[at], at


@dataclass
class LanguageModel:
    """`keys[n]` are the sorted sequences of n + 1 characters; `log_p[n]` has a row for each, a column per language."""

    languages: list[str] = field(default_factory=list)
    keys: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_backoff: list[np.ndarray] = field(default_factory=list)
    log_unseen: np.ndarray | None = None
    limits: np.ndarray | None = None

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        total = np.zeros((len(packed), len(self.languages)), dtype=np.float32)
        left = np.arange(len(packed))
        for n in range(ORDER - 1, -1, -1):
            own = packed[left] & np.uint64((1 << 16 * (n + 1)) - 1)
            at = np.minimum(np.searchsorted(self.keys[n], own), len(self.keys[n]) - 1)
            seen = self.keys[n][at] == own
            total[left[seen]] += self.log_p[n][at[seen]]
            left, context = left[~seen], own[~seen] >> np.uint64(16)
            if n:
                at = np.minimum(np.searchsorted(self.contexts[n], context), len(self.contexts[n]) - 1)
                known = self.contexts[n][at] == context
                total[left[known]] += self.log_backoff[n][at[known]]
        total[left] += self.log_unseen
        return total

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the mean negative log probability of a character under each language, and the number of letters."""
        symbols, sizes = characters(texts)
        total = np.zeros((len(texts), len(self.languages)))
        packed, at = packed_sequences(symbols)
        text = np.repeat(np.arange(len(texts)), sizes)[at]
        for i in range(0, len(packed), _PIECE):
            own = text[i : i + _PIECE]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[first]] -= np.add.reduceat(self.log_probabilities(packed[i : i + _PIECE]), first, axis=0, dtype=np.float64)
        n = np.bincount(text, minlength=len(texts))
        letters = n - np.bincount(text[symbols[at] == 32], minlength=len(texts))
        return total / np.maximum(n, 1)[:, None], letters


def fit(languages: list[str], language: np.ndarray, packed: np.ndarray, count: np.ndarray) -> LanguageModel:
    """Interpolated Kneser-Ney estimates from the counts of ORDER-character sequences by language number."""
    model = LanguageModel(languages)
    keys, row = np.unique(packed, return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    np.add.at(counts, (row, language), count)
    levels = [(keys, counts)]
    for n in range(ORDER - 1, 0, -1):  # below the top, a sequence counts once for each character seen before it
        shorter, row = np.unique(keys & np.uint64((1 << 16 * n) - 1), return_inverse=True)
        before = np.zeros((len(shorter), len(languages)))
        np.add.at(before, row, levels[-1][1] > 0)
        keys = shorter
        levels.append((keys, before))
    p_shorter = shorter_keys = None
    for n, (keys, counts) in enumerate(reversed(levels)):
        once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, row = np.unique(keys >> np.uint64(16), return_inverse=True)
        totals, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(totals, row, counts)
        np.add.at(kinds, row, counts > 0)
        backoff = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1.0)
        if n:
            below = p_shorter[np.searchsorted(shorter_keys, keys & np.uint64((1 << 16 * n) - 1))]
        else:
            below = 1 / (len(keys) + 1)
            model.log_unseen = np.log(backoff[0] * below).astype(np.float32)
        p = np.maximum(counts - discount, 0) / np.maximum(totals[row], 1) + backoff[row] * below
        model.keys.append(keys)
        model.log_p.append(np.log(p).astype(np.float32))
        model.contexts.append(contexts)
        model.log_backoff.append(np.log(backoff).astype(np.float32))
        p_shorter, shorter_keys = p, keys
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=_SLICE):
        languages = np.array(batch.column("lang").to_pylist())
        for language in np.unique(languages):
            own = batch.column("text").filter(pa.array(languages == language))
            keys, counts = np.unique(packed_sequences(characters(own.to_pylist())[0])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], names=["lang", "packed", "n"])


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model of every non-null `lang`, from at most `sample` texts of each, chosen by a hash of doc_id.

    As many further texts calibrate how well a language is explained by its own
    model, without those that another language explains better. What reaches the driver is bounded by the sample, not by the corpus.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null and doc_id is not null and text rlike '\\\\p{L}'").select("doc_id", "lang")
    chosen = labelled.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= 2 * sample)
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    counted = texts.where("rank % 2 = 1").select("lang", "text").mapInArrow(_count, "lang string, packed long, n long").groupBy("lang", "packed").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    if not languages:
        return LanguageModel()
    model = fit(languages, np.searchsorted(languages, counted["lang"]), counted["packed"].to_numpy().view(np.uint64), counted["n"].to_numpy())
    model.limits = np.full(len(languages), np.log(len(model.keys[0]) + 1))  # as if all characters were equally likely
    scored = texts.where("rank % 2 = 0").select("lang", "text").mapInArrow(partial(_calibrate, model=model), "lang string, entropy double, letters long, best boolean")
    parts = {"middle": 0.5, "high": USUAL}  # of the texts with 100 letters or more, or of all if there are none
    usual = scored.where("best").groupBy("lang").agg(*(F.expr(f"coalesce(percentile(if(letters >= 100, entropy, null), {part}), percentile(entropy, {part}))").alias(name) for name, part in parts.items()))
    for row in usual.collect():
        model.limits[languages.index(row["lang"])] = row["high"] + 2 * (row["high"] - row["middle"]) + 0.5
    return model


def _calibrate(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=_SLICE):
        entropies, letters = model.cross_entropies(batch.column("text").to_pylist())
        own = np.searchsorted(model.languages, batch.column("lang").to_pylist())
        own = np.minimum(own, len(model.languages) - 1)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(entropies[np.arange(len(own)), own]), pa.array(letters.astype(np.int64)), pa.array(entropies.argmin(axis=1) == own)], names=["lang", "entropy", "letters", "best"])


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=_SLICE):
        n = batch.num_rows
        languages, scores, accepted = np.full(n, UNKNOWN, dtype=object), np.zeros(n), np.zeros(n, dtype=bool)
        if model.languages:
            entropies, letters = model.cross_entropies(batch.column("text").to_pylist())
            best, some = entropies.argmin(axis=1), letters > 0
            least = entropies[np.arange(n), best]
            languages[some] = np.array(model.languages, dtype=object)[best[some]]
            scores[some] = (1 / np.exp(least[:, None] - entropies).sum(axis=1))[some]
            accepted = some & (least <= model.limits[best] + 10 / np.sqrt(np.maximum(letters, 1)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores), pa.array(accepted)], names=[*batch.schema.names, "lang_pred", "score", "accepted"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with `lang_pred`, `score` and `accepted`; columns of these names are replaced.

    `score` is the winner's share when the languages' per-character likelihoods
    are compared. A text that is NULL or has no letter is `und` with score 0 and
    isn't accepted; so is every text if the model knows no language.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    return docs.mapInArrow(partial(_identify, model=model), T.StructType([*docs.schema.fields, *added]))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a third of the labels is held out from training to measure accuracy."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
