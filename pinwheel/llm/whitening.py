"""Whitening of vectors along the leading components of their covariance.

Spark reduces all vectors to their sums and products. The components are then
found one by one in the covariance, whose size depends on the vectors' length
alone. Spectrum slicing isolates each: the number of negative pivots in the LDLᵀ
factors of the covariance less a shift is the number of eigenvalues below that
shift, so halving an interval closes in on the one wanted. Rayleigh quotient
iteration converges from there, and two more counts just beside the value it
reaches certify its place among the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinwheel.session import materialize
from pinwheel.sources.tables import read_table

COMPONENTS = 32
#: Entries are read in steps of 1 / SCALE and moved by OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: A component with less than this share of the variance is rounding noise and can't be scaled to variance 1.
LEAST_SHARE = 1e-11

#: Above this ratio of the largest entry on the diagonal to the largest elsewhere, one row is a stable pivot; else two are taken.
_PIVOT = (1 + 17**0.5) / 8


def negative_pivots(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are negative, by its LDLᵀ factors with pivots of one or two rows."""
    a, negative = matrix.copy(), 0
    while len(a):
        size = np.abs(a)
        diagonal = int(size.diagonal().argmax())
        i, j = divmod(int(size.argmax()), len(a))
        if size[i, j] == 0:
            break
        if i == j or size[diagonal, diagonal] >= _PIVOT * size[i, j]:
            rows = [diagonal]
            negative += int(a[diagonal, diagonal] < 0)
        else:
            rows = [i, j]
            negative += 1  # such a pair has one value of either sign
        rest = np.delete(np.arange(len(a)), rows)
        across = a[np.ix_(rest, rows)]
        a = a[np.ix_(rest, rest)] - across @ np.linalg.solve(a[np.ix_(rows, rows)], across.T)
        a = (a + a.T) / 2
    return negative


class Spectrum:
    """The leading eigenvalues and unit eigenvectors of a covariance, by falling value."""

    def __init__(self, covariance: np.ndarray, wanted: int) -> None:
        self.matrix, self.size = covariance, len(covariance)
        self.trace = float(covariance.trace())
        self.noise = 4 * np.finfo(float).eps * max(self.trace, 0.0)
        self.values: list[float] = []
        self.vectors = np.empty((0, self.size))
        self._counts = {-self.noise: self.size, self.trace + self.noise: 0}
        while len(self.values) < min(wanted, self.size) and self.trace > 0:
            value, vector = self._next()
            if value <= LEAST_SHARE * self.trace:
                break
            self.values.append(value)
            self.vectors = np.vstack([self.vectors, vector])

    def above(self, shift: float) -> int:
        """How many eigenvalues are above `shift`."""
        if shift not in self._counts:
            self._counts[shift] = self.size - negative_pivots(self.matrix - shift * np.eye(self.size))
        return self._counts[shift]

    def _next(self) -> tuple[float, np.ndarray]:
        place = len(self.values) + 1
        low = max(s for s, n in self._counts.items() if n >= place)
        high = min(s for s, n in self._counts.items() if n < place)
        start = np.random.default_rng([place, self.size]).standard_normal(self.size)
        while True:
            alone = self.above(low) == place and self.above(high) == place - 1
            if alone or high - low <= self.noise:  # equal values can't be told apart, nor need they be
                value, vector = self._refine((low + high) / 2, start)
                beside = max(self.noise, 1e-13 * abs(value)) * 4
                if high - low <= self.noise or self.above(value - beside) >= place > self.above(value + beside):
                    return value, vector
            middle = (low + high) / 2
            if self.above(middle) >= place:
                low = middle
            else:
                high = middle

    def _apart(self, vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - self.vectors.T @ (self.vectors @ vector)
        return vector / np.linalg.norm(vector)

    def _refine(self, shift: float, vector: np.ndarray) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration, after two steps with the shift held, kept apart from the vectors found before."""
        vector, best = self._apart(vector), (np.inf, shift, vector)
        for step in range(12):
            try:
                vector = self._apart(np.linalg.solve(self.matrix - shift * np.eye(self.size), vector))
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                shift += self.noise
                continue
            image = self.matrix @ vector
            value = float(vector @ image)
            error = float(np.linalg.norm(image - value * vector))
            if error < best[0]:
                best = (error, value, vector)
            elif step > 3:
                break
            if step:
                shift = value
        return best[1], best[2]


def _steps(vectors: pa.ListArray, width: int) -> np.ndarray:
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(width)
    for batch in batches:
        total += _steps(batch.column("embedding"), width).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["i", "total"])


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all entries less `centre`, from the diagonal on."""
    total = np.zeros((len(centre), len(centre)))
    for batch in batches:
        x = _steps(batch.column("embedding"), len(centre)) - centre
        total += x.T @ x
    i, j = np.triu_indices(len(centre))
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])


def _covariance(rows: DataFrame, centre: np.ndarray, offset: np.ndarray, n: int) -> np.ndarray:
    """The covariance of rows whose mean is `centre` + `offset`; whole numbers in `centre` keep all sums exact."""
    found = rows.mapInArrow(partial(_products, centre=centre), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros((len(centre), len(centre)))
    i, j = found["i"].to_numpy(), found["j"].to_numpy()
    out[i, j] = out[j, i] = found["total"].to_numpy()
    return out / n - np.outer(offset, offset)


def _deviations(x: np.ndarray, sums: list[int], n: int) -> list[int | None]:
    """The sum of (n * x - sum)² of each row, exact; NULL beyond 64 bits."""
    rough = ((n * x - np.array(sums, dtype=np.float64)) ** 2).sum(axis=1)
    if rough.max(initial=0) < 2**62 and n * np.abs(x).max(initial=0) < 2**62:
        return ((n * x.astype(np.int64) - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * int(value) - total) ** 2 for value, total in zip(row, sums)) for row in x]
    return [value if value < 2**63 else None for value in exact]


def _project(batches: Iterator[pa.RecordBatch], sums: list[int], n: int, onto: np.ndarray) -> Iterator[pa.RecordBatch]:
    mean = np.array([total // n for total in sums], dtype=np.float64)
    rest = np.array([total % n / n for total in sums])
    for batch in batches:
        x = _steps(batch.column("embedding"), len(sums))
        white = ((x - mean) - rest) @ onto
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, white.size + 1, max(1, white.shape[1]), dtype=np.int32)[: len(x) + 1]), pa.array(white.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(_deviations(x, sums, n), pa.int64()), lists], names=["vec_id", "deviation", "white"])


def _second_moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width + 1, width + 1))
    for batch in batches:
        x = np.ones((batch.num_rows, width + 1))
        x[:, :width] = batch.column("white").flatten().to_numpy().reshape(-1, width)
        total += x.T @ x
    i, j = np.triu_indices(width + 1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])


def _identity_error(projected: DataFrame, width: int, n: int) -> float:
    """The largest entry of the projected rows' covariance less the identity, measured on all of them."""
    found = projected.select("white").mapInArrow(partial(_second_moments, width=width), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments[found["i"].to_numpy(), found["j"].to_numpy()] = found["total"].to_numpy() / n
    mean = moments[:width, width]
    return float(np.abs(np.triu(moments[:width, :width] - np.outer(mean, mean) - np.eye(width))).max())


def whiten(vectors: DataFrame, spark: SparkSession, components: int = COMPONENTS) -> DataFrame:
    """Each vector on each leading component, scaled to variance 1: vec_id, component, n, deviation, whitened, explained, identity_error.

    Entries count in whole steps (see SCALE). `n` is the number of vectors,
    `deviation` the exact sum over the entries of (n * entry - their sum)², or
    NULL beyond 64 bits, `explained` the component's share of all variance, and
    `identity_error` how far the result's covariance is from the identity.

    Vectors that are NULL or hold a NULL or non-finite entry are left out, and
    so are empty ones and those of another length than most (of equally usual
    lengths, the smaller counts). Repeated rows count and return each time.
    Components without variance have no rows, so equal vectors and empty tables
    give none. Other columns are ignored.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = materialize(vectors.select("vec_id", entries.alias("embedding")).where(finite & (F.size("embedding") > 0)), spark, "vectors")
    usual = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    vec_id = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}"
    result = f"{vec_id}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if usual is None:
        return spark.createDataFrame([], result)
    width, n = usual
    rows = rows.where(F.size("embedding") == width)
    found = rows.mapInArrow(partial(_sums, width=width), "i long, total double").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums = [int(row["total"]) for row in sorted(found)]
    centre = np.array([round(total / n) for total in sums], dtype=np.float64)
    offset = np.array([(total - n * int(c)) / n for total, c in zip(sums, centre)])
    spectrum = Spectrum(_covariance(rows, centre, offset, n), components)
    if not spectrum.values:
        return spark.createDataFrame([], result)
    onto = spectrum.vectors.T / np.sqrt(spectrum.values)
    projected = materialize(rows.mapInArrow(partial(_project, sums=sums, n=n, onto=onto), f"{vec_id}, deviation long, white array<double>"), spark, "projected")
    error = _identity_error(projected, len(spectrum.values), n)
    explained = F.array(*(F.lit(value / spectrum.trace) for value in spectrum.values))
    each = projected.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on the leading components of their covariance."""
    return whiten(read_table(spark, tables, "embeddings"), spark)
