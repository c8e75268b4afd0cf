"""Rows of one key together, from partitions sorted by that key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches regrouped so that each holds whole runs, with the bounds of its runs of two rows or more.

    The bounds are an (n, 2) array of first row and end. The input must be
    sorted by `key`, a column of 64-bit integers.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() == values[0] == values[-1]:
            held.append(batch)
            continue
        last = int(np.searchsorted(values, values[-1]))
        if last or held:
            yield _bounded(held + [batch.slice(0, last)], key)
        held = [batch.slice(last)]
    if held:
        yield _bounded(held, key)


def _bounded(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    values = table.column(key).to_numpy()
    cuts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
    bounds = np.stack([cuts[:-1], cuts[1:]], axis=1)
    return table, bounds[bounds[:, 1] - bounds[:, 0] > 1]


def fixed_rows(column: pa.ChunkedArray, dtype, width: int) -> np.ndarray:
    """A binary column whose values all hold `width` items of `dtype`, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)
