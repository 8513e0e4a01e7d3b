"""Helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Rows handled at once, so that a task holds few texts and results besides its input batch.
ROWS_AT_ONCE = 256


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A string column as Python strings, null read as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut sorted batches wherever the integer ``keys`` change: pairs of key and rows.

    A group that spans several batches comes in several pieces, so no group is ever held whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
        starts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield tuple(int(c[start]) for c in columns), batch.slice(start, end - start)


def windows(data: bytes, width: int = 8) -> np.ndarray:
    """The 8-byte little-endian integer at every byte position (or every ``width``-aligned step)."""
    step = width if width < 8 else 1
    count = max(0, (len(data) - 8) // step + 1)
    return np.ndarray(shape=(count,), dtype="<u8", buffer=data, strides=(step,)) if count else np.zeros(0, "<u8")
