"""Comparison of all rows within buckets, in blocks of bounded size.

Each row of a bucket is at home in one block and visits others. A block's home rows are held in
memory; its visitors stream past them. A bucket of any size is thus spread over many tasks, and only
the links that connect its rows are passed on, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirescope.llm.arrow import runs


class Comparison(NamedTuple):
    """Rows set against the home rows of a block. ``labels``: each home row's component, by its first row."""

    rows: pa.RecordBatch
    homes: pa.RecordBatch
    linked: np.ndarray
    labels: np.ndarray
    at_home: bool

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and home positions that connect each row with every component it is linked to."""
        if self.at_home:
            rows = np.flatnonzero(self.labels != np.arange(len(self.labels)))
            return rows, self.labels[rows]
        linking = np.flatnonzero(self.linked.any(axis=1))
        order = np.argsort(self.labels, kind="stable")
        firsts = np.flatnonzero(np.diff(self.labels[order], prepend=-1))
        rows, groups = np.nonzero(np.logical_or.reduceat(self.linked[linking][:, order], firsts, axis=1))
        return linking[rows], self.labels[order][firsts][groups]


def components(linked: np.ndarray) -> np.ndarray:
    """The lowest position that each row of a symmetric link matrix is connected to."""
    n = len(linked)
    labels = np.arange(n, dtype=np.int32)
    own = np.flatnonzero(linked.sum(axis=1) > linked.diagonal())
    if not len(own):
        return labels
    inner, found = linked[np.ix_(own, own)], np.arange(len(own), dtype=np.int32)
    while True:
        lower = np.minimum(np.where(inner, found, np.int32(n)).min(axis=1), found)
        lower = lower[lower]
        if (lower == found).all():
            labels[own] = own[found]
            return labels
        found = lower


def compare_blocks(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    values: Callable[[pa.RecordBatch], np.ndarray],
    link: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rows_at_once: int = 1024,
) -> Iterator[Comparison]:
    """Compare the rows of each block; ``batches`` are sorted by the integer ``keys`` and ``visiting``.

    ``values`` reads what is compared, an item for each row. ``link`` takes the values of some rows and
    of the home rows and tells which are linked. Yields the home rows set
    against themselves, then the visitors (``visiting`` = 1) in pieces. Blocks without home rows give nothing.
    """
    group, gathered, homes, home_values, labels = None, [], None, None, None

    def settle() -> Iterator[Comparison]:
        nonlocal homes, home_values, labels
        table = pa.Table.from_batches(gathered).combine_chunks()
        homes = table.to_batches()[0]
        home_values = values(homes)
        starts = range(0, homes.num_rows, rows_at_once)
        linked = np.concatenate([link(home_values[i : i + rows_at_once], home_values) for i in starts])
        labels = components(linked)
        yield Comparison(homes, homes, linked, labels, True)

    for key, piece in runs(batches, [*keys, "visiting"]):
        if key[:-1] != group:
            if gathered and homes is None:
                yield from settle()
            group, gathered, homes = key[:-1], [], None
        if not key[-1]:
            gathered.append(piece)
            continue
        if gathered and homes is None:
            yield from settle()
        if homes is not None:
            for start in range(0, piece.num_rows, rows_at_once):
                some = piece.slice(start, rows_at_once)
                yield Comparison(some, homes, link(values(some), home_values), labels, False)
    if gathered and homes is None:
        yield from settle()
