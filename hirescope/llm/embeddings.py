"""Near-duplicate embeddings: every pair of vectors within a cosine threshold.

Unit vectors are split into cells by their nearest pivot. A vector also visits every other cell in
which a linked vector could be at home: by the triangle inequality such a vector lies no further than
the link radius from the plane between the two pivots. Each cell is then joined on its own. Of two
cells whose vectors may be linked, only one is visited, so that every pair is compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.blocks import compare_blocks
from hirescope.operators.components import connected_components

#: Vectors for each pivot, about, and the most pivots, which every task holds.
CELL_ROWS = 4096
MAX_PIVOTS = 256
#: Cosines in single precision this close to the threshold are worked out again in double precision.
DOUBT = 1e-4


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column of equal lengths as a matrix of unit rows in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cells(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector, and which cells may hold a vector within ``radius`` of it."""
    apart = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    home = apart.argmin(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    beyond = (apart - apart[np.arange(len(home)), home][:, None]) / (2 * between[home])
    return home, beyond <= radius + 1e-6


def _copies(linked: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the sum of ``n`` over what it is linked to."""
    total = np.zeros(len(linked))
    linking = np.flatnonzero(linked.any(axis=1))
    for start in range(0, len(linking), 1024):
        some = linking[start : start + 1024]
        total[some] = linked[some] @ n
    return total


def link_vectors(distinct: DataFrame, min_cosine: float, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For distinct vectors (``node``, ``n`` copies, ``embedding``): ``node``, ``links``, ``other``.

    ``node`` names a vector and is of any sortable type.
    Summed by ``node``, ``links`` counts the copies of all other vectors with a cosine of at least
    ``min_cosine``. The pairs ``node``, ``other`` (null where there is none) connect all linked vectors.
    All embeddings have one length and are finite and not zero.
    """
    count = distinct.count()
    wanted = min(MAX_PIVOTS, max(1, -(-count // cell_rows)))
    sampled = distinct.orderBy(F.xxhash64("node"), "node").limit(wanted).select("embedding").toArrow()
    if not count:
        return distinct.select("node", F.lit(0).cast("long").alias("links"), "node").toDF("node", "links", "other")
    pivots = np.unique(_matrix(sampled.column(0).combine_chunks()), axis=0)
    radius = float(np.sqrt(2 - 2 * min_cosine))

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, _ = _cells(_matrix(batch.column("embedding")), pivots, radius)
                yield pa.RecordBatch.from_arrays([pa.array(home)], ["cell"])

    sizes = {r.cell: r.n for r in distinct.select("embedding").mapInArrow(settle, "cell long").groupBy("cell").agg(F.count("*").alias("n")).collect()}
    blocks = np.array([-(-sizes.get(c, 0) // (2 * cell_rows)) for c in range(len(pivots))])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block that a vector is at home in or visits: half of those around its own."""
        firsts, every, n_blocks = np.cumsum(blocks) - blocks, np.arange(blocks.sum()), blocks.sum()
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                home, near = _cells(_matrix(some.column("embedding")), pivots, radius)
                own = firsts[home] + some.column("draw").to_numpy() % blocks[home]
                near[np.arange(len(home)), home] = True
                ahead = 2 * ((own[:, None] - every) % n_blocks)
                its_turn = (ahead < n_blocks) | (ahead == n_blocks) & (own[:, None] > every)
                rows, block = np.nonzero(np.repeat(near, blocks, axis=1) & its_turn)
                out = some.select(["node", "n", "embedding"]).take(pa.array(rows))
                visiting = (block != own[rows]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), pa.array(visiting), *out.columns], ["block", "visiting", *out.schema.names]
                )

    def close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        cosines = x.astype(np.float32) @ y.astype(np.float32).T
        linked = cosines >= min_cosine - DOUBT
        linking = np.flatnonzero(linked.any(axis=1))
        a, b = np.nonzero(linked[linking] & (cosines[linking] < min_cosine + DOUBT))
        for start in range(0, len(a), 65536):
            i, j = linking[a[start : start + 65536]], b[start : start + 65536]
            linked[i, j] = (x[i] * y[j]).sum(axis=1) >= min_cosine
        return linked

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in compare_blocks(batches, ["block"], lambda some: _matrix(some.column("embedding")), close):
            if found.at_home:
                np.fill_diagonal(found.linked, False)
            sides = [(found.rows, _copies(found.linked, found.homes.column("n").to_numpy().astype(np.float64)))]
            if not found.at_home:
                sides.append((found.homes, _copies(found.linked.T, found.rows.column("n").to_numpy().astype(np.float64))))
            for side, links in sides:
                counted = np.flatnonzero(links)
                nodes = side.column("node").take(pa.array(counted))
                nothing = pa.nulls(len(counted), nodes.type)
                yield pa.RecordBatch.from_arrays([nodes, pa.array(links[counted].astype(np.int64)), nothing], names)
            rows, homes = found.edges()
            nodes, others = found.rows.column("node").take(pa.array(rows)), found.homes.column("node").take(pa.array(homes))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(np.zeros(len(rows), np.int64)), others], names)

    names, kind = ["node", "links", "other"], distinct.schema["node"].dataType.simpleString()
    dealt = distinct.select("node", "n", "embedding", F.pmod(F.xxhash64("node"), F.lit(1 << 30)).alias("draw"))
    dealt = dealt.mapInArrow(deal, f"block long, visiting int, node {kind}, n long, embedding array<float>")
    ordered = dealt.repartition("block").sortWithinPartitions("block", "visiting")
    return ordered.mapInArrow(link, f"node {kind}, links long, other {kind}")


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two vectors are linked if their cosine, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest ``vec_id``
    reachable by links, itself included, and ``kept`` tells whether that is the row's own. Vectors that
    are null, empty, all zero or hold a null or non-finite component link with nothing. Vectors of
    different lengths aren't linked. Repeated rows are vectors of their own. Other columns are left out.
    """
    vector = F.col("embedding")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))
    name = F.concat(F.hex(F.xxhash64(vector)), F.lit("-"), F.hex(F.xxhash64(F.lit("second"), vector)))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    rows = rows.withColumn("name", F.when(usable, name))
    copies = rows.where("name is not null").groupBy("name", "embedding")
    distinct = copies.agg(F.count("*").alias("n"), F.min("vec_id").alias("id"))
    # Nodes sort by their smallest id, null last, so a component's smallest node tells its smallest id.
    node = F.struct(F.col("id").isNull().alias("unknown"), "id", "name")
    distinct = distinct.select(node.alias("node"), "n", "embedding").checkpoint()
    lengths = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    found = distinct.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("other")).where("false")
    for length in lengths:
        found = found.union(link_vectors(distinct.where(F.size("embedding") == length), min_cosine))
    found = found.checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "other"))
    known = distinct.select("node", "n").join(links, "node", "left").join(groups, "node", "left")
    known = known.select(
        "node.name",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "node")["id"].alias("component_id"),
    )
    out = rows.select("vec_id", "name").join(known, "name", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
