"""A manifest of a dataset as a tree of digests, with a proof for every row.

Rows are leaves. Each group's leaves form a binary tree, and the groups' topmost digests form one more
above them. Whoever holds only the root can check a single row with its proof: the digests beside its
way up.

Nodes are labelled by level and place. A queue ordered by label delivers each digest to the parent that
waits for it; a second sweep in reverse hands every node the rest of its proof, down to the leaves. The
queue is external: it works through blocks of a few thousand leaves, and what a block can't settle, its
topmost digest or the upper end of its proofs, travels to the next round as a row that Spark sorts by label.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.arrow import runs, small_batches

#: Levels that one block settles; it has 2 to the power of this many leaves at most.
BLOCK_LEVELS = 12
#: How a digest meets its sibling on the way up: on its right, on its left, or alone.
RIGHT, LEFT, ALONE = "r", "l", "-"
_ROWS_IN_PARTITION = 33  # bits that monotonically_increasing_id leaves for the row


def digest(*texts: str) -> str:
    """SHA-256 of the joined ``texts``, as lowercase hex digits."""
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """A digest of a row's fields: each is ``-`` if null, else its length in bytes, a colon and its text."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)).cast("binary"), 256)


def sweep_up(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of each node up to ``levels`` above ``leaves``, by level and place, in that order."""
    nodes = {(0, i): leaf for i, leaf in enumerate(leaves)}
    queue = [((1, i >> 1), i, leaf) for i, leaf in enumerate(leaves)] if levels else []
    while queue:
        label, received = queue[0][0], []
        while queue and queue[0][0] == label:
            received.append(heappop(queue)[2])
        nodes[label] = digest(*received)
        level, place = label
        if level < levels:
            heappush(queue, ((level + 1, place >> 1), place, nodes[label]))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], str], proof: str, sides: str) -> list[tuple[str, str]]:
    """Each leaf's proof and sides, given those of the topmost node."""
    waiting = {next(reversed(nodes)): (proof, sides)}
    for level, place in reversed(nodes):
        if not level:
            break
        above, turns = waiting.pop((level, place))
        left, right = (level - 1, 2 * place), (level - 1, 2 * place + 1)
        if right in nodes:
            waiting[left] = nodes[right] + above, RIGHT + turns
            waiting[right] = nodes[left] + above, LEFT + turns
        else:
            waiting[left] = above, ALONE + turns
    return [waiting[0, i] for i in range(len(waiting))]


def fold(leaf: str, proof: str, sides: str) -> str:
    """The root that ``leaf`` leads to by its proof."""
    at = 0
    for side in sides:
        if side == ALONE:
            leaf = digest(leaf)
            continue
        sibling = proof[at : at + 64]
        at += 64
        leaf = digest(leaf, sibling) if side == RIGHT else digest(sibling, leaf)
    return leaf


def _levels(nodes: int, most: int) -> int:
    """Levels that a block of a tree with so many nodes settles, ``most`` at most."""
    return min(most, (nodes - 1).bit_length())


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block; a block has few enough rows to be held whole."""
    held, key = [], None
    for own, piece in runs(batches, ["tree", "block"]):
        if held and own != key:
            yield pa.Table.from_batches(held)
            held = []
        key = own
        held.append(piece)
    if held:
        yield pa.Table.from_batches(held)


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """The topmost digest of each block of ``nodes`` (tree, place, size, digest), as nodes of the next round."""

    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            size = block.column("size")[0].as_py()
            found = sweep_up([d.hex() for d in block.column("digest").to_pylist()], _levels(size, levels))
            top = bytes.fromhex(found[next(reversed(found))])
            yield pa.RecordBatch.from_pydict(
                {
                    "tree": block.column("tree")[:1].combine_chunks(),
                    "place": block.column("block")[:1].combine_chunks(),
                    "size": pa.array([-(-size >> levels)]),
                    "digest": pa.array([top]),
                }
            )

    blocks = nodes.select("tree", F.shiftright("place", levels).alias("block"), "place", "size", "digest")
    ordered = blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    return ordered.mapInArrow(climb, "tree long, place long, size long, digest binary")


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``place``, ``row``, ``top``, ``proof`` and ``sides`` of ``nodes``.

    ``above`` holds the same of each block's topmost node. Its rows travel with the blocks, ahead of their nodes.
    """
    kind = nodes.schema["row"].dataType.simpleString()
    columns = "tree", "block", "place", "size", "digest", "row", "top", "proof", "sides"
    none = F.lit(None)
    blocks = nodes.select(
        "tree", F.shiftright("place", levels).alias("block"), "place", "size", "digest", "row",
        none.cast("string").alias("top"), none.cast("string").alias("proof"), none.cast("string").alias("sides"),
    )
    messages = above.select(
        "tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), F.lit(0).cast("long").alias("size"),
        none.cast("binary").alias("digest"), none.cast(kind).alias("row"), "top", "proof", "sides",
    )

    def descend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            top, proof, sides = (block.column(c)[0].as_py() for c in ("top", "proof", "sides"))
            rest = block.slice(1).combine_chunks()
            found = sweep_up([d.hex() for d in rest.column("digest").to_pylist()], _levels(rest.column("size")[0].as_py(), levels))
            proofs, turns = zip(*sweep_down(found, proof, sides))
            table = pa.Table.from_arrays(
                [*(rest.column(c) for c in ("tree", "place", "row")), pa.array([top] * len(proofs)), pa.array(proofs), pa.array(turns)],
                ["tree", "place", "row", "top", "proof", "sides"],
            )
            yield from table.to_batches()

    ordered = blocks.unionByName(messages).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    return ordered.select(*columns).mapInArrow(
        descend, f"tree long, place long, row {kind}, top string, proof string, sides string"
    )


def _rounds(nodes: DataFrame, size: int, levels: int) -> list[DataFrame]:
    """``nodes``, the nodes at the top of their blocks, and so on up to one node for each tree."""
    found = [nodes]
    while True:
        found.append(_climb(found[-1], levels).checkpoint())
        size = -(-size >> levels)
        if size <= 1:
            return found


def _hand_down(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    for nodes in reversed(rounds):
        known = nodes if "row" in nodes.columns else nodes.withColumn("row", F.lit(None).cast("int"))
        tops = _descend(known, tops, levels)
    return tops


def _placed(leaves: DataFrame, group: str, order: str, leaf: str) -> tuple[DataFrame, DataFrame]:
    """The leaves as nodes, one tree for each group, and ``tree``, ``key`` and ``size`` of each tree.

    Leaves are range-partitioned, so a group may span many partitions; only row counts per group and
    partition are needed to tell each leaf its place.
    """
    # Null comes before the empty text.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("key")
    rows = leaves.select(key, F.col(order).alias("order"), F.unhex(leaf).alias("digest"), F.struct(*leaves.columns).alias("row"))
    by = [F.asc("key"), F.asc_nulls_first("order"), F.asc("digest")]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("at", _ROWS_IN_PARTITION).alias("partition")
    counts = rows.groupBy("key", partition).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    within = Window.partitionBy("key")
    before = F.sum("n").over(within.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1))
    parts = counts.select(
        "key", "partition", (F.col("first") - F.coalesce(before, F.lit(0))).alias("zero"), F.sum("n").over(within).alias("size")
    )
    groups = parts.groupBy("key").agg(F.max("size").alias("size"))
    groups = groups.select("key", "size", (F.row_number().over(Window.orderBy("key")) - 1).cast("long").alias("tree")).checkpoint()
    # A row for each partition and one more for each group that begins inside a partition.
    parts = parts.join(groups.select("key", "tree"), "key")
    nodes = rows.withColumn("partition", partition).join(F.broadcast(parts), ["key", "partition"])
    return nodes.select("tree", (F.col("at") - F.col("zero")).alias("place"), "size", "digest", "row"), groups


def add_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, ``proof`` and ``sides`` for each row.

    ``leaf`` names the column of row digests (lowercase hex digits, not null). The leaves of a ``group``
    stand in rising ``order``, nulls first, equal ones by digest. While several nodes remain, every two
    neighbours, and a last one without a neighbour, give the digest of their joined hex digits; the last
    node is the group's ``subroot``. Subroots in rising order of their group, null first, give ``root`` in
    the same way. ``proof`` joins the siblings on a leaf's way up, ``sides`` has a letter for each level.

    Columns of these names are replaced, all others stay. An empty table gives an empty one. The groups
    themselves are few: their names are ordered in one task.
    """
    added = "subroot", "root", "proof", "sides"
    kept = [c for c in leaves.columns if c not in added]
    nodes, groups = _placed(leaves.select(kept), group, order, leaf)
    largest, n_groups = groups.agg(F.max("size"), F.count("*")).first()
    if not n_groups:
        return leaves.select(*kept, *(F.lit(None).cast("string").alias(c) for c in added))
    lower = _rounds(nodes, largest, block_levels)
    subroots = lower.pop().select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("long").alias("size"), "digest"
    )
    upper = _rounds(subroots.withColumn("row", F.struct("place", "digest")), n_groups, block_levels)
    top = upper.pop()
    root = top.first()["digest"].hex()
    start = top.select("tree", "place", *(F.lit("").alias(c) for c in ("top", "proof", "sides")))
    tops = _hand_down(upper, start, block_levels).select(
        F.col("row.place").alias("tree"), F.lit(0).cast("long").alias("place"), F.lower(F.hex("row.digest")).alias("top"), "proof", "sides"
    )
    found = _hand_down(lower, tops, block_levels)
    return found.select(*(F.col("row")[c].alias(c) for c in kept), F.col("top").alias("subroot"), F.lit(root).alias("root"), "proof", "sides")


def check_proofs(proved: DataFrame, leaf: str) -> DataFrame:
    """``proved`` with ``folded_root``, the root that the digest in column ``leaf`` leads to, and ``verified``.

    A row is verified if that is the ``root`` of the manifest. A null digest is never verified.
    """
    kept = [c for c in proved.columns if c not in ("folded_root", "verified")]
    packed = proved.select(F.struct(*kept).alias("row"), F.col(leaf).alias("leaf"), "proof", "sides")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = (batch.column(c).to_pylist() for c in ("leaf", "proof", "sides"))
            found = [leaf and fold(leaf, proof, sides) for leaf, proof, sides in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string())], ["row", "folded_root"])

    folded = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, folded_root string")
    verified = F.coalesce(F.col("folded_root") == F.col("row.root"), F.lit(False)).alias("verified")
    return folded.select(*(F.col("row")[c].alias(c) for c in kept), "folded_root", verified)
