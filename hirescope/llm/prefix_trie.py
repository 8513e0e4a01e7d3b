"""The trie of conversation prefixes: which beginnings conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node. Conversations are sorted by their turns' digests, so
the nodes' members lie side by side, and are cut into shards of bounded size. In a shard, a minimal
perfect hash gives each distinct prefix digest a slot; counts are scattered into flat arrays by slot and
added up from the deepest nodes to the root through an array of parent slots.

Only prefixes of a shard's first and last conversation can have members in other shards. Their partial
counts, a few rows for each shard, are added up once more at the end. So no node is too popular for a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns in a shard, about; a longer conversation is a shard by itself.
SHARD_TURNS = 1 << 18
#: Bytes that stand for a turn in a path: a digest of 16 and the length of its text.
TURN = 24
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
NODE_FIELDS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, node binary, parent binary, last_bytes long, first_end long"
)
NODE_COLUMNS = [field.split()[0] for field in NODE_FIELDS.split(", ")]
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


class Slots:
    """A minimal perfect hash: each of n distinct 64-bit keys has its own slot from 0 to n - 1.

    Keys that fall alone on a bit of the first level take it; the others try the next level. A key's slot
    is the number of taken bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, taken = [], 0
        while len(keys):
            at = self._place(keys, len(self.levels), len(keys))
            alone = np.bincount(at, minlength=len(keys)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - alone))
            taken += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mix(keys + np.full(1, level + 1, dtype=np.uint64) * _MIX[0]) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of keys that the hash was built from; other keys get any slot or -1."""
        slots, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            at = self._place(keys[left], level, len(alone))
            hit = alone[at]
            slots[left[hit]] = before[at[hit]]
            left = left[~hit]
        return slots


class Nodes(NamedTuple):
    """A shard's nodes in flat arrays by slot, and the slot of every prefix of every conversation."""

    depth: np.ndarray
    parent: np.ndarray
    last_bytes: np.ndarray
    slots: np.ndarray
    starts: np.ndarray


def number_prefixes(paths: list[bytes], seed: int = 0) -> Nodes:
    """Give each distinct prefix of ``paths`` a slot. Digests that collide are found out and drawn anew."""
    turns = np.array([len(p) // TURN for p in paths])
    starts = np.cumsum(turns + 1) - turns - 1
    root = bytes(TURN)
    words = np.frombuffer(b"".join(part for p in paths for part in (root, p)), dtype="<u8").reshape(-1, 3)
    digests = np.full(len(words), _mix(np.array([seed], dtype=np.uint64))[0])
    depths = np.zeros(len(words), dtype=np.int64)
    live = np.arange(len(paths))
    for depth in range(1, int(turns.max()) + 1):
        live = live[turns[live] >= depth]
        at = starts[live] + depth
        digests[at] = _mix(digests[at - 1] * _MIX[0] ^ _mix(words[at, 0] + np.uint64(depth)) ^ words[at, 1])
        depths[at] = depth
    distinct = np.unique(digests)
    slots = Slots(distinct).find(digests)
    inner = np.flatnonzero(depths)
    depth, parent, turn = np.zeros(len(distinct), np.int64), np.full(len(distinct), -1), np.zeros((len(distinct), 3), np.uint64)
    depth[slots], turn[slots] = depths, words
    parent[slots[inner]] = slots[inner - 1]
    same = (depth[slots] == depths).all() and (turn[slots] == words).all() and (parent[slots[inner]] == slots[inner - 1]).all()
    if not same:
        return number_prefixes(paths, seed + 1)
    return Nodes(depth, parent, turn[:, 2].byteswap().astype(np.int64), slots, starts)


def add_up(depth: np.ndarray, parent: np.ndarray, settled: np.ndarray, children: np.ndarray, leaves: np.ndarray, saved: np.ndarray) -> None:
    """Add each ``settled`` node's counts to its parent's, the deepest first. All arrays go by slot."""
    order = np.argsort(-depth, kind="stable")
    order = order[settled[order]]
    for nodes in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[nodes] += children[nodes] == 0
        nodes = nodes[parent[nodes] >= 0]
        np.add.at(children, parent[nodes], 1)
        np.add.at(leaves, parent[nodes], leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])


def _prefix_names(path: bytes) -> list[bytes]:
    """A digest of each prefix of ``path``, the empty one first, that is the same in all shards."""
    so_far, names = hashlib.md5(), []
    for end in range(0, len(path) + TURN, TURN):
        so_far.update(path[end - TURN : end] if end else b"")
        names.append(so_far.digest())
    return names


def _count_shard(conv_ids: np.ndarray, paths: list[bytes]) -> pa.RecordBatch:
    """All nodes of a shard; ``conv_ids`` and ``paths`` are sorted by path, then id.

    Nodes that other shards may have too carry a name in ``node``, the listed ids of the conversations
    that end there, and counts without their own part. Their children carry the name in ``parent``.
    """
    nodes = number_prefixes(paths)
    n = len(nodes.depth)
    turns = np.diff(nodes.starts, append=len(nodes.slots)) - 1
    names: dict[int, bytes] = {}
    for k in (0, len(paths) - 1):
        names |= zip(nodes.slots[nodes.starts[k] : nodes.starts[k] + turns[k] + 1].tolist(), _prefix_names(paths[k]))
    settled = np.ones(n, dtype=bool)
    settled[list(names)] = False

    n_convs = np.bincount(nodes.slots, minlength=n)
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, nodes.slots, np.repeat(conv_ids, turns + 1))
    children, leaves = np.zeros(n, np.int64), np.zeros(n, np.int64)
    saved = np.where(settled, (n_convs - 1) * nodes.last_bytes, 0)
    add_up(nodes.depth, nodes.parent, settled, children, leaves, saved)

    ends, first_end = [""] * n, np.zeros(n, np.int64)
    last = nodes.slots[nodes.starts + turns]
    bounds = [0, *(np.flatnonzero(np.diff(last)) + 1).tolist(), len(last)]
    for start, end in zip(bounds, bounds[1:]):
        ends[last[start]] = ",".join(map(str, conv_ids[start:end].tolist()))
        first_end[last[start]] = conv_ids[start]
    ends = [hashlib.sha256(e.encode()).hexdigest() if s else e for e, s in zip(ends, settled.tolist())]
    has_parent = nodes.parent >= 0
    own_parent = has_parent & settled[nodes.parent]
    parents = nodes.parent.tolist()
    columns = [
        first, nodes.depth, pa.array(first[nodes.parent], mask=~own_parent), n_convs, children, leaves, saved, ends,
        [names.get(i) for i in range(n)],
        [names[p] if h and not o else None for p, h, o in zip(parents, has_parent.tolist(), own_parent.tolist())],
        nodes.last_bytes, first_end,
    ]
    kinds = [pa.string() if c == "ends" else pa.binary() if c in ("node", "parent") else pa.int64() for c in NODE_COLUMNS]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], NODE_COLUMNS)


def _count(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    ids, paths, held = [], [], 0
    for batch in batches:
        for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
            if held >= shard_turns:
                yield _count_shard(np.array(ids), paths)
                ids, paths, held = [], [], 0
            ids.append(conv_id)
            paths.append(path)
            held += len(path) // TURN + 1
    if ids:
        yield _count_shard(np.array(ids), paths)


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's listed ids; rows are sorted by node and first id, and hashed as they pass."""
    node, so_far, begun = None, hashlib.sha256(), False

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([so_far.hexdigest()])})

    for batch in batches:
        for own, ends in zip(batch.column("node"), batch.column("ends")):
            if own.as_py() != node:
                if node is not None:
                    yield result()
                node, so_far, begun = own.as_py(), hashlib.sha256(), False
            if ends.as_py():
                so_far.update((f",{ends}" if begun else str(ends)).encode())
                begun = True
    if node is not None:
        yield result()


def _join_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the nodes that several shards may have. Each comes once, with its summed counts."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    slots = {node: i for i, node in enumerate(table.column("node").to_pylist())}
    parent = np.array([slots.get(p, -1) for p in table.column("parent").to_pylist()])
    names = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "last_bytes")
    conv_id, depth, n_convs, children, leaves, saved, last_bytes = (table.column(c).to_numpy().copy() for c in names)
    saved += (n_convs - 1) * last_bytes
    add_up(depth, parent, np.ones(len(depth), dtype=bool), children, leaves, saved)
    columns = [table.column("node"), conv_id, depth, pa.array(conv_id[parent], mask=parent < 0), n_convs, children, leaves, saved]
    yield from pa.Table.from_arrays(columns, ["node", *RESULT[:-1]]).to_batches()


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one (``depth`` 0) down.

    ``turns`` has a row for each turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns are left out.
    Turns are ordered by ``turn``, null first, and those of one number by role and a digest of the text;
    repeated rows are repeated turns. A null role or text counts as empty. ``conv_ids`` (``conv_id``) may name
    conversations that have no turns. Rows with a null ``conv_id`` are left out. Without conversations there
    are no nodes.

    ``conv_id`` is the node's smallest member, ``parent_conv_id`` that of its parent (the root has none),
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer and ``n_leaves`` the childless nodes
    below it, itself included. ``saved_tokens`` adds up, over the same nodes, the UTF-8 bytes of the last text
    times the members beyond the first: what storing each prefix once saves. ``ends_sha256`` is the SHA-256
    of the ids of the members without further turns, ascending and joined by commas.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    framed = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.concat(F.md5(framed.cast("binary")), F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), turn_id.alias("id")).alias("said"))
    if conv_ids is not None:
        said = said.unionByName(conv_ids.select("conv_id").distinct().withColumn("said", F.lit(None).cast(said.schema["said"].dataType)))
    ordered = F.array_sort(F.collect_list("said"))
    paths = said.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(ordered.alias("said"))
    paths = paths.select("conv_id", F.unhex(F.array_join(F.transform("said", lambda s: s["id"]), "")).alias("path"))
    ranged = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = ranged.mapInArrow(lambda batches: _count(batches, shard_turns), NODE_FIELDS).checkpoint()

    shared = nodes.where("node is not null")
    listed = shared.select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    ends = listed.mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    sums = shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("depth").alias("depth"),
        F.max("last_bytes").alias("last_bytes"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    kinds = ", ".join(f"{c} long" for c in RESULT[:-1])
    joined = sums.repartition(1).mapInArrow(_join_shards, f"node binary, {kinds}").join(ends, "node").checkpoint()

    own = nodes.where("node is null").withColumnRenamed("ends", "ends_sha256")
    inner = own.where("parent is null").select(*RESULT)
    outer = own.where("parent is not null").drop("parent_conv_id").join(
        joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"
    )
    return inner.unionByName(outer.select(*RESULT)).unionByName(joined.select(*RESULT))
