"""Near-duplicate documents by 64-bit similarity fingerprints that differ in few bits.

A fingerprint summarises all word shingles of a text. To find every pair within the bit radius
without comparing all pairs, fingerprints are put into tables, each keyed by half of the bits. The
bit masks are built so that any few differing bits are all left out by at least one mask, so every
pair within the radius meets in some table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches
from hirescope.llm.blocks import compare_blocks
from hirescope.operators.components import connected_components

SEED = 42
BITS = 64
#: Home rows of a block, about.
BLOCK_ROWS = 2048
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """Bits set in over half of the hashes of the word shingles of ``text``; zero without words."""
    words = text.encode().lower().split()  # of bytes: only ASCII letters and white space count
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    totals = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(shingles), _HASHES_AT_ONCE):
        some = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles[start : start + _HASHES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(some, dtype=np.uint8)).reshape(-1, BITS)
        totals += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(totals * 2 > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of each row's whole ``text``; null: empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(x or "", shingle_words) for x in batch.column("text").to_pylist()]
            signed = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bit masks of which at least one leaves out any given ``radius`` bit positions.

    Each position has a non-zero code of radius + 1 binary digits. Mask v holds the positions whose
    code shares an odd number of ones with v. For ``radius`` codes there is always a v that shares an
    even number with each of them.
    """
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def link_fingerprints(distinct: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``max_bits`` bits.

    The given pairs have the same connected groups as all pairs within the radius; a pair may join a
    fingerprint to its group's first member rather than to a direct neighbour.
    """
    masks = np.array(covering_masks(max_bits), dtype=np.uint64).view(np.int64).tolist()
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))
    rows = distinct.select("fingerprint", F.posexplode(keys).alias("mask", "key"))
    f = F.col("fingerprint")
    buckets = rows.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min(f).alias("a"), F.max(f).alias("b"))
    buckets = buckets.where("n > 1").checkpoint()
    in_pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))

    blocks = F.ceil(F.col("n") / block_rows)
    home = F.pmod(F.xxhash64(f), blocks)
    # Spark takes the exploded rows for as few as the fingerprints and would collect them all to broadcast them.
    larger = rows.join(buckets.where("n > 2").select("mask", "key", "n").hint("merge"), ["mask", "key"])
    placed = larger.select("mask", "key", "fingerprint", home.alias("home"))
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "home")))
    placed = placed.select("mask", "key", "block", (F.col("home") != F.col("block")).cast("int").alias("visiting"), f)

    def values(some: pa.RecordBatch) -> np.ndarray:
        return some.column("fingerprint").to_numpy().view(np.uint64)

    def close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.bitwise_count(x[:, None] ^ y[None, :]) <= max_bits

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in compare_blocks(batches, ["mask", "key", "block"], values, close):
            rows, homes = found.edges()
            if len(rows):
                a, b = found.rows.column("fingerprint").take(pa.array(rows)), found.homes.column("fingerprint").take(pa.array(homes))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    ordered = placed.repartition("mask", "key", "block").sortWithinPartitions("mask", "key", "block", "visiting")
    return in_pairs.select("a", "b").union(ordered.mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable by links, itself included. Texts without words share the zero
    fingerprint and are linked like any others. A null text counts as empty. A null ``doc_id`` is never
    a component's id unless all of its ids are null. Repeated rows get a row each. Other columns are left out.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    groups = groups.select(F.col("node").alias("fingerprint"), "component")
    root = F.coalesce("component", "fingerprint")
    # All these tables grow with the documents, so none may be collected to broadcast it.
    joined = distinct.join(groups.hint("merge"), "fingerprint", "left").select("fingerprint", "first_id", root.alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest ``doc_id``.

    All columns stay. Rows of one ``doc_id`` count as one document; rows without an id all stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    removed = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(removed.hint("merge"), "doc_id", "left_anti").select(docs.columns)
