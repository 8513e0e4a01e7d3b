"""Byte-pair encoding of whole documents, reusing chunks that documents share, and decoding back.

Each text is cut where a hash over a rolling window of its bytes has a fixed pattern, so equal
passages are cut into equal chunks wherever they stand. A worker encodes each chunk once and keeps
its ids for every later document that holds it. Tokens near a cut depend on what lies beyond it, so
the text across each join is encoded again, widened until both its ends fall on places where tokens
always end. The result equals encoding the whole text at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches, texts, windows
from hirescope.llm.vocab import byte_level

#: Chunks hold 2 to this power bytes on average.
CHUNK_BITS = 10
#: Characters of chunks that a worker remembers in each of its two generations.
CHARACTERS_REMEMBERED = 4_000_000
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A single space between letters or digits always starts a token, whatever surrounds it.
TOKEN_START = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")


class ChunkStore:
    """Ids of chunks seen before. The older half is forgotten when the newer half is full."""

    def __init__(self, encode, capacity: int = CHARACTERS_REMEMBERED):
        self.encode, self.capacity = encode, capacity
        self.new: dict[str, np.ndarray] = {}
        self.old: dict[str, np.ndarray] = {}
        self.held = self.encoded = 0

    def __getitem__(self, chunk: str) -> np.ndarray:
        ids = self.new.get(chunk)
        if ids is None:
            ids = self.old.get(chunk)
            if ids is None:
                ids = self.encode(chunk)
                self.encoded += 1
            if self.held + len(chunk) > self.capacity:
                self.old, self.new, self.held = self.new, {}, 0
            self.new[chunk] = ids
            self.held += len(chunk)
        return ids


def cuts(text: str) -> list[int]:
    """Character positions of the content-defined cuts inside ``text``."""
    data = text.encode()
    hashed = (windows(data) * HASH_FACTOR) >> np.uint64(64 - CHUNK_BITS)
    at = np.flatnonzero(hashed == 0) + 8
    if not len(at):
        return []
    if len(data) != len(text):
        starts = (np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80
        at = at[at < len(data)]
        return np.cumsum(starts)[at[starts[at]] - 1].tolist()
    return at[at < len(data)].tolist()


def encode_text(text: str, store: ChunkStore) -> np.ndarray:
    """Ids of ``text``, put together from the ids of its chunks and of the text across their joins."""
    parts, join_from, start = [], 0, 0
    for end in [*cuts(text), len(text)]:
        first = 0 if start == 0 else None
        if start:
            found = TOKEN_START.search(text, start, end)
            first = found.start() if found else None
        last = end
        if end < len(text):
            last = text.rfind(" ", start, end)
            while last > 0 and not TOKEN_START.match(text, last):
                last = text.rfind(" ", start, last)
        if first is not None and last > first:
            if first > join_from:
                parts.append(store[text[join_from:first]])
            parts.append(store[text[first:last]])
            join_from = last
        start = end
    if join_from < len(text):
        parts.append(store[text[join_from:]])
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)


_stores: dict[str, ChunkStore] = {}


def chunk_store(path: str) -> ChunkStore:
    """The worker's chunk store for a vocabulary file."""
    if path not in _stores:
        encoding = byte_level(path)
        _stores[path] = ChunkStore(lambda chunk: encoding.encode_to_numpy(chunk, allowed_special="all"))
    return _stores[path]


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Encode the whole ``text`` of every row of ``docs``; one row out for each row in.

    ``tokenizer``: path of a byte-level vocabulary file. Returns ``doc_id``, ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers), and with ``decode`` also ``decoded``, the text read back
    from the ids. A null text counts as empty and has no ids. Other columns of ``docs`` are left out.
    """
    fields = "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, encoding = chunk_store(tokenizer), byte_level(tokenizer)
        for batch in small_batches(batches):
            ids = [encode_text(text, store) for text in texts(batch)]
            out = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids": pa.array([x.astype("<u4", copy=False).tobytes() for x in ids], pa.binary()),
            }
            if decode:
                out["decoded"] = pa.array([encoding.decode_bytes(x.tolist()).decode(errors="replace") for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, fields)
