"""Token ids in files of 64-bit words, many small ids to a word.

Each word holds a four-bit selector and up to sixty bits of ids of one width. Ids are coded in blocks
whose first words are recorded, so a reader can start at any block and decode many words at once. A
file is a Parquet file whose rows are segments: the blocks of some documents in a row, with the
documents' ids and lengths. Any store that Spark reaches can hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches, texts
from hirescope.llm.vocab import word_level

#: Ids in a word and bits for each, by selector. The last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1], dtype=np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 64], dtype=np.int64)
#: An id of more than sixty bits: this selector, then the id in a word of its own.
ESCAPE = 15
BLOCK = 1024
#: Ids after which a segment is closed.
SEGMENT = 1 << 18
_LIMITS = np.array([1 << b for b in range(1, 64)], dtype=np.uint64)
_SHORT = (np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right") + 1).astype(np.uint8)


def _bits(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs."""
    if ids.max() < len(_SHORT):
        return _SHORT[ids]
    return (np.searchsorted(_LIMITS, ids.astype(np.uint64), side="right") + 1).astype(np.uint8)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``ids`` (unsigned integers), and the index of each block's first word."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    widths = _bits(ids)
    selector = np.where(widths <= 60, np.uint8(13), np.uint8(ESCAPE))
    left = np.minimum(BLOCK - np.arange(BLOCK), 60).astype(np.uint8)
    left = np.tile(left, n // BLOCK + 1)[:n]
    left[-60:] = np.minimum(left[-60:], np.arange(min(n, 60), 0, -1))
    widest, reach = widths.copy(), 1
    for choice in range(12, -1, -1):
        count = int(COUNTS[choice])
        if count > n:
            break
        while reach < count:
            np.maximum(widest[: n - reach], widths[reach:], out=widest[: n - reach])
            reach += 1
        fits = widest <= np.uint8(WIDTHS[choice])
        fits &= left >= np.uint8(count)
        selector[fits] = choice
    steps = COUNTS[selector]
    at = np.arange(0, n, BLOCK)
    ends, chosen = np.minimum(at + BLOCK, n), np.zeros(n, dtype=bool)
    while len(at):
        chosen[at] = True
        at = at + steps[at]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.flatnonzero(chosen)
    kinds = selector[starts]
    escaped = kinds == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), dtype=np.uint64)
    words[place] = kinds
    words[place[escaped] + 1] = ids[starts[escaped]]
    for choice in np.unique(kinds[~escaped]):
        own = np.flatnonzero(kinds == choice)
        value = np.full(len(own), choice, dtype=np.uint64)
        for j in range(int(COUNTS[choice])):
            value |= ids[starts[own] + j].astype(np.uint64) << np.uint64(4 + j * int(WIDTHS[choice]))
        words[place[own]] = value
    return words, place[np.searchsorted(starts, np.arange(0, n, BLOCK))]


def unpack(words: np.ndarray, n: int, blocks: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids in blocks ``first`` up to but not including ``last`` (default: all) of ``words``, which hold ``n`` ids.

    Only the words of these blocks are read, all at once.
    """
    last = len(blocks) if last is None else last
    borders = np.append(blocks, len(words))
    words = words[borders[first] : borders[last]]
    out = np.zeros(min(n, last * BLOCK) - first * BLOCK, dtype=np.uint64)
    kinds = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(kinds == ESCAPE).tolist():
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 0, COUNTS[kinds])
    starts = np.cumsum(counts) - counts
    for choice in np.unique(kinds[~raw]):
        own = np.flatnonzero((kinds == choice) & ~raw)
        if choice == ESCAPE:
            out[starts[own]] = words[own + 1]
            continue
        width = int(WIDTHS[choice])
        mask = np.uint64((1 << width) - 1)
        for j in range(int(COUNTS[choice])):
            out[starts[own] + j] = (words[own] >> np.uint64(4 + j * width)) & mask
    return out


SEGMENT_FIELDS = (
    "file int, segment long, start_in_file long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "block_words array<long>, words binary"
)
_SEGMENT = pa.schema(
    [
        ("file", pa.int32()),
        ("segment", pa.int64()),
        ("start_in_file", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("block_words", pa.list_(pa.int64())),
        ("words", pa.binary()),
    ]
)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode the whole ``text`` of every row and write the ids below ``path`` in rising ``doc_id`` order.

    ``end_id`` closes each document. ``tokenizer``: path of a vocabulary file with word ends. A null
    text counts as empty; a null ``doc_id`` comes first; rows of one ``doc_id`` are ordered by text.
    ``path`` must not exist yet.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, closing = word_level(tokenizer), np.array([end_id], dtype=np.uint32)
        file, segment, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            words, blocks = pack(np.concatenate(ids))
            row = [file, segment, start, held, doc_ids, [len(x) for x in ids], blocks.tolist(), words.astype("<u8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _SEGMENT.types)], schema=_SEGMENT)

        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([encoder.encode(text), closing]))
                held += len(ids[-1])
                if held >= SEGMENT:
                    yield close()
                    segment, start = segment + 1, start + held
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, SEGMENT_FIELDS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the token files below ``path``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. ``n_tokens`` includes the closing id.
    ``ids_crc32`` is the checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_FIELDS).parquet(path)
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("ids_in_file"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("ids_in_file").over(before), F.lit(0)).alias("file_start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                words = np.frombuffer(one["words"].as_py(), dtype="<u8")
                ids = unpack(words, one["n_ids"].as_py(), one["block_words"].values.to_numpy()).astype("<u4")
                lengths = one["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end]) for n, end in zip(lengths.tolist(), ends.tolist())]
                first = one["start_in_file"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(lengths), one["file"].as_py(), dtype=np.int32)),
                        one["doc_ids"].values,
                        pa.array(first + ends - lengths),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    ["file", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    docs = segments.mapInArrow(read, "file int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("file_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` (closing id included) of the documents below ``path`` whose ``doc_id`` is in ``wanted``.

    Only the blocks that hold their ids are decoded. Several documents of one ``doc_id`` get a row each;
    ids that no document has, and null, get none.
    """
    segments = spark.read.schema(SEGMENT_FIELDS).parquet(path)
    listed = segments.select("file", "segment", F.posexplode("doc_ids").alias("place", "doc_id"))
    chosen = listed.join(wanted.select("doc_id"), "doc_id", "left_semi")
    # A segment lists few enough documents for one row.
    places = chosen.groupBy("file", "segment").agg(F.sort_array(F.collect_list("place")).alias("places"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, blocks = np.frombuffer(row["words"], dtype="<u8"), np.array(row["block_words"])
                ends = np.cumsum(row["lengths"])
                for place in row["places"]:
                    end = int(ends[place])
                    start = end - row["lengths"][place]
                    first, last = start // BLOCK, -(-end // BLOCK)
                    ids = unpack(words, row["n_ids"], blocks, first, last)[start - first * BLOCK : end - first * BLOCK]
                    columns = [pa.array([row["doc_ids"][place]], pa.int64()), pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    return segments.join(places, ["file", "segment"]).mapInArrow(read, "doc_id long, ids array<long>")
