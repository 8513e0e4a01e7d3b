"""Token counts of document sections, from one encoding of each whole document.

Sections are character spans. Encoding each section alone would count differently from the tokens a
model sees, so the whole text is encoded once, each token keeps its place in the text, and tokens are
joined to the sections they lie in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches, texts
from hirescope.llm.vocab import byte_level, token_lengths


def _places(data: bytes, n_chars: int, at: np.ndarray) -> np.ndarray:
    """Byte positions of the character positions ``at``."""
    at = np.clip(at, 0, n_chars)
    if len(data) == n_chars:
        return at
    starts = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
    return np.append(starts, len(data))[at]


def count_section_tokens(docs: DataFrame, tokenizer: str, section_ends=None) -> DataFrame:
    """Tokens of each section of each document: ``doc_id``, ``section``, ``start``, ``end``, ``n_tokens``.

    ``docs`` has ``doc_id`` and ``text``. ``section_ends`` takes a text and gives the rising character
    positions at which its sections end; by default each line is a section, with the line end that
    closes it. ``tokenizer``: path of a byte-level vocabulary file.

    A token belongs to the section that holds its first byte, also if it runs on into the next one, so
    the counts of a document add up to the tokens of its whole text. Text after the last section end
    forms a last section. A null or empty text has no sections. Repeated rows are counted each.
    """
    ends_of = section_ends or line_ends

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level(tokenizer)
        lengths = token_lengths(encoding)
        for batch in small_batches(batches):
            rows, section, start, end, tokens = [], [], [], [], []
            for row, text in enumerate(texts(batch)):
                if not text:
                    continue
                ends = np.asarray(ends_of(text), dtype=np.int64)
                if not len(ends) or ends[-1] < len(text):
                    ends = np.append(ends, len(text))
                ids = encoding.encode_to_numpy(text, allowed_special="all")
                token_starts = np.cumsum(lengths[ids]) - lengths[ids]
                bounds = np.searchsorted(token_starts, _places(text.encode(), len(text), ends))
                rows.append(np.full(len(ends), row))
                section.append(np.arange(len(ends)))
                start.append(np.append(0, ends[:-1]))
                end.append(ends)
                tokens.append(np.diff(bounds, prepend=0))
            if rows:
                ids = batch.column("doc_id").take(pa.array(np.concatenate(rows)))
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in (section, start, end, tokens)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, section long, start long, end long, n_tokens long"
    )


def line_ends(text: str) -> np.ndarray:
    """Character positions at which the lines of ``text`` end, line ends included."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    return np.flatnonzero(codes == 10) + 1
