"""Conversations as training text, with a mask over the tokens that a model should learn to write.

A whole conversation is rendered with control markers around each role and text, and encoded once.
Each token keeps its byte span; the mask holds the tokens whose spans lie in an assistant's text.
Markers are single control tokens, so no token spans the border of a turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches
from hirescope.llm.vocab import byte_level, token_lengths

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
MARKERS = (ROLE, TEXT, END)
LEARNED_ROLES = ("assistant",)
#: What could be read as the start of a marker; escaping puts one more backslash between its ends.
_OPENING = regex.compile(r"<(\\*)\|")
_ESCAPED = regex.compile(r"<\\(\\*)\|")
_TURN = regex.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", regex.DOTALL)


def escape(text: str) -> str:
    """``text`` without anything that reads as a control marker."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted conversation, and the sorted byte bounds (start, end, start, ...) of learned texts."""
    parts, bounds, at = [], [], 0
    for role, text in turns:
        head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
        start = at + len(head.encode())
        end = start + len(body.encode())
        if role in LEARNED_ROLES and end > start:
            bounds += [start, end]
        at = end + len(END)
        parts += [head, body, END]
    return "".join(parts), bounds


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``ids`` and ``loss_mask``.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns are ordered
    by ``turn``, null first, and turns of one number by role and text; repeated rows are repeated turns.
    A null role or text counts as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns are left out. ``ids`` are little-endian unsigned 32-bit integers, ``loss_mask`` holds one
    byte per token, 1 where the token belongs to an assistant's text. ``tokenizer``: path of a
    byte-level vocabulary file, to which the three markers are added.

    Turns are streamed in order, so a task holds one conversation at a time.
    """

    def form(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level(tokenizer, MARKERS)
        lengths = token_lengths(encoding)

        def finish(conv_id: int | None, turns: list[tuple[str, str]]) -> pa.RecordBatch:
            formatted, bounds = render(turns)
            ids = encoding.encode_to_numpy(formatted, allowed_special=set(MARKERS), disallowed_special=())
            starts = np.cumsum(lengths[ids]) - lengths[ids]
            learned = np.searchsorted(np.array(bounds, dtype=np.int64), starts, side="right") % 2
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([conv_id], pa.int64()),
                    pa.array([formatted], pa.string()),
                    pa.array([ids.astype("<u4").tobytes()], pa.binary()),
                    pa.array([learned.astype(np.uint8).tobytes()], pa.binary()),
                ],
                ["conv_id", "formatted", "ids", "loss_mask"],
            )

        current, turns = None, []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            for conv_id, role, text in zip(*columns):
                if turns and conv_id != current:
                    yield finish(current, turns)
                    turns = []
                current = conv_id
                turns.append((role or "", text or ""))
        if turns:
            yield finish(current, turns)

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        form, "conv_id long, formatted string, ids binary, loss_mask binary"
    )


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What formatted conversations say, read from their text, ids and mask alone.

    Returns ``conv_id``, ``turns`` (array of role and text, unescaped), ``loss_text``, the text of all
    tokens under the mask, unescaped, and ``formatted_chars``, the length of the formatted text.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level(tokenizer, MARKERS)
        for batch in small_batches(batches):
            turns = [
                [{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(x)]
                for x in batch.column("formatted").to_pylist()
            ]
            loss = []
            for ids, mask in zip(batch.column("ids").to_pylist(), batch.column("loss_mask").to_pylist()):
                under = np.frombuffer(mask, dtype=np.uint8).astype(bool)
                loss.append(read_learned(encoding, np.frombuffer(ids, dtype="<u4"), under))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            sizes = pa.array([len(x) for x in batch.column("formatted").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, kind), pa.array(loss, pa.string()), sizes],
                ["conv_id", "turns", "loss_text", "formatted_chars"],
            )

    return formatted.select("conv_id", "formatted", "ids", "loss_mask").mapInArrow(
        read,
        "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long",
    )


def read_learned(encoding, ids: np.ndarray, under: np.ndarray) -> str:
    """The text of the tokens under the mask; each unbroken run of them is unescaped alone."""
    edges = np.flatnonzero(np.diff(under.astype(np.int8), prepend=0, append=0)).tolist()
    texts = (encoding.decode_bytes(ids[a:b].tolist()).decode() for a, b in zip(edges[::2], edges[1::2]))
    return "".join(map(unescape, texts))
