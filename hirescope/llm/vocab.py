"""Byte-pair vocabularies of the tokenizers library, set up for fast encoding in Spark tasks.

Both encoders give the ids that the library gives for the same vocabulary file. Each Python worker
loads a file once and keeps it for later tasks. Files are read from the local path given, which must
exist on every machine; ``TOKENIZER_DIR`` names the usual folder.
"""

from __future__ import annotations

import functools
import json
import os
import struct
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT = "<|endoftext|>"
#: How the byte-level vocabulary splits text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How the word vocabulary splits text before merging; white space is dropped.
WORD_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Stands for the end of a word; no UTF-8 text holds this byte.
WORD_END = b"\xff"
#: Distinct words whose ids a worker remembers before it starts afresh.
WORDS_REMEMBERED = 2_000_000


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabulary files write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


@functools.lru_cache(maxsize=4)
def byte_level(path: str, markers: tuple[str, ...] = ()) -> tiktoken.Encoding:
    """Encoder of a byte-level vocabulary file; ``markers`` become control tokens after its last id."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token != END_OF_TEXT}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    first = max([*ranks.values(), *special.values()]) + 1
    special |= {marker: first + i for i, marker in enumerate(markers)}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_lengths(encoding: tiktoken.Encoding) -> np.ndarray:
    """UTF-8 bytes of each token id."""
    lengths = np.zeros(encoding.max_token_value + 1, dtype=np.int64)
    for token, i in encoding._mergeable_ranks.items():
        lengths[i] = len(token)
    for token, i in encoding._special_tokens.items():
        lengths[i] = len(token.encode())
    return lengths


class WordEncoder(dict):
    """Maps each space-delimited piece of text to its ids, as little-endian unsigned 32-bit bytes.

    The word vocabulary never lets a token span white space, so the ids of a text are those of its
    pieces in a row, and a piece that many documents use is encoded once. Pieces beyond Latin
    letters, or with control tokens, go through the tokenizers library itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        letters, suffix = _byte_letters(), self.library.model.end_of_word_suffix
        ranks = {}
        for token, i in self.library.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix(suffix)
            ranks[bytes(letters[c] for c in word) + WORD_END * (word != token)] = i
        ranks.setdefault(WORD_END, len(ranks) + 10)
        self.merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        if "<|" in piece or piece and max(piece) >= "ɐ":
            ids = self.library.encode(piece, add_special_tokens=False).ids
        else:
            piece_text = piece if piece.isascii() else unicodedata.normalize("NFC", piece)
            ids = []
            for word in WORD_SPLIT.findall(piece_text.lower()):
                ids += self.merges.encode_single_piece(word.encode() + WORD_END)
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), dtype="<u4")


@functools.lru_cache(maxsize=2)
def word_level(path: str) -> WordEncoder:
    """Encoder of a vocabulary file with word ends."""
    return WordEncoder(path)
