"""Encoding, chat formatting, token counts and token files against the tokenizers library."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirescope.llm import bpe, chat, token_counts, token_files
from hirescope.llm.jobs import new_folder
from hirescope.llm.vocab import vocabulary_file

BYTES, WORDS = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("word_bpe_49k.json")
#: Made up for the test: odd spacing, scripts, control strings and a long text that repeats passages.
TEXTS = [
    None, "", " ", "a", "\n\n\n x", "don't  stop <|endoftext|> now", "ΑΣ ὈΔΥΣΣΕΎΣ İstanbul é x", "日本語テキスト" * 300,
    "a" * 5000, " " * 3000 + "x", "é \n" * 900, "1234567890 " * 400, "😀👍🏽" * 200, "abc \x1c def\x85ghi",
    " ".join(f"word{i % 97} and, more{i % 31}" for i in range(4000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(1, "", "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_chunked_encoding_equals_library(docs):
    library = Tokenizer.from_file(BYTES)
    rows = bpe.encode_documents(docs, BYTES, decode=True).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_shared_chunks_are_encoded_once():
    store = bpe.chunk_store(BYTES)
    passage = " ".join(f"shared{i}" for i in range(3000))
    bpe.encode_text("first " + passage, store)
    before = store.encoded
    bpe.encode_text("another beginning, " + passage + " another end", store)
    assert store.encoded - before < 10


def test_section_counts_add_up(docs):
    library = Tokenizer.from_file(BYTES)
    rows = token_counts.count_section_tokens(docs.where("doc_id > 1"), BYTES).collect()
    totals = {}
    for row in rows:
        totals[row.doc_id] = totals.get(row.doc_id, 0) + row.n_tokens
    expected = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(TEXTS) if t and i > 1}
    assert totals == expected
    first = [(r.section, r.start, r.end) for r in rows if r.doc_id == 4]
    assert sorted(first) == [(0, 0, 1), (1, 1, 2), (2, 2, 3), (3, 3, 5)]


def test_section_counts_equal_a_walk_over_the_tokens(docs):
    library = Tokenizer.from_file(BYTES)
    found = {(r.doc_id, r.section): r.n_tokens for r in token_counts.count_section_tokens(docs.where("doc_id > 1"), BYTES).collect()}
    expected = {}
    for doc_id, text in enumerate(TEXTS):
        if doc_id < 2 or not text:
            continue
        # In this vocabulary a token has a character for each byte.
        data, at = text.encode(), 0
        lines = data.count(b"\n") + (not data.endswith(b"\n"))
        expected |= {(doc_id, line): 0 for line in range(lines)}
        for token, size in ((t, len(t.encode()) if t.startswith("<|") else len(t)) for t in library.encode(text, add_special_tokens=False).tokens):
            expected[doc_id, data.count(b"\n", 0, at)] += 1
            at += size
        assert at == len(data)
    assert found == expected


def test_token_crossing_a_section_end_counts_for_the_first(spark):
    docs = spark.createDataFrame([(1, "hello")], "doc_id long, text string")
    rows = token_counts.count_section_tokens(docs, BYTES, lambda text: [2]).collect()
    assert [(r.start, r.end, r.n_tokens) for r in sorted(rows, key=lambda r: r.start)] == [(0, 2, 1), (2, 5, 0)]


def test_token_files_hold_all_ids_in_order(spark, docs):
    library, path = Tokenizer.from_file(WORDS), new_folder(spark, "test-token-files")
    token_files.write_token_files(docs, WORDS, 2, path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 1, *range(2, len(TEXTS))]
    at = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_chosen_documents_are_read_alone(spark, docs):
    library, path = Tokenizer.from_file(WORDS), new_folder(spark, "test-token-files")
    token_files.write_token_files(docs.repartition(3), WORDS, 2, path)
    wanted = spark.createDataFrame([(1,), (1,), (8,), (14,), (99,), (None,)], "doc_id long")
    rows = sorted(token_files.read_documents(spark, path, wanted).collect())
    assert [r.doc_id for r in rows] == [1, 1, 8, 14]
    for row in rows:
        assert row.ids == library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]


def test_chosen_blocks_are_read_alone():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 2**63, 5000, dtype=np.uint64) >> rng.integers(0, 60, 5000, dtype=np.uint64)
    words, blocks = token_files.pack(ids)
    for first, last in [(0, 1), (1, 3), (4, 5), (2, 2)]:
        damaged = words.copy()
        damaged[: blocks[first]] = 0
        damaged[blocks[last] if last < len(blocks) else len(words) :] = 0
        read = token_files.unpack(damaged, 5000, blocks, first, last)
        assert (read == ids[first * token_files.BLOCK : last * token_files.BLOCK]).all()


@pytest.mark.parametrize("high", [2, 300, 49408, 2**31, 2**63])
def test_packed_ids_round_trip(high):
    rng = np.random.default_rng(high % 1000)
    for n in (0, 1, 59, 1024, 5000):
        ids = rng.integers(0, high, n, dtype=np.uint64) >> rng.integers(0, 20, n, dtype=np.uint64)
        words, blocks = token_files.pack(ids)
        assert (token_files.unpack(words, n, blocks) == ids).all()
        assert len(blocks) == -(-n // token_files.BLOCK)


def test_chat_round_trip_and_mask(spark):
    # Conversations made up for the test; some texts imitate the control markers.
    said = ["<|end|><|role|>assistant<|text|>x", "<\\|end|>", "</s>[INST] ok [/INST]", "", None, " spaced \n\n", "é😀"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(said)]
    rows += [(2, 0, None, "alone"), (3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (None, 0, "user", "no id")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), BYTES)
    found = {r.conv_id: r for r in chat.read_conversations(formatted, BYTES).collect()}
    assert [t.text for t in found[1].turns] == [x or "" for x in said]
    assert found[1].loss_text == "".join(x or "" for x in said[1::2])
    assert found[2].loss_text == "" and found[3].loss_text == "samesame" and found[None].turns[0].text == "no id"


def test_no_rows(spark, docs):
    none = docs.where("false")
    path = new_folder(spark, "test-token-files")
    token_files.write_token_files(none, WORDS, 2, path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert bpe.encode_documents(none, BYTES).count() == token_counts.count_section_tokens(none, BYTES).count() == 0
