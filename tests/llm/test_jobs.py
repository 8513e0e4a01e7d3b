"""The ready-made jobs and the corpus pipeline over small tables, against plain Python.

All texts are made up for the test; the words that stand for toxic ones mean nothing.
"""

import hashlib
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hirescope.llm import jobs, simhash
from hirescope.llm.vocab import vocabulary_file

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "rk", "st", "lo")]


def text_of(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of tables, their documents, and the ids of toxic, copied and leaking ones."""
    rng = random.Random(31)
    items = [f"{text_of(rng, 18)}? {text_of(rng, 9)}." for _ in range(4)]
    texts = [text_of(rng, rng.randint(30, 80)) for _ in range(400)]
    toxic = set(range(0, 400, 5))
    for i in toxic:
        texts[i] += " zzyzx qwrtzu" * 3
    leaks = {401: items[0], 402: items[2]}
    texts += [text_of(rng, 40)] + [f"{text_of(rng, 64)} {item} {text_of(rng, 33)}" for item in leaks.values()]
    copies = {403: 1, 404: 1, 405: 2}
    texts += [texts[original] for original in copies.values()] + [None, "", "  É\n"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    folder = jobs.new_folder(spark, "test-tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, [t or "" for t in texts], toxic, copies, leaks


def rows_of(frame):
    return sorted(frame.collect(), key=lambda r: r.doc_id)


def test_encoding_digests(spark, tables):
    library = Tokenizer.from_file(vocabulary_file(jobs.BYTE_LEVEL))
    for row, text in zip(rows_of(jobs.encode_and_decode(spark, tables[0])), tables[1], strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        decoded = hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert tuple(row)[1:4] == (len(ids), digest, decoded)


def test_token_file_index(spark, tables):
    library, start = Tokenizer.from_file(vocabulary_file(jobs.WORD_LEVEL)), 0
    for row, text in zip(rows_of(jobs.token_file_index(spark, tables[0])), tables[1], strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [jobs.END_ID]
        assert tuple(row)[1:4] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_fingerprints_and_groups(spark, tables):
    rows = rows_of(jobs.near_duplicate_documents(spark, tables[0]))
    assert [r.fingerprint for r in rows] == [f"{simhash.fingerprint(t, 4):016x}" for t in tables[1]]
    for copy, original in tables[3].items():
        assert rows[copy].component_id == rows[original].component_id <= original
    assert rows[406].component_id == rows[407].component_id == 406


def test_shards(spark, tables):
    rows = rows_of(jobs.document_shards(spark, tables[0]))
    assert [(r.size, r.text_crc32) for r in rows] == [(len(t.encode()) + 8, zlib.crc32(t.encode())) for t in tables[1]]
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_toxicity_of_held_out_documents(spark, tables):
    rows = rows_of(jobs.toxicity_scores(spark, tables[0]))
    assert [r.held_out for r in rows] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(tables[1]))]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert {r.doc_id for r in rows if r.held_out and r.predicted} == {i for i in tables[2] if rows[i].held_out}


def test_pipeline_stages(spark, tables):
    folder, texts, toxic, copies, leaks = tables
    docs, every = jobs.table(spark, folder, "documents"), set(range(len(texts)))
    dropped = [toxic, set(copies) | {407}, set(leaks)]
    for (_, stage), gone in zip(corpus_pipeline.STAGES, dropped):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.select("doc_id").collect()} == every - gone
    coded = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(coded) == every.difference(*dropped)
    library = Tokenizer.from_file(vocabulary_file(jobs.BYTE_LEVEL))
    assert all(n == len(library.encode(texts[i], add_special_tokens=False).ids) for i, n in coded.items())
