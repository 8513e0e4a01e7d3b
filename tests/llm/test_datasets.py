"""Language identification, the trie of shared conversation beginnings, and the dataset manifest."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import jobs, language_id, merkle, prefix_trie


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# The languages of these texts are made up for the test: words of two alphabets of syllables.
def made_up_text(rng, lang, words):
    syllables = {"aa": ["ka", "lo", "mi", "tu", "ße"], "bb": ["sch", "ern", "ung", "öl", "ist"]}[lang]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [(i, made_up_text(rng, lang, rng.choice([1, 5, 60, 900])), lang) for i in range(400) for lang in [rng.choice(["aa", "aa", "bb"])]]


def test_languages_of_unseen_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 300"))
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 + 4!", "bb"), (None, texts[0][1], None)]
    rows = language_id.predict(docs.where("doc_id >= 300").union(spark.createDataFrame(odd, docs.schema)), model).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 104 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([found[i].lang_pred == lang for i, _, lang in texts[300:]]) >= 0.97
    assert [found[i].lang_pred for i in (1000, 1001, 1002, None)] == ["und", "und", "und", texts[0][2]]


def test_windows_cover_the_whole_text():
    for length in (0, 1, 253, 254, 256, 257, 1000):
        text = "".join(chr(97 + i % 23) for i in range(length))
        windows = language_id.cut_windows(text)
        again = b"".join(bytes(w[: language_id.STEP]) for w in windows) + bytes(windows[-1][language_id.STEP :])
        assert again.rstrip(b"\0").decode() == text


def test_tabulated_responses_equal_the_convolution():
    rng = np.random.default_rng(0)
    filters = rng.normal(size=(language_id.TAPS, 256, 6)).astype(np.float32)
    windows = rng.integers(0, 256, (3, language_id.WINDOW)).astype(np.uint8)
    found = language_id.strongest(windows, language_id._pair_tables(filters))
    for row, window in zip(found, windows):
        responses = [sum(filters[t, window[i + t]] for t in range(language_id.TAPS)) for i in range(len(window) - language_id.TAPS + 1)]
        assert np.allclose(row, np.max(responses, axis=0), atol=1e-5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word", None), (2, "12", "aa")], "doc_id long, text string, lang string")
    assert language_id.fit(docs) is None
    assert [tuple(r) for r in language_id.predict(docs.where("doc_id = 1"), None).collect()] == [(1, "und", 0.0)]
    assert language_id.predict(docs.limit(0), None).count() == 0


def trie_by_brute_force(conversations):
    members, children, leaves, saved = {}, {}, {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return {
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), leaves[node],
            saved[node], digest(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node))),
        )
        for node, m in members.items()
    }


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 18])
def test_trie_equals_brute_force(spark, shard_turns):
    rng = random.Random(shard_turns)
    said = [("user", "é" * 3), ("user", "a"), ("", ""), ("assistant", "a"), ("use", "ra")]
    # A third of the conversations is the same; some have no turns.
    hot = tuple(rng.choices(said, k=5))
    conversations = {c: hot if c % 3 == 0 else tuple(rng.choices(said, k=rng.randint(0, 6))) for c in range(-3, 300)}
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids, shard_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == trie_by_brute_force(conversations)


def test_trie_orders_turns_null_first(spark):
    turns = spark.createDataFrame([(1, 2, "b", "B"), (1, None, "a", "A"), (2, 1, "a", "A")], "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie.prefix_trie(turns).collect()}
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(prefix_trie.Slots(keys).find(keys)) == list(range(len(keys)))


def root_of(digests):
    while len(digests) > 1:
        digests = [digest(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, levels):
    groups = {None: 1, "": 2, "de": 37, "en": 8, "é": 5}
    rows = [(i, lang, digest(str(i), str(lang)), "x") for lang, n in groups.items() for i in range(n)]
    rows.append((None, "de", digest("no id"), "x"))
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, proof string").repartition(5)
    found = merkle.check_proofs(merkle.add_proofs(leaves, "lang", "doc_id", block_levels=levels), "leaf").collect()
    assert len(found) == len(rows)
    by_lang = {lang: [digest("no id")] * (lang == "de") + [digest(str(i), str(lang)) for i in range(n)] for lang, n in groups.items()}
    subroots = {lang: root_of(own) for lang, own in by_lang.items()}
    root = root_of([subroots[k] for k in (None, "", "de", "en", "é")])
    for row in found:
        assert (row.subroot, row.root, row.folded_root, row.verified) == (subroots[row.lang], root, root, True)
        assert len(row.proof) == 64 * (len(row.sides) - row.sides.count("-"))
    one = next(r for r in found if r.lang == "" and r.doc_id == 0)
    # Its neighbour, the subroot before its own, the digest of the next two subroots, and the last one alone.
    last = digest(digest(subroots["é"]))
    assert one.proof == by_lang[""][1] + subroots[None] + digest(subroots["de"], subroots["en"]) + last


def test_manifest_finds_altered_rows(spark):
    docs = spark.createDataFrame([(i, "s", None if i % 4 else "en", i, f"text {i}") for i in range(50)], "doc_id long, source string, lang string, n_chars long, text string")
    copy = F.struct("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")).alias("text"))
    found = jobs.manifest_check(docs.withColumn("received", copy)).collect()
    assert {r.doc_id for r in found if not r.verified} == {7}
    assert jobs.manifest_check(docs.withColumn("received", copy).limit(0)).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [(None, "-"), ("-", None), ("a1:b", ""), ("a", "1:b"), ("", None), (None, "")]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(found)) == len(rows)
    assert found[3] == digest("1:a3:1:b")
