"""Documents that contain benchmark items, word for word or paraphrased.

Benchmark items and documents are cut into short passages with TF-IDF weights, whose document
frequencies come from all documents. Randomised singular value decompositions of the benchmark's
passages, some hundred at a time, give latent spaces of their strongest directions. Document passages
close to an item in one of them are candidates; a candidate counts if it shares a long enough subsequence
of words with the item and also holds its answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches, texts

#: Words in a passage. Item passages overlap by half.
PASSAGE = 32
#: Item passages in a latent space at most.
RANK = 512
#: A latent space has the fewest dimensions that hold this share of its passages' squared weights.
KEPT = 0.9
MIN_COSINE = 0.45
#: Least share of an item's words, and of its answer's words, that appear in order in the document.
MIN_COMMON = 0.6
MIN_ANSWER = 0.5
#: Items shorter than this many words are too short to recognise when reworded: they must appear word for word.
MIN_WORDS = 8
#: Items searched for in one pass over the documents; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 1000
#: Groups of a space's item passages for which passages are ruled out together.
GROUPS = 32
WORDS_REMEMBERED = 300_000
_EDGES = ".,;:!?\"'()[]{}<>*_-…“”‘’«»¿¡"
_SENTENCE = regex.compile(r"(?<=[.!?])\s+")


class Item(NamedTuple):
    """Term numbers of an item, and how many of the last ones are its answer."""

    item_id: int
    terms: np.ndarray
    answer: int


class Terms(dict):
    """Term numbers by word as written; -1 for words that no item has. Remembers words seen."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = number = self.numbers.get(plain(word), -1)
        return number

    def read(self, text: str) -> np.ndarray:
        """The term number of each word of ``text``."""
        return np.array(list(map(self.__getitem__, text.split())), dtype=np.int32)


class Space(NamedTuple):
    """The latent space of some item passages. It knows only their terms, each by its row."""

    rows: np.ndarray  # row of each term number, -1 for terms that these passages don't have
    weights: np.ndarray  # of each row
    axes: np.ndarray  # rows x dimensions
    passages: np.ndarray  # item passages x dimensions, scaled so that a passage's product with its own copy is one
    owners: np.ndarray  # item position of each item passage
    reach: np.ndarray  # rows x groups of item passages: the most that a term can add to a product in the group


class Search(NamedTuple):
    """What a task needs to search documents for items."""

    numbers: dict[str, int]
    items: list[Item]
    spaces: list[Space]
    short: dict[int, list[tuple[int, Item]]]  # by their rarest term: items under MIN_WORDS and its place in them
    rarest: np.ndarray  # for each term number, and last for unknown words, whether it leads to short items


def plain(word: str) -> str:
    """A word in lower case without punctuation around it."""
    return word.lower().strip(_EDGES)


def _read_items(rows: list, numbers: dict[str, int]) -> list[Item]:
    """Items that have words; the last sentence is the answer unless it is the only one."""
    items = []
    for item_id, text in rows:
        words = (text or "").split()
        if any(map(plain, words)):
            sentences = _SENTENCE.split(text.strip())
            answer = len(sentences[-1].split()) if len(sentences) > 1 else len(words)
            items.append(Item(item_id, np.array([numbers.setdefault(plain(w), len(numbers)) for w in words]), answer))
    return items


def _term_frequencies(docs: DataFrame, numbers: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many passages of all documents each term appears, and how many passages there are."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, n = Terms(numbers), len(numbers)
        totals = np.zeros(n + 1, dtype=np.int64)
        for batch in small_batches(batches):
            found = [terms.read(text) for text in texts(batch)]
            passage, term = _passages(found)
            totals[:n] += np.bincount(np.unique(passage * n + term) % n, minlength=n)
            totals[n] += sum(-(-len(x) // PASSAGE) for x in found)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["term", "passages"])

    rows = docs.select("text").mapInArrow(count, "term long, passages long").groupBy("term").agg(F.sum("passages").alias("n"))
    totals = np.zeros(len(numbers) + 1, dtype=np.int64)
    for row in rows.collect():
        totals[row.term] = row.n
    return totals[:-1], int(totals[-1])


def _passages(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Passage and term of every known word; passages are numbered on through the texts."""
    sizes = np.array([len(x) for x in found], dtype=np.int64)
    firsts = np.cumsum(-(-sizes // PASSAGE)) - -(-sizes // PASSAGE)
    term = np.concatenate([np.zeros(0, np.int32), *found])
    within = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(firsts, sizes) + within // PASSAGE
    known = term >= 0
    return passage[known], term[known].astype(np.int64)


def _latent_space(vectors: DataFrame, n_terms: int, rank: int) -> np.ndarray:
    """The leading right singular vectors of the matrix of at most ``rank`` sparse rows ``terms``, ``weights``.

    As many as hold :data:`KEPT` of the rows' squared weights.
    Each task multiplies its own rows with the tested directions; only sums of terms x rank come back.
    """
    rank = min(rank, n_terms)

    def multiplied(directions: np.ndarray, gram: bool) -> np.ndarray:
        shared = vectors.sparkSession.sparkContext.broadcast(directions.astype(np.float32))

        def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tested = shared.value
            total = np.zeros((tested.shape[1] if gram else n_terms, tested.shape[1]), dtype=np.float32)
            for batch in batches:
                for terms, weights in zip(batch.column("terms").to_pylist(), batch.column("weights").to_pylist()):
                    weights = np.array(weights, dtype=np.float32)
                    seen = weights @ tested[terms]
                    if gram:
                        total += np.outer(seen, seen)
                    else:
                        total[terms] += np.outer(weights, seen)
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        parts = vectors.mapInArrow(multiply, "total binary").toLocalIterator()
        return sum(np.frombuffer(p.total, dtype=np.float32).reshape(-1, directions.shape[1]).astype(np.float64) for p in parts)

    start = np.random.default_rng(0).standard_normal((n_terms, min(n_terms, rank + 10)))
    basis, _ = np.linalg.qr(multiplied(start, gram=False))
    values, turned = np.linalg.eigh(multiplied(basis, gram=True))
    kept = np.argsort(-values)
    kept = kept[: 1 + np.searchsorted(np.cumsum(values[kept]), KEPT * values.sum())]
    return (basis @ turned[:, kept]).astype(np.float32)


def prepare(docs: DataFrame, rows: list, rank: int = RANK) -> Search | None:
    """Learn term weights from ``docs`` and latent spaces from the items; None without usable items.

    A space holds at most ``rank`` item passages.
    """
    numbers: dict[str, int] = {}
    items = _read_items(rows, numbers)
    if not items:
        return None
    frequencies, total = _term_frequencies(docs, numbers)
    weights = np.log((1 + total) / (1 + frequencies)) + 1e-3
    owners, passages = [], []
    short: dict[int, list[tuple[int, Item]]] = {}
    for position, item in enumerate(items):
        if len(item.terms) < MIN_WORDS:
            place = int(np.argmax(weights[item.terms]))
            short.setdefault(int(item.terms[place]), []).append((place, item))
            continue
        for start in range(0, max(1, len(item.terms) - PASSAGE // 2), PASSAGE // 2):
            owners.append(position)
            passages.append(np.unique(item.terms[start : start + PASSAGE]))
    firsts = range(0, len(passages), rank)
    spaces = [_space(docs.sparkSession, passages[i : i + rank], owners[i : i + rank], weights) for i in firsts]
    rarest = np.zeros(len(numbers) + 1, dtype=bool)
    rarest[list(short)] = True
    return Search(numbers, items, spaces, short, rarest)


def _space(spark: SparkSession, passages: list[np.ndarray], owners: list[int], weights: np.ndarray) -> Space:
    """The latent space of item passages, given as term numbers."""
    known = np.unique(np.concatenate(passages))
    rows = np.full(len(weights), -1, dtype=np.int32)
    rows[known] = np.arange(len(known))
    vectors = [(rows[t].tolist(), (weights[t] / np.linalg.norm(weights[t])).tolist()) for t in passages]
    table = spark.createDataFrame(vectors, "terms array<int>, weights array<float>").repartition(4)
    axes = _latent_space(table, len(known), len(vectors))
    latent = np.array([np.array(w, dtype=np.float32) @ axes[t] for t, w in vectors])
    latent /= (latent * latent).sum(axis=1, keepdims=True) + 1e-9
    return Space(rows, weights[known].astype(np.float32), axes, latent, np.array(owners), _reach(axes, latent))


def _reach(space: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """For each term and group of item passages, the term's largest product with a passage, at least zero."""
    firsts = np.unique(np.linspace(0, len(passages), GROUPS, endpoint=False).astype(int))
    products = (np.maximum.reduceat(space[i : i + 4096] @ passages.T, firsts, axis=1) for i in range(0, len(space), 4096))
    return np.maximum(np.concatenate(list(products)), 0)


def common_words(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of the item."""
    places: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for term in words.tolist():
        if hit := state & places.get(term, 0):
            state = (state + hit | state - hit) & full
    return len(item) - state.bit_count()


def _candidates(search: Search, found: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """Text, first word and item of every passage that is close to an item in a latent space."""
    n = len(search.numbers)
    passage, term = _passages(found)
    pairs = np.unique(passage * n + term)
    close = {pair for space in search.spaces for pair in _close_passages(space, pairs // n, space.rows[pairs % n])}
    firsts = np.cumsum([0, *(-(-len(x) // PASSAGE) for x in found)])
    out = []
    for k, item in sorted(close):
        text = int(np.searchsorted(firsts, k, side="right")) - 1
        out.append((text, int(k - firsts[text]) * PASSAGE, item))
    return out


def _close_passages(space: Space, passage: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int]]:
    """Passage and item wherever the two are close, from the sorted passages and the row of each of their terms."""
    passage, row = passage[row >= 0], row[row >= 0]
    if not len(row):
        return
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    weights = space.weights[row]
    norms = np.sqrt(np.add.reduceat(weights * weights, starts))
    # No item of a group can be closer than these sums allow, so the passages left out have no candidates.
    sums = np.add.reduceat(space.reach[row] * weights[:, None], starts)
    near = np.flatnonzero(sums.max(axis=1) >= MIN_COSINE * norms)
    ends = np.append(starts[1:], len(row))
    for some in np.array_split(near, -(-len(near) // 1024) or 1):
        if not len(some):
            continue
        sizes = ends[some] - starts[some]
        own = np.repeat(starts[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        latent = np.add.reduceat(space.axes[row[own]] * weights[own, None], np.cumsum(sizes) - sizes)
        close, position = np.nonzero(latent @ space.passages.T >= MIN_COSINE * norms[some, None])
        yield from zip(passage[starts[some[close]]].tolist(), space.owners[position].tolist())


def _short_items(search: Search, words: np.ndarray) -> Iterator[int]:
    """Ids of the short items whose words stand in ``words`` one after the other."""
    for at in np.flatnonzero(search.rarest[words]).tolist():
        for place, item in search.short[int(words[at])]:
            if at >= place and np.array_equal(words[at - place : at - place + len(item.terms)], item.terms):
                yield item.item_id


def find_items(search: Search, batch_texts: list[str], terms: Terms) -> list[dict[int, float]]:
    """For each text, the items that it contains and the share of each item's words found."""
    found = [terms.read(text) for text in batch_texts]
    out: list[dict[int, float]] = [{} for _ in found]
    for text, first, position in _candidates(search, found):
        item = search.items[position]
        size = len(item.terms)
        region = found[text][max(0, first - size) : first + PASSAGE + size]
        common = common_words(item.terms, region) / size
        if common >= MIN_COMMON and common_words(item.terms[-item.answer :], region) >= MIN_ANSWER * item.answer:
            out[text][item.item_id] = max(common, out[text].get(item.item_id, 0.0))
    if search.short:
        for items, words in zip(out, found):
            items.update(dict.fromkeys(_short_items(search, words), 1.0))
    return out


def _searched(docs: DataFrame, search: Search) -> DataFrame:
    """``docs`` as a column ``row`` of all its columns, with the ``items`` that each row contains."""
    shared = docs.sparkSession.sparkContext.broadcast(search)
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        terms = Terms(own.numbers)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("common", pa.float64())]))
        for batch in small_batches(batches):
            hits = find_items(own, texts(batch), terms)
            items = pa.array([[{"item_id": k, "common": v} for k, v in x.items()] for x in hits], kind)
            yield pa.RecordBatch.from_arrays([batch.column("row"), items], ["row", "items"])

    kind = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(run, f"row {kind}, items array<struct<item_id: long, common: double>>")


def _item_blocks(benchmark: DataFrame) -> Iterator[list]:
    """The benchmark's items in blocks that fit into a task's memory."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(r) for r in own.orderBy("item_id", "text").collect()]


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``common`` for each benchmark item (item_id, text) that a document contains.

    ``common`` is the share of the item's words that the document has in the same order. Documents
    without items have no rows. Null and empty texts contain nothing. Items under eight words count only
    where all their words follow each other, so a very common phrase must not be an item. Repeated
    documents are reported each. Other columns are left out.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, common double")
    for rows in _item_blocks(benchmark):
        search = prepare(docs, rows)
        if search:
            hits = _searched(docs.select(F.col("doc_id").cast("long"), "text"), search)
            out = out.union(hits.select("row.doc_id", F.explode("items").alias("hit")).select("doc_id", "hit.*"))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    kept = docs
    for rows in _item_blocks(benchmark):
        search = prepare(docs, rows)
        if search:
            kept = _searched(kept, search).where(F.size("items") == 0).select("row.*")
    return kept
