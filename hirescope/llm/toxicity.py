"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's presence in a text counts with its naive Bayes log-count ratio: how much more often
toxic texts hold it than clean ones. A logistic regression over these scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches, texts, windows

#: Characters in an n-gram.
SIZES = (4, 5, 6)
#: N-grams are hashed to this many slots.
SLOTS = 1 << 20
#: A slot is a feature if its log-count ratio is this many standard errors from zero.
MIN_Z = 3.0
#: The most features, those furthest from zero.
MAX_FEATURES = 8192
#: The most labelled rows that a model is fitted on, so that fitting takes bounded memory.
MAX_ROWS = 20_000
MIN_SCORE = 0.3
_FIRST, _LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_CHARACTERS_AT_ONCE = 1 << 20


class Model(NamedTuple):
    """Weights by slot, zero for slots that are no features, and the score's offset."""

    weights: np.ndarray
    offset: float


def slots(text: str) -> Iterator[np.ndarray]:
    """Hash slots of all n-grams of ``text``, in lower case and with a space at either end."""
    padded = f" {text.lower()} ".replace("\n", " ")
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        part = padded[start : start + _CHARACTERS_AT_ONCE + max(SIZES) - 1]
        four = windows(part.encode("utf-16-le"), 2)
        head = four * _FIRST
        for size in SIZES:
            if len(four) > size - 4:
                tail = (four[size - 4 :] * np.uint64(size)) * _LAST
                yield ((head[: len(tail)] ^ tail) >> np.uint64(44)).astype(np.int64)


def features(text: str, chosen: np.ndarray) -> np.ndarray:
    """The chosen slots that ``text`` has, each once."""
    found = [s[chosen[s]] for s in slots(text)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def _count(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each slot, the toxic and the clean sample texts that have it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros((2, SLOTS), dtype=np.uint16), np.zeros(SLOTS, dtype=bool)
        for batch in small_batches(batches):
            for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
                seen[:] = False
                for found in slots(text):
                    seen[found] = True
                totals[int(toxic)] += seen
        yield pa.RecordBatch.from_pydict({"clean": [totals[0].tobytes()], "toxic": [totals[1].tobytes()]})

    sums = np.zeros((2, SLOTS), dtype=np.int64)
    for row in sample.mapInArrow(count, "clean binary, toxic binary").toLocalIterator():
        sums += [np.frombuffer(row[k], dtype=np.uint16) for k in ("clean", "toxic")]
    return sums[1], sums[0]


def _fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray, n: int, steps: int = 400):
    """Weights and offset of a logistic regression on sparse features, by accelerated gradient steps."""
    # The offset is the weight of a feature that all rows have; a large value lets it settle as fast as the others.
    n_rows, ridge, constant = len(toxic), 1e-5, 10.0
    norms = np.bincount(rows, values * values, n_rows) + constant**2
    rate = 4.0 / np.quantile(norms, 0.999)
    weights = ahead = np.append(np.zeros(n), -3 / constant)
    for step in range(steps):
        scores = np.bincount(rows, ahead[columns] * values, n_rows) + constant * ahead[n]
        wrong = 1 / (1 + np.exp(-np.clip(scores, -40, 40))) - toxic
        slope = np.append(np.bincount(columns, wrong[rows] * values, n), constant * wrong.sum()) / n_rows
        slope[:n] += ridge * ahead[:n]
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights[:n], constant * weights[n]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit a model on the texts of ``docs`` that ``labels`` (doc_id, toxic) covers.

    Null labels are ignored; a document with several labels counts as toxic if at least half say so.
    At most ``max_rows`` labelled documents are used, chosen by a hash of their id. With no toxic or
    no clean text, every text scores the share of toxic labels.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    known = known.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").repartition(8).checkpoint()
    toxic, clean = _count(sample)
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1) if n_toxic + n_clean else 0.0
        return Model(np.zeros(SLOTS, dtype=np.float32), float(np.log(max(share, 1e-9) / (1 - share))))
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    z = np.abs(ratio) / np.sqrt(1 / (toxic + 1) + 1 / (clean + 1))
    best = np.argsort(-z, kind="stable")[:MAX_FEATURES]
    best = best[z[best] >= MIN_Z]
    chosen = np.zeros(SLOTS, dtype=bool)
    chosen[best] = True

    def list_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [features(text, chosen).astype(np.int32) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"]
            )

    table = sample.mapInArrow(list_features, "toxic int, features array<int>").toArrow().combine_chunks()
    lists = table.column("features").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    position = np.zeros(SLOTS, dtype=np.int64)
    position[best] = np.arange(len(best))
    columns = position[lists.flatten().to_numpy()]
    found, offset = _fit_logistic(rows, columns, ratio[best][columns], table.column("toxic").to_numpy(), len(best))
    weights = np.zeros(SLOTS, dtype=np.float32)
    weights[best] = found * ratio[best]
    return Model(weights, float(offset))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` as a column ``row`` of all its columns, with the ``score`` (0 to 1) of its whole ``text``.

    A null text is scored as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        chosen = weights != 0
        for batch in small_batches(batches):
            sums = np.array([weights[features(text, chosen)].sum(dtype=np.float64) for text in texts(batch)]) + offset
            scores = 1 / (1 + np.exp(-np.clip(sums, -40, 40)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], ["row", "score"])

    kind = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(score, f"row {kind}, score double")


def drop_toxic(docs: DataFrame, model: Model, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that score below ``min_score``, with all their columns."""
    return score_texts(docs, model).where(F.col("score") < min_score).select("row.*")
