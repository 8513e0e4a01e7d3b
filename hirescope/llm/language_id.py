"""The language of a text, by a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length, each filter keeps its strongest response,
and a softmax over these gives the chance of each language. The network is trained here, in numpy, on
labelled texts. To score, the filters' responses to every pair of bytes are tabulated once, so that a
filter's response is the sum of two table rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.arrow import small_batches

#: Bytes in a window. The next one begins before its end, so that filters see every sequence of bytes.
WINDOW = 256
#: Widths of the filters, in bytes, and how many there are of each.
WIDTHS = (2, 3, 4)
FILTERS = 16
TAPS = max(WIDTHS)
STEP = WINDOW - TAPS + 1
#: The most labelled texts to learn from, shared out evenly among the languages, and the most windows of each.
MAX_ROWS = 4000
WINDOWS_PER_TEXT = 4
UNKNOWN = "und"
_WINDOWS_AT_ONCE = 64


class Model(NamedTuple):
    """``languages`` by number; filter weights by position and byte; biases; and the last layer."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def cut_windows(text: str) -> np.ndarray:
    """The lower-case UTF-8 bytes of the whole ``text`` in rows of ``WINDOW``, zeros after its end."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    count = max(1, -(-(len(data) - TAPS + 1) // STEP))
    padded = np.zeros(count * STEP + TAPS - 1, dtype=np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _pair_tables(filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Responses to each pair of bytes under the first and under the last two filter positions."""
    return tuple((filters[i][:, None] + filters[i + 1][None, :]).reshape(1 << 16, -1) for i in (0, 2))


def strongest(windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each filter's strongest response in each window, whole filters inside the window only."""
    pairs = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
    found = np.empty((len(windows), tables[0].shape[1]), dtype=np.float32)
    for i, own in enumerate(pairs):
        responses = tables[0].take(own[:-2], axis=0)
        responses += tables[1].take(own[2:], axis=0)
        found[i] = responses.max(axis=0)
    return found


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400, batch: int = 128, seed: int = 0) -> Model:
    """Fit the network by Adam steps, each on some windows drawn at random. Half of them are cut short, so
    that short texts are known too."""
    draw = np.random.default_rng(seed)
    n_filters, n_languages = FILTERS * len(WIDTHS), len(languages)
    used = np.arange(TAPS)[:, None] < np.repeat(WIDTHS, FILTERS)[None, :]
    filters = draw.normal(0, 0.3, (TAPS, 256, n_filters)).astype(np.float32) * used[:, None, :]
    weights = draw.normal(0, 0.1, (n_filters, n_languages)).astype(np.float32)
    model = [filters, np.zeros(n_filters, np.float32), weights, np.zeros(n_languages, np.float32)]
    means, squares = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    columns = np.arange(n_filters)
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(windows), batch)
        seen = windows[chosen]
        cut = draw.integers(4, WINDOW, len(chosen)) ** 2 // WINDOW + 4
        cut[draw.random(len(chosen)) < 0.5] = WINDOW
        seen = np.where(np.arange(WINDOW)[None, :] < cut[:, None], seen, 0)
        filters, bias, weights, offsets = model
        responses = sum(filters[t].take(seen[:, t : WINDOW - TAPS + 1 + t], axis=0) for t in range(TAPS))
        at = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, at[:, None, :], axis=1)[:, 0, :] + bias
        active = np.maximum(pooled, 0)
        wrong = _softmax(active @ weights + offsets)
        wrong[np.arange(len(chosen)), labels[chosen]] -= 1
        wrong /= len(chosen)
        back = (wrong @ weights.T) * (pooled > 0)
        slope = np.zeros_like(filters)
        for t in range(TAPS):
            np.add.at(slope[t], (np.take_along_axis(seen, at + t, axis=1), columns[None, :]), back)
        slopes = [slope * used[:, None, :], back.sum(axis=0), active.T @ wrong + 1e-4 * weights, wrong.sum(axis=0)]
        for p, m, s, g in zip(model, means, squares, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return Model(languages, *model)


def fit(docs: DataFrame, max_rows: int = MAX_ROWS) -> Model | None:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``); null if no text has one.

    Rows with a null ``lang`` or without a letter are ignored. At most ``max_rows`` texts are used, as many
    of each language if there are enough, chosen by a hash of their ids; of a long text, evenly spread windows.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang")
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).checkpoint()
    n_languages = counts.count()
    if not n_languages:
        return None
    most = max(1, max_rows // n_languages)
    # Of a common language only about twice the texts needed are ranked.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("drawn")
    likely = known.select("doc_id", "lang", drawn).join(F.broadcast(counts), "lang").where(F.col("drawn") / (1 << 30) * F.col("n") <= 2 * most + 50)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "doc_id"))
    few = likely.withColumn("place", place).where(F.col("place") <= most).limit(max_rows)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                windows = cut_windows(text)
                windows = windows[np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_TEXT).astype(int))]
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(windows), "window": [w.tobytes() for w in windows]})

    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(few.select("doc_id", "lang")), "doc_id")
    table = sample.mapInArrow(cut, "lang string, window binary").orderBy("lang", "window").toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    numbers = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([numbers[lang] for lang in table.column("lang").to_pylist()])
    windows = np.frombuffer(b"".join(table.column("window").to_pylist()), dtype=np.uint8).reshape(-1, WINDOW)
    return train(windows, labels, languages)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs`` (``doc_id``, ``text``).

    All windows of a text count alike, however long it is; ``score`` is the chance of the predicted language.
    A null text, and one without a letter, is ``und`` with score 1, as is every text without a model, with
    score 0. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        tables = model and _pair_tables(model.filters)

        def chances(text: str) -> np.ndarray:
            windows, total = cut_windows(text), np.zeros(len(model.languages))
            for start in range(0, len(windows), _WINDOWS_AT_ONCE):
                active = np.maximum(strongest(windows[start : start + _WINDOWS_AT_ONCE], tables) + model.bias, 0)
                total += np.log(_softmax(active @ model.weights + model.offsets) + 1e-6).sum(axis=0)
            return _softmax(total[None, :] / len(windows))[0]

        for batch in small_batches(batches):
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                chance = chances(text) if model and has_letter(text) else None
                found.append(UNKNOWN if chance is None else model.languages[int(chance.argmax())])
                scores.append(float(chance.max()) if chance is not None else float(bool(model)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
