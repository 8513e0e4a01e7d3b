"""When employers began to hire more or less: each employer's history cut into periods of steady hiring.

New adverts per week are taken as counts around a steady rate. A division into periods is better the more
likely it makes the counts, less a fixed price for each period, which keeps chance from looking like change.
The best of all divisions is found for each employer by dynamic programming from the last week back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import functions as HF

#: What a further period must gain in log-likelihood.
PRICE = 5.0
_TIE = 1e-9


def best_periods(counts: np.ndarray, price: float = PRICE) -> list[int]:
    """The first week of each period of the best division of ``counts``.

    Among equally good ones, that with fewer periods, then that with earlier starts.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)])
    value, periods, following = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        total = (sums[ends] - sums[start]).astype(float)
        gains = total * np.log(np.maximum(total, 1) / (ends - start)) - price + value[ends]
        ties = ends[gains >= gains.max() - _TIE]
        end = ties[np.argmin(periods[ties])]
        value[start], periods[start], following[start] = gains[end - start - 1], periods[end] + 1, end
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def hiring_shifts(jobs: DataFrame, price: float = PRICE) -> DataFrame:
    """``company``, ``week_start``, ``weeks`` and ``adverts`` for each employer's periods of steady hiring.

    An advert counts once, for the employer and the week of its first sighting. Every employer's periods
    cover all weeks with any listing. An employer that never shifted has one row.
    """
    weeks = [r[0] for r in jobs.select(HF.week_start("scraped_at").alias("week")).distinct().orderBy("week").collect()]
    keyed = jobs.withColumn("advert_url", HF.advert_key("url", "source")).where("advert_url is not null")
    first = F.min_by(F.struct("company", HF.week_start("scraped_at").alias("week")), F.struct("scraped_at", "run_id", "seq"))
    begun = keyed.groupBy("advert_url").agg(first.alias("first")).groupBy("first.company", "first.week").agg(F.count("*").alias("n"))
    # At most one entry for each week.
    series = begun.groupBy("company").agg(F.collect_list("week").alias("week"), F.collect_list("n").alias("n"))

    def divide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {week: i for i, week in enumerate(weeks)}
        for batch in batches:
            found = []
            for company, own, numbers in zip(*(batch.column(c).to_pylist() for c in ("company", "week", "n"))):
                counts = np.zeros(len(weeks), dtype=np.int64)
                counts[[place[w] for w in own]] = numbers
                starts = best_periods(counts, price)
                for start, end in zip(starts, [*starts[1:], len(weeks)]):
                    found.append((company, weeks[start], end - start, int(counts[start:end].sum())))
            columns = zip(*found) if found else ((), (), (), ())
            kinds = pa.string(), pa.date32(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["company", "week_start", "weeks", "adverts"])

    return series.mapInArrow(divide, "company string, week_start date, weeks bigint, adverts bigint")
