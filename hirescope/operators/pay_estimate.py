"""Estimated yearly pay, with a range, for adverts that state none.

A regression on job type, seniority and place is fitted to the adverts that state their pay. The range is
calibrated on adverts that the regression hasn't seen: it is as wide as their pay turned out to differ.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope.operators import adverts as AD
from hirescope.operators import pay as P

#: What the regression looks at: a few hundred combinations at most.
KNOWN = ["job_type", "seniority", "place"]
#: Share of the adverts with pay whose pay is not used.
HELD_OUT = 0.25
#: Share of adverts that a range is made to hold: four in five are promised, and new adverts vary a little more.
COVERED = 0.84
#: Adverts' worth of belief that a job type, seniority or place makes no difference.
RESTRAINT = 30.0
_PARTS = 1_000_000


def fit_effects(cells: list[tuple], counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The expected logarithm of pay in each of ``cells``, by ridge regression on their ``counts`` and ``means``."""
    names = sorted({(i, value) for cell in cells for i, value in enumerate(cell)}, key=str)
    columns = {name: k for k, name in enumerate(names)}
    design = np.zeros((len(cells), len(names)))
    for row, cell in enumerate(cells):
        design[row, [columns[i, value] for i, value in enumerate(cell)]] = 1
    usual = (counts * means).sum() / counts.sum()
    weighted = design * counts[:, None]
    effects = np.linalg.solve(design.T @ weighted + RESTRAINT * np.eye(len(names)), weighted.T @ np.where(counts > 0, means - usual, 0))
    return usual + design @ effects


def pay_estimate(jobs: DataFrame) -> DataFrame:
    """``advert_url``, ``pay``, ``estimate``, ``low``, ``high`` and ``held_out`` for each advert, in euro a year.

    ``pay`` is the middle of the yearly pay that the latest sighting states in euro. ``low`` to ``high``
    should hold the pay of four adverts in five. ``held_out`` marks a quarter of the adverts with pay, chosen
    by their link, whose pay is not used, so that the estimates can be judged by them. Without an advert to
    learn from, there are no estimates.
    """
    latest = AD.latest_sightings(jobs, "job_type", "seniority", "location", "salary_clean")
    yearly = (F.col("currency") == "EUR") & (F.col("period") == "year")
    middle = (F.col("salary_min") + F.col("salary_max")) / 2
    adverts = P.parse_salary(latest).select(
        "advert_url", "job_type", "seniority", HF.city_bucket_detailed("location").alias("place"), F.when(yearly & (middle > 0), middle).alias("pay"),
        (F.pmod(F.xxhash64("advert_url"), F.lit(_PARTS)) / _PARTS).alias("draw"),
    ).checkpoint()
    paid = adverts.where("pay is not null")
    border = paid.agg(F.percentile("draw", F.lit(HELD_OUT))).first()[0]
    held_out = F.col("pay").isNotNull() & (F.col("draw") <= F.lit(border))
    known = paid.where(F.col("draw") > F.lit(border))

    # Whole numbers add up alike in any order, so the same input gives the same estimates.
    fold = F.pmod(F.xxhash64(F.lit("fold"), "advert_url"), F.lit(2)).alias("fold")
    sums = known.groupBy(*KNOWN, fold).agg(F.count("*").alias("n"), F.sum(F.round(F.log("pay") * _PARTS).cast("long")).alias("total")).collect()
    if not sums:
        none = (F.lit(None).cast("double").alias(c) for c in ("estimate", "low", "high"))
        return adverts.select("advert_url", "pay", *none, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    cells = sorted({tuple(r) for r in adverts.select(*KNOWN).distinct().collect()}, key=str)
    counts, totals = np.zeros((2, len(cells))), np.zeros((2, len(cells)))
    place = {cell: i for i, cell in enumerate(cells)}
    for row in sums:
        counts[row.fold, place[tuple(row[c] for c in KNOWN)]] = row.n
        totals[row.fold, place[tuple(row[c] for c in KNOWN)]] = row.total / _PARTS

    def fitted(n: np.ndarray, total: np.ndarray) -> np.ndarray:
        return fit_effects(cells, n, total / np.maximum(n, 1)) if n.any() else fitted(counts.sum(axis=0), totals.sum(axis=0))

    # Each half of the adverts is judged by what the other half taught.
    by_other = [fitted(counts[1 - i], totals[1 - i]) for i in (0, 1)]
    whole = fitted(counts.sum(axis=0), totals.sum(axis=0))
    rows = [(*cell, *map(float, np.exp([whole[i], by_other[0][i], by_other[1][i]]))) for i, cell in enumerate(cells)]
    table = F.broadcast(jobs.sparkSession.createDataFrame(rows, "job_type string, seniority string, place string, usual double, one double, two double"))
    judged = known.withColumn("fold", fold).join(table, KNOWN)
    ratio = F.col("pay") / F.when(F.col("fold") == 0, F.col("one")).otherwise(F.col("two"))
    ends = [(1 - COVERED) / 2, 0.5, (1 + COVERED) / 2]
    low, middle, high = judged.agg(F.percentile(ratio, F.array(*map(F.lit, ends)))).first()[0]
    return adverts.join(table, KNOWN).select(
        "advert_url", "pay", *(F.round(F.col("usual") * x, 2).alias(c) for c, x in (("estimate", middle), ("low", low), ("high", high))),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
