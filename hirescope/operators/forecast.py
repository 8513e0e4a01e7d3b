"""How many listings to expect per job type in the coming weeks, with past forecasts beside what came.

Each job type's weeks are forecast by exponential smoothing, with and without a factor for the season that
last year's same weeks showed. For every week, the variants are averaged, those that were closest in the
weeks before it with the most weight.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import functions as HF

#: Collected weeks before the first forecast, and calendar weeks forecast after the last.
HISTORY_WEEKS, COMING_WEEKS = 52, 4
SMOOTHING = (0.05, 0.1, 0.2, 0.4, 0.8)
#: How much of last year's seasonal deviation is expected again.
SEASON_SHARES = (0.0, 0.5, 1.0)
#: Weeks after which an error counts half in weighing the variants, and how fast weight falls with error.
ERROR_HALF_LIFE, STRICTNESS = 26, 8
_YEAR = 364


def _season(days: np.ndarray, listings: np.ndarray, target: int) -> float:
    """How the weeks around a year before day ``target`` compared with the half year around them."""
    before = days < min(target, target - _YEAR + 190)
    near = np.abs(days - (target - _YEAR)) <= 21
    around = np.abs(days - (target - _YEAR)) <= 182
    usual = listings[before & around].mean() if (before & around).any() else 0.0
    return float(np.clip(listings[near].mean() / usual, 0.2, 5.0)) if near.any() and usual > 0 else 1.0


def _mix(expected: np.ndarray, errors: np.ndarray) -> float:
    """The mean of what the variants expect; twice the error means a small fraction of the weight."""
    weights = ((errors.min() + 1e-9) / (errors + 1e-9)) ** STRICTNESS
    return float(expected @ weights / weights.sum())


def forecast_series(days: np.ndarray, listings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts for the weeks that begin on ``days`` from number HISTORY_WEEKS on, and for the coming ones.

    A week's forecast uses only the ``listings`` of weeks before it.
    """
    coming = days[-1] + 7 * np.arange(1, COMING_WEEKS + 1)
    variants = [(s, share) for s in SMOOTHING for share in SEASON_SHARES]
    speed, share = (np.array(c) for c in zip(*variants))
    level, errors, found = np.full(len(variants), float(listings[0])), np.zeros(len(variants)), []
    for i in range(1, len(days)):
        season = _season(days[:i], listings[:i], int(days[i])) ** share
        expected = level * season
        if i >= HISTORY_WEEKS:
            found.append(_mix(expected, errors))
        errors = errors * 0.5 ** (1 / ERROR_HALF_LIFE) + np.abs(expected - listings[i])
        level += speed * (listings[i] / season - level)
    ahead = [_mix(level * _season(days, listings, int(day)) ** share, errors) for day in coming]
    return np.array(found), np.array(ahead)


def demand_forecast(jobs: DataFrame) -> DataFrame:
    """``job_type``, ``week_start``, ``listings`` and ``forecast`` from the 53rd collected week on.

    Weeks without any listing were not collected and are left out. The four calendar weeks after the last
    one have no ``listings`` yet. A forecast is made only from earlier weeks and is never negative.
    """
    counts = jobs.groupBy("job_type", HF.week_start("scraped_at").alias("week")).agg(F.count("*").alias("n"))
    weeks = [r[0] for r in counts.select("week").distinct().orderBy("week").collect()]

    def forecast(own: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(own["week"], own["n"]))
        listings = np.array([known.get(w, 0) for w in weeks], dtype=float)
        past, ahead = forecast_series(np.array([w.toordinal() for w in weeks]), listings)
        late = weeks[HISTORY_WEEKS:]
        coming = [weeks[-1] + dt.timedelta(days=7 * (i + 1)) for i in range(COMING_WEEKS)]
        came = pd.array([*listings[HISTORY_WEEKS:].astype(int), *[None] * COMING_WEEKS], dtype="Int64")
        return pd.DataFrame({"job_type": own["job_type"].iloc[0], "week_start": [*late, *coming], "listings": came, "forecast": [*past, *ahead]})

    # One row for each week of a job type.
    return counts.groupBy("job_type").applyInPandas(forecast, "job_type string, week_start date, listings bigint, forecast double")
