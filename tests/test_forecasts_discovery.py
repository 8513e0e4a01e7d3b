"""Forecasts, pay estimates, missed runs, new skills and hidden roles on made-up data with known answers."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from hirescope.operators import forecast, pay_estimate
from hirescope.schema import CRAWL_RUNS
from hirescope.sources import storage as S
from hirescope.streaming import missed_runs
from test_search_places import DAY, jobs_of

MONDAY = dt.datetime(2024, 1, 1)
WEEK = dt.timedelta(days=7)


def test_forecast_beats_last_week_on_seasonal_listings():
    rng = np.random.default_rng(2)
    days = MONDAY.toordinal() + 7 * np.arange(160)
    for level in (5, 60):
        season = 1 + 0.5 * np.sin(2 * np.pi * days / 365)
        listings = rng.poisson(level * season).astype(float)
        found, ahead = forecast.forecast_series(days, listings)
        late = listings[forecast.HISTORY_WEEKS :]
        assert np.abs(found - late).mean() <= 0.9 * np.abs(listings[forecast.HISTORY_WEEKS - 1 : -1] - late).mean()
        assert len(ahead) == 4 and (ahead >= 0).all()
        # Later listings never change a forecast.
        changed = np.where(np.arange(160) < 100, listings, 0)
        assert (forecast.forecast_series(days, changed)[0][: 101 - 52] == found[: 101 - 52]).all()


def test_forecast_rows(spark):
    weeks = [w for w in range(60) if w != 7]  # one week was not collected
    rows = [{"job_type": t, "scraped_at": MONDAY + w * WEEK, "title": t} for w in weeks for t in ["Other"] * 3 + ["Data Analyst"] * (w % 2)]
    found = forecast.demand_forecast(jobs_of(spark, rows)).collect()
    assert {r.job_type for r in found} == {"Other", "Data Analyst"} and len(found) == 2 * (59 - 52 + 4)
    other = sorted((r.week_start, r.listings) for r in found if r.job_type == "Other")
    assert other == [((MONDAY + w * WEEK).date(), 3 if w < 60 else None) for w in range(53, 64)]
    assert {r.listings for r in found if r.job_type == "Data Analyst"} == {0, 1, None}
    assert all(r.forecast == pytest.approx(3) for r in found if r.job_type == "Other")
    assert forecast.demand_forecast(jobs_of(spark, [])).count() == 0


def test_pay_ranges_hold_the_promised_share(spark):
    rng = random.Random(3)
    usual = {"Junior / Entry": 35, "Mid-Level": 55, "Senior": 85}
    rows = []
    for i in range(3000):
        seniority = rng.choice(list(usual))
        pay = round(usual[seniority] * math.exp(rng.gauss(0, 0.1)))
        salary = f"€{pay}k" if i % 3 else "Not specified"
        rows.append({"url": f"/{i}", "job_type": "Other", "seniority": seniority, "location": "Cork", "salary_clean": salary})
    jobs = jobs_of(spark, rows)
    found = pay_estimate.pay_estimate(jobs).toPandas()
    paid = found[found["pay"].notna()]
    held, known = paid[paid["held_out"]], paid[~paid["held_out"]]
    assert len(found) == 3000 and not found[found["pay"].isna()]["held_out"].any() and len(held) >= len(paid) / 5
    assert 0.77 <= held["pay"].between(held["low"], held["high"]).mean() <= 0.9
    assert (held["estimate"] - held["pay"]).abs().mean() <= 0.5 * (held["pay"] - known["pay"].median()).abs().mean()
    assert (found["low"] <= found["estimate"]).all() and (found["estimate"] <= found["high"]).all()
    again = pay_estimate.pay_estimate(jobs.repartition(13)).toPandas()
    assert found.sort_values("advert_url").reset_index(drop=True).equals(again.sort_values("advert_url").reset_index(drop=True))


def test_no_pay_no_estimate(spark):
    found = pay_estimate.pay_estimate(jobs_of(spark, [{"url": "/1", "salary_clean": "Not specified"}])).collect()
    assert [tuple(r) for r in found] == [("/1", None, None, None, None, False)]


def missed(runs):
    """Warnings worked out from all runs at once."""
    end, found = max(landed for *_, landed in runs), set()
    for collector in {c for c, *_ in runs}:
        own = sorted((landed, i, started) for i, (c, started, landed) in enumerate(runs) if c == collector)
        monday = own[0][2] - dt.timedelta(days=own[0][2].weekday(), hours=own[0][2].hour) + WEEK
        while monday + WEEK <= end:
            if not any(monday <= started < monday + WEEK and landed < monday + WEEK for landed, _, started in own):
                found.add((collector, monday.date()))
            monday += WEEK
    return found


def test_missed_runs_are_reported_once(spark):
    rng = random.Random(8)
    runs = []
    for collector, weeks in {"steady": range(12), "skips": [0, 1, 3, 4, 5, 8, 9, 10, 11], "stops": range(4), "new": [7, 8, 9, 10, 11]}.items():
        for w in weeks:
            start = MONDAY + w * WEEK + dt.timedelta(hours=9)
            late = rng.choice([0, 0, 0, 8]) if collector == "skips" else 0
            runs.append((collector, start, start + dt.timedelta(days=late, hours=2)))
    runs.append(("edge", MONDAY + dt.timedelta(hours=1), MONDAY + dt.timedelta(hours=3)))
    runs.append(("edge", MONDAY + WEEK, MONDAY + 2 * WEEK))  # lands just when its week is over
    runs.append(("last", MONDAY + 12 * WEEK, MONDAY + 13 * WEEK))  # ends a week at this very moment
    runs.sort(key=lambda r: r[2])
    results = []
    for cuts in ([len(runs)], [5, 6, 17, 18, 30, len(runs)]):
        base, start = S.fresh_folder(spark, "test-missed"), 0
        paths = f"{base}/landing", f"{base}/warnings", f"{base}/checkpoint"
        for cut in cuts:  # each call is a restart of the stream
            rows = [(i, c, "html", started, None, landed, []) for i, (c, started, landed) in enumerate(runs)][start:cut]
            spark.createDataFrame(rows, CRAWL_RUNS).write.mode("append").parquet(paths[0])
            found = [tuple(r) for r in missed_runs.stream_missed_runs(spark, *paths).collect()]
            assert len(found) == len(set(found)) and set(found) == missed(runs[:cut])
            start = cut
        results.append(sorted(found))
    assert results[0] == results[1] and ("skips", dt.date(2024, 1, 15)) in results[0] and not [r for r in results[0] if r[0] == "steady" and r[1] < dt.date(2024, 3, 25)]
