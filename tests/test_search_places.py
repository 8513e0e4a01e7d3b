"""Posting dates, place names, ranked search and hiring shifts against hand-worked rows and brute force."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.operators import places, posting, search, shifts
from hirescope.schema import JOBS
from hirescope.sources import storage as S

DAY = dt.datetime(2024, 3, 15, 10, 30)


def jobs_of(spark, rows):
    """Cleaned listings made up for the test, from dictionaries of some columns."""
    filled = [{"run_id": 1, "seq": i, "source": "NetCards", "scraped_at": DAY, "skills": [], **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(c) for c in JOBS.fieldNames()) for row in filled], JOBS)


def test_posting_date_texts(spark):
    day = dt.date
    expected = {
        None: (None, day(2024, 3, 15)), "soon": (None, day(2024, 3, 15)), "today": (day(2024, 3, 15),) * 2, " Just  POSTED": (day(2024, 3, 15),) * 2,
        "Yesterday": (day(2024, 3, 14),) * 2, "3 days ago": (day(2024, 3, 11), day(2024, 3, 12)), "1 week ago": (day(2024, 3, 1), day(2024, 3, 8)),
        "11 hours ago": (day(2024, 3, 14), day(2024, 3, 14)), "10 hour ago": (day(2024, 3, 14), day(2024, 3, 15)),
        "30+ days ago": (None, day(2024, 2, 14)), "2 months ago": (day(2023, 12, 16), day(2024, 1, 15)), "12345 days ago": (None, day(2024, 3, 15)),
        "2024-02-29T08:00": (day(2024, 2, 29),) * 2, "2024-02-30": (None, day(2024, 3, 15)), "2024-03-16": (None, None),
    }
    jobs = jobs_of(spark, [{"url": f"/{i}", "posted": text} for i, text in enumerate(expected)])
    found = {r.advert_url: (r.posted_from, r.posted_to, r.conflict) for r in posting.posting_dates(jobs).collect()}
    assert found == {f"/{i}": (*dates, text == "2024-03-16") for i, (text, dates) in enumerate(expected.items())}


def test_later_sightings_narrow_the_posting_date(spark):
    week = dt.timedelta(days=7)
    rows = [("a", "3 days ago", DAY), ("a", "1 week ago", DAY + week), ("b", "today", DAY), ("b", "today", DAY + week), ("c", None, DAY)]
    found = posting.posting_dates(jobs_of(spark, [{"url": u, "posted": p, "scraped_at": t} for u, p, t in rows])).collect()
    # Advert a: 11 or 12 March by its first sighting, 8 to 15 March by its second.
    assert {tuple(r) for r in found} == {
        ("a", dt.date(2024, 3, 11), dt.date(2024, 3, 12), False), ("b", None, None, True), ("c", None, dt.date(2024, 3, 15), False),
    }


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_places_equal_edit_distance_by_brute_force(spark):
    rng = random.Random(4)
    texts = ["Dubln 2", "Shannon, Co. Clare", "Remote work", "", "DÚN LAOGHAIRE", "Dublinn/Corkk", "x Galwya y", "cork galway"]
    for _ in range(400):
        word = list(rng.choice(places.COUNTIES))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choices("abdeltÉ", k=rng.randint(0, 1))
            word = word or ["x"]
        texts.append("".join(word) + rng.choice(["", " 4", ", Ireland"]))
    listed = [*places.COUNTIES, "Dublina", "New York"]
    expected = {}
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        exact = [p for p in listed if p.lower() in words]
        near = [p for p in listed if len(p) >= 6 and any(edits(w, p.lower()) == 1 for w in words)]
        expected[text] = next(iter(exact + near), None)
    found = places.place_names(jobs_of(spark, [{"location": t} for t in texts]), listed).collect()
    assert {r.location: r.place for r in found} == expected
    assert expected["Dubln 2"] == "Dublin" and expected["Shannon, Co. Clare"] == "Clare" and expected["Remote work"] is None
    assert sum(r.listings for r in found) == len(texts)


def bm25(texts, query):
    split = {u: "".join(c if c.isalnum() else " " for c in " ".join(t).lower()).split() for u, t in texts.items()}
    mean = sum(map(len, split.values())) / len(split)
    scores = {}
    for word in set(query.lower().split()):
        holders = [u for u in split if word in split[u]]
        for u in holders:
            f, rarity = split[u].count(word), math.log(1 + (len(split) - len(holders) + 0.5) / (len(holders) + 0.5))
            scores[u] = scores.get(u, 0) + rarity * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(split[u]) / mean))
    return scores


def test_search_equals_brute_force_after_every_run(spark):
    rng = random.Random(5)
    index, latest = S.fresh_folder(spark, "test-index"), {}
    words = ["Data", "senior", "C++", "Python,", "python", "Zürich", "2", "analyst"]
    for run in (1, 3, 2):
        rows = []
        for advert in rng.sample(range(30), 20):
            text = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(4)]
            time = DAY + dt.timedelta(days=run)
            rows.append({"run_id": run, "url": f"/{advert}", "scraped_at": time, **dict(zip(search.SEARCHED, text))})
            latest[f"/{advert}"] = max(latest.get(f"/{advert}", (DAY, [])), (time, text))
        for _ in range(1 + (run == 3)):  # adding a run again changes nothing
            search.add_runs(jobs_of(spark, rows), index)
        found = search.search(spark, index, "senior PYTHON c senior").collect()
        expected = bm25({u: t for u, (_, t) in latest.items()}, "senior PYTHON c")
        assert {r.advert_url: r.score for r in found} == pytest.approx(expected)
        assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
        assert all(r.title == latest[r.advert_url][1][0] for r in found)
    assert search.search(spark, index, "--").count() == search.search(spark, index, "nowhere").count() == 0


def test_an_update_writes_one_partition_and_replaces_its_runs(spark):
    index = S.fresh_folder(spark, "test-index")
    search.add_runs(jobs_of(spark, [{"run_id": i, "url": f"/{i}", "title": "python"} for i in range(20)]), index)
    search.add_runs(jobs_of(spark, [{"run_id": 3, "url": "", "title": "python"}, {"run_id": 4, "url": "/new", "title": "python"}]), index)
    found = {r.advert_url.rsplit("/", 1)[1] for r in search.search(spark, index, "python").collect()}
    assert found == {str(i) for i in range(20) if i not in (3, 4)} | {"new"}
    assert sorted(S._list_dirs(spark, f"{index}/adverts")) == ["added=1", "added=2"]


def test_search_reads_only_its_words(spark):
    index = S.fresh_folder(spark, "test-index")
    assert search.search(spark, index, "python").count() == 0
    search.add_runs(jobs_of(spark, [{"url": "/1", "title": " ".join(f"word{i}" for i in range(300))}]), index)
    plan = search.search(spark, index, "word7")._jdf.queryExecution().executedPlan().toString()
    assert any("word_group" in part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:])
    files = search._stored(spark, f"{index}/postings", search.POSTINGS).where(search._word_group(F.lit("word7")) == F.col("word_group"))
    assert 0 < files.count() < 50


def test_best_periods_equal_all_divisions():
    rng = np.random.default_rng(6)
    for _ in range(150):
        counts = rng.poisson(rng.choice([0, 1, 6], size=rng.integers(1, 10)))
        n = len(counts)
        best = None
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            starts = [0, *cuts]
            sizes = [(int(counts[a:b].sum()), b - a) for a, b in zip(starts, [*cuts, n])]
            value = sum((s * math.log(s / w) if s else 0) - 2 for s, w in sizes)
            if best is None or value > best[0] + 1e-9 or (abs(value - best[0]) <= 1e-9 and (len(starts), starts) < (len(best[1]), best[1])):
                best = value, starts
        assert shifts.best_periods(counts, 2.0) == best[1]


def test_planted_shift_is_found(spark):
    rng = random.Random(7)
    rows = []
    for week in range(40):
        for company, rate in (("Grows", 2 if week < 23 else 9), ("Steady", 5)):
            rows += [{"company": company, "url": f"/{company}/{week}/{i}", "scraped_at": DAY + dt.timedelta(days=7 * week)} for i in range(rate + rng.randint(-1, 1))]
    rows += [{**row, "scraped_at": row["scraped_at"] + dt.timedelta(days=7)} for row in rows if row["scraped_at"] < DAY + dt.timedelta(days=250)]
    found = {}
    for r in shifts.hiring_shifts(jobs_of(spark, rows)).orderBy("week_start").collect():
        found.setdefault(r.company, []).append((r.week_start, r.weeks))
    monday = dt.date(2024, 3, 11)
    assert found == {"Grows": [(monday, 23), (monday + dt.timedelta(days=7 * 23), 17)], "Steady": [(monday, 40)]}
    assert shifts.hiring_shifts(jobs_of(spark, [])).count() == 0
