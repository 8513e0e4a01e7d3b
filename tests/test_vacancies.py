"""Recognising adverts of one vacancy in a made-up market with known answers."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from hirescope.operators import vacancies
from test_search_places import DAY, jobs_of

TOOLS = "python sql tableau excel azure aws gcp dbt airflow pandas spark snowflake".split()
FILLER = [f"{a}{b}" for a in "data team client market report project growth value".split() for b in ("", "s", "ing", "ed", "er", "ful", "less", "ly")]


@pytest.fixture(scope="module")
def market():
    """Adverts made up for the test with their vacancy: originals, posted again, on the other board, by an agency.

    Many employers also seek other people for the same title at the same time.
    """
    rng = random.Random(12)
    rows, owner = [], {}

    def text():
        return f"Join us to shape how we use data. You will use {', '.join(rng.sample(TOOLS, 3))}. " + " ".join(rng.choices(FILLER, k=rng.randint(30, 90)))

    def reworded(words, share):
        return " ".join(rng.choice(FILLER) if rng.random() < share else w for w in words.split())

    def add(vacancy, **row):
        url = f"https://board.example/{len(rows)}"
        owner[url] = vacancy
        rows.append({"url": url, "salary_clean": "Not specified", **row})

    for vacancy in range(1500):
        company = f"{rng.choice(['Acorn', 'Birch', 'Cedar', 'Dogwood', 'Elm'])} {rng.choice(['Bank', 'Foods', 'Health', 'Games'])} {vacancy % 40}"
        title = rng.choice(["Data Analyst", "Data Engineer", "Senior Data Analyst", "BI Developer"])
        day = DAY + dt.timedelta(days=rng.randrange(400))
        own = dict(title=title, company=f"{company} Ltd", location=rng.choice(["Dublin 2", "Cork", "Galway", "Ireland"]), summary=text(), scraped_at=day)
        add(vacancy, **own)
        kind = vacancy % 10
        if kind == 0:
            add(vacancy, **{**own, "summary": reworded(own["summary"], 0.1), "scraped_at": day + dt.timedelta(days=30)})
        if kind == 1:
            add(vacancy, **{**own, "company": f"{company} Limited", "source": "VacancyHub.example"})
        if kind == 2:
            add(vacancy, **{**own, "company": "Quick Talent", "title": f"{title} - Hybrid", "summary": "Our client is hiring. " + reworded(own["summary"], 0.05)})
    return rows, owner


def pairs(groups):
    return {(a, b) for own in groups.values() for a in own for b in own if a < b}


def test_precision_and_recall(spark, market):
    rows, owner = market
    found, truth = defaultdict(list), defaultdict(list)
    result = vacancies.same_vacancy(jobs_of(spark, rows)).collect()
    assert len(result) == len(rows)
    for r in result:
        found[r.vacancy_url].append(r.advert_url)
        truth[owner[r.advert_url]].append(r.advert_url)
    assert all(min(own) == url for url, own in found.items())
    assert all(r.adverts == len(found[r.vacancy_url]) for r in result)
    found, truth = pairs(found), pairs(truth)
    right = len(found & truth)
    print(right, len(found), len(truth))
    assert right >= 0.95 * len(found) and right >= 0.9 * len(truth)


def test_nothing_to_compare(spark):
    assert vacancies.same_vacancy(jobs_of(spark, [])).count() == 0
    one = vacancies.same_vacancy(jobs_of(spark, [{"url": "/1"}, {"url": None}])).collect()
    assert [(r.advert_url, r.vacancy_url, r.adverts) for r in one] == [("/1", "/1", 1)]


def test_texts_are_hashed_once(spark):
    found = vacancies.profiles(jobs_of(spark, [{"url": "/1"}]))
    assert "transform(" not in found._jdf.queryExecution().optimizedPlan().toString()
