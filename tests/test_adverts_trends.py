"""Advert linking and skill pairs against brute-force versions (rows made up for the test)."""

import datetime as dt
import itertools

from hirescope.operators import trends
from hirescope.operators import cleaning as C
from hirescope.plans import reports
from hirescope.schema import RAW_LISTINGS

D0 = dt.datetime(2024, 1, 1, 9)


def _jobs(spark, rows):
    full = [
        (run, seq, title, "Acme", "Dublin", None, summary, None, url, "NetCards", "t", ts)
        for run, seq, title, url, ts, summary in rows
    ]
    return C.clean_listings(spark.createDataFrame(full, RAW_LISTINGS))


def brute_force_adverts(rows):
    """Union-find over every pair of rows (fine for a handful of rows)."""
    ids = [(r[0], r[1]) for r in rows]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        key_a = a[3].split("?")[0] if a[3] else None
        key_b = b[3].split("?")[0] if b[3] else None
        same_key = key_a is not None and key_a == key_b
        near = a[2].strip().title() == b[2].strip().title() and abs(a[4] - b[4]) <= dt.timedelta(days=8)
        if same_key or near:
            ra, rb = find((a[0], a[1])), find((b[0], b[1]))
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(groups[find(i)]) for i in ids}


def test_skill_pairs_match_brute_force(spark, sf0001):
    jobs = reports.jobs(spark, sf0001)
    expected = {}
    for r in jobs.select("skills").collect():
        for a, b in itertools.combinations(sorted(set(r.skills)), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {(r.skill_a, r.skill_b): r.listings for r in trends.skill_cooccurrence(jobs).collect()}
    assert got == expected


def test_employer_resolution_merges_legal_forms(spark):
    from hirescope.operators import companies

    names = ["Corrib Data Ltd.", "Corrib Data", "CORRIB DATA LIMITED", "Silver Insights Ireland", "Silver Insights",
             "Bramble Systems & Co", "Bramble Systems", "Cork Data", "Ireland"]
    df = spark.createDataFrame([(n,) for n in names], "company string")
    keys = {r.company: r.employer_key for r in companies.company_alias_resolution(df).collect()}
    assert keys["Corrib Data Ltd."] == keys["Corrib Data"] == keys["CORRIB DATA LIMITED"] == "corrib data"
    assert keys["Silver Insights Ireland"] == keys["Silver Insights"] == "silver insights"
    assert keys["Bramble Systems & Co"] == keys["Bramble Systems"] == "bramble systems"
    assert keys["Cork Data"] == "cork data"
    assert keys["Ireland"] == "ireland"
