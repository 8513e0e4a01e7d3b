"""Cleaning checked against a plain-Python implementation of the same rules, and edge cases."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from hirescope.operators import cleaning as C
from hirescope.plans import reports
from hirescope.schema import RAW_LISTINGS
from hirescope.sources import tables


def python_clean(rows):
    """The cleaning rules written directly in Python, row by row."""
    by_key = {}
    for r in rows:
        by_key[(r["run_id"], r["seq"])] = dict(r)
    ordered = sorted(by_key.values(), key=lambda r: (r["run_id"], r["seq"]))
    kept = [r for r in ordered if r["title"] is not None and r["title"].strip() != ""]
    for r in kept:
        if r["company"] is None:
            r["company"] = "Not specified"
    first = {}
    for r in kept:
        first.setdefault((r["run_id"], r["title"], r["company"]), r)
    out = {}
    for r in first.values():
        title = r["title"].strip().title()
        out[(r["run_id"], r["seq"])] = (
            title,
            r["company"].strip().title(),
            (r["location"] if r["location"] is not None else "Ireland").strip(),
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_listings_matches_python(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = python_clean(pq.read_table(os.path.join(path, "raw_listings.parquet")).to_pylist())
    got = {
        (r.run_id, r.seq): (r.title, r.company, r.location)
        for r in reports.jobs(spark, path).select("run_id", "seq", "title", "company", "location").collect()
    }
    assert got == expected


def _raw(spark, rows):
    base = dict(location=None, salary=None, summary=None, posted=None, url=None, source="NetCards", search_term="t")
    full = []
    for r in rows:
        d = dict(base, **r)
        d.setdefault("scraped_at", dt.datetime(2024, 1, 1, 9))
        full.append(tuple(d.get(c) for c in RAW_LISTINGS.fieldNames()))
    return spark.createDataFrame(full, RAW_LISTINGS)


def test_skills_of_cleaned_rows(spark):
    summaries = {
        "Spark, SQL and Python; SQL again": "python, sql, spark",
        "MySQL, PySpark, T-SQL": "sql",
        "machine-learning with scikit-learn": "scikit-learn",
        "Power BI/Excel": "power bi, excel",
        "": "",
        None: "",
    }
    raw = _raw(spark, [dict(run_id=1, seq=i, title=f"t{i}", summary=text) for i, text in enumerate(summaries)])
    found = C.clean_listings(raw).orderBy("seq").collect()
    assert [r.skills_mentioned for r in found] == list(summaries.values())


def test_dedupe_before_normalising(spark):
    raw = _raw(
        spark,
        [
            dict(run_id=1, seq=1, title="analyst", company="Acme"),
            dict(run_id=1, seq=2, title="Analyst", company="Acme"),
            dict(run_id=1, seq=3, title="analyst", company="Acme"),
            dict(run_id=2, seq=1, title="analyst", company="Acme"),
            dict(run_id=1, seq=4, title="x", company=None),
            dict(run_id=1, seq=5, title="x", company="Not specified"),
            dict(run_id=1, seq=6, title="   ", company="Acme"),
            dict(run_id=1, seq=7, title=None, company="Acme"),
            dict(run_id=1, seq=1, title="analyst", company="Acme"),
        ],
    )
    got = sorted((r.run_id, r.seq, r.title, r.company) for r in C.clean_listings(raw).collect())
    assert got == [
        (1, 1, "Analyst", "Acme"),
        (1, 2, "Analyst", "Acme"),
        (1, 4, "X", "Not Specified"),
        (2, 1, "Analyst", "Acme"),
    ]


def test_fill_defaults_keeps_empty_strings(spark):
    raw = _raw(spark, [dict(run_id=1, seq=1, title="a", company="", location=""), dict(run_id=1, seq=2, title="b")])
    got = sorted((r.company, r.location) for r in C.fill_defaults(raw).collect())
    assert got == [("", ""), ("Not specified", "Ireland")]


def test_empty_input_gives_no_rows(spark):
    assert C.clean_listings(spark.createDataFrame([], RAW_LISTINGS)).count() == 0


def test_normalising_twice_changes_nothing(spark, sf001):
    cols = ["run_id", "seq", "title", "company", "location"]
    once = C.normalize_text(C.distinct_raw(tables.raw_listings(spark, sf001))).select(*cols)
    twice = C.normalize_text(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
