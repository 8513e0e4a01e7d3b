"""Pay parsing, skill order, rule audit and outages, against hand-worked rows and plain Python."""

from collections import Counter

import pytest

from hirescope import rules
from hirescope.operators import explore, insights, pay, quality
from hirescope.plans import reports
from hirescope.schema import CRAWL_RUNS, HISTORY, LISTING_PAGES, RAW_LISTINGS

SALARIES = [
    ("€40,000 - €50,000", 40000, 50000, "EUR", "year"),
    ("£400 per day", 400, 400, "GBP", "day"),
    ("Up to €90,000 + bonus", None, 90000, "EUR", "year"),
    ("60k", 60000, 60000, None, "year"),
    ("40 - 50k", 40000, 50000, None, "year"),
    ("50K to 40K", 40000, 50000, None, "year"),
    ("5 days a week, 45.5k €", 45500, 45500, "EUR", "week"),
    ("35 hours, € 30 / hour", 30, 30, "EUR", "hour"),
    ("2 roles: 38000–41000 per annum", 38000, 41000, None, "year"),
    ("12 € 20", 20, 20, "EUR", "year"),
    ("25 per yearly review", None, None, None, None),
    ("Competitive package", None, None, None, None),
]


@pytest.mark.parametrize("text,low,high,currency,period", SALARIES)
def test_salary_text(spark, text, low, high, currency, period):
    row = pay.parse_salary(spark.createDataFrame([(text,)], "salary_clean string")).first()
    assert tuple(row)[1:] == (low, high, currency, period)


def test_benchmark_takes_the_latest_sighting(spark):
    def seen(url, day, salary):
        return {"run_id": day, "seq": 1, "url": url, "source": "NetCards", "job_type": "Other", "seniority": "Senior",
                "salary_clean": salary, "day": f"2024-01-{day:02}"}

    rows = [seen("a", 1, "€10,000"), seen("a?x=1", 2, "€40,000"), seen("b", 1, "€50,000 - €70,000"), seen("c", 3, "£90,000"),
            seen("d", 3, "€300 per day"), seen(None, 3, "€1,000,000")]
    jobs = spark.createDataFrame(rows).selectExpr("*", "cast(day as timestamp_ntz) as scraped_at")
    assert [tuple(r) for r in pay.salary_benchmark(jobs).collect()] == [("Other", "Senior", 2, 45000.0, 50000.0, 55000.0)]


def test_learning_path_equals_greedy_search(spark, sf001):
    sets = [set(r.skills) for r in reports.jobs(spark, sf001).select("skills").collect() if r.skills]
    known, expected = set(), []
    for _ in rules.SKILLS:
        opened = {s: sum(wanted <= known | {s} for wanted in sets) for s in rules.SKILLS if s not in known}
        best = max(opened, key=opened.get)
        known.add(best)
        expected.append((best, opened[best]))
    found = reports.learning_path(spark, sf001).orderBy("step").collect()
    assert [(r.skill, r.open_listings) for r in found] == expected
    assert found[-1].open_pct == 100


def test_learning_path_without_listings(spark):
    found = insights.learning_path(spark.createDataFrame([], "skills array<string>"), ["b", "a"]).collect()
    assert [tuple(r) for r in found] == [(1, "b", 0, 0, None), (2, "a", 0, 0, None)]


def test_rule_audit(spark, sf001):
    jobs = spark.createDataFrame(
        [(1, 1, "Senior Data Analyst", "Data Analyst", "Senior"), (1, 2, "Internal Analyst", "Internship / Graduate", "Junior / Entry"),
         (1, 3, "Chef", "Other", "Mid-Level")], "run_id long, seq long, title string, job_type string, seniority string")
    reviews = spark.createDataFrame(
        [(1, 2, "Other", None), (1, 2, "Internship / Graduate", "Junior / Entry"), (9, 9, "Other", "Senior")],
        "run_id long, seq long, job_type_label string, seniority_label string")
    assert {tuple(r) for r in insights.keyword_rule_audit(jobs, reviews).collect()} == {
        ("job_type", "analyst", "Data Analyst", 1, 0, 0), ("job_type", "intern", "Internship / Graduate", 1, 2, 1),
        ("job_type", "", "Other", 1, 0, 0), ("seniority", "senior", "Senior", 1, 0, 0),
        ("seniority", "intern", "Junior / Entry", 1, 1, 1), ("seniority", "", "Mid-Level", 1, 0, 0)}
    totals = Counter()
    for row in reports.keyword_rule_audit(spark, sf001).collect():
        totals[row.rule_set] += row.listings
    assert set(totals.values()) == {reports.jobs(spark, sf001).count()}


def test_outages(spark):
    started = [f"2024-01-{day:02}" for day in range(1, 6)]
    runs = spark.createDataFrame(
        [{"run_id": i, "collector": "c", "capture": "records", "day": day, "search_terms": ["x", "x", None] if i != 2 else ["y"]}
         for i, day in enumerate(started)],
        "run_id long, collector string, capture string, day string, search_terms array<string>",
    ).selectExpr("*", "cast(day as timestamp_ntz) as started_at")
    assert {"run_id", "capture", "search_terms"} <= set(CRAWL_RUNS.fieldNames())
    cards = spark.createDataFrame([(0, rules.BOARD_A, "x"), (4, rules.BOARD_A, "x"), (2, rules.BOARD_B, "y")],
                                  "run_id long, source string, search_term string")
    raw = spark.createDataFrame([], RAW_LISTINGS).unionByName(cards, allowMissingColumns=True)
    found = quality.collection_outages(runs, raw, spark.createDataFrame([], LISTING_PAGES)).collect()
    assert {tuple(r) for r in found} == {
        ("c", rules.BOARD_A, "x", 1, 3, 2, False), ("c", rules.BOARD_B, "x", 0, 4, 4, True), ("c", rules.BOARD_A, "y", 2, 2, 1, True)}


def test_dashboard_page_equals_its_panels(spark, sf001):
    filtered = explore.facet_filter(reports.jobs(spark, sf001), source=rules.BOARD_B, seniority="Senior")
    page = {}
    for row in reports.dashboard_page(spark, sf001).collect():
        page.setdefault(row.panel, {})[row.label] = row.value
    assert page["kpis"] == explore.kpis(filtered).first().asDict()
    for name in ("job_type_counts", "company_counts", "skill_counts", "city_counts", "source_counts"):
        assert page[name] == {r[0]: r[1] for r in getattr(explore, name)(filtered).collect()}


def test_queries_without_history(spark, tmp_path):
    found = reports.query_listings(spark, "SELECT * FROM jobs", str(tmp_path / "none"), str(tmp_path / "neither"))
    assert found.columns == HISTORY.fieldNames() and found.count() == 0
