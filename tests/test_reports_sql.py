"""Reports and dashboard sets compared with their DuckDB expected-result SQL on the sf0.01 tables."""

import pytest
from hirescope.operators import cleaning as C
from hirescope.operators import explore as E
from hirescope.plans import reports as R

J = C.with_jobs


def test_laws(spark, sf001):
    total = R.overview(spark, sf001).first()["total_listings"]
    daily = R.daily_trend(spark, sf001).collect()
    assert max(r["cumulative_total"] for r in daily) == total
    assert sum(r["listings"] for r in R.work_model_split(spark, sf001).collect()) == total
    lifetimes = R.advert_lifetimes(spark, sf001)
    assert sum(r["new_adverts"] for r in R.weekly_new_adverts(spark, sf001).collect()) == lifetimes.count()
    for r in R.duplicate_report(spark, sf001).collect():
        assert r.raw_rows == r.redelivered + r.blank_titles + r.duplicates_removed + r.kept
        assert r.kept == 0 or r.collide_after_normalising < r.kept


def test_facet_kpis_equal_filtered_kpis(spark, sf001):
    jobs = R.jobs(spark, sf001)
    cube = {(r.job_type, r.source, r.seniority): tuple(r)[3:] for r in E.facet_kpis(jobs).collect()}
    for selection in [("All", "All", "All"), ("Data Analyst", "All", "Senior"), ("All", "NetCards", "All"),
                      ("Internship / Graduate", "VacancyHub.example", "Junior / Entry")]:
        expected = tuple(E.kpis(E.facet_filter(jobs, *selection)).first())
        assert cube.get(selection, (0, 0, 0, 0, 0)) == expected, selection
