"""Approximate reports stay inside their error bounds; cleaning stays exact under a hot key."""

import datetime as dt

from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope.operators import approx, cleaning
from hirescope.plans import reports
from hirescope.schema import RAW_LISTINGS


def test_approximate_reports_within_bounds(spark, sf001):
    jobs = reports.jobs(spark, sf001)
    exact = reports.overview(spark, sf001).first()
    est = approx.approx_overview(jobs).first()
    assert est.total_listings == exact.total_listings
    assert (est.first_scraped, est.last_scraped) == (exact.first_scraped, exact.last_scraped)
    for c in ("unique_companies", "unique_job_titles"):
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]

    weekly_exact = {
        r.week_start: (r.listings, r.companies)
        for r in jobs.groupBy(HF.week_start("scraped_at").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("company").alias("companies"))
        .collect()
    }
    for r in approx.approx_weekly_companies(jobs).collect():
        listings, companies = weekly_exact[r.week_start]
        assert r.listings == listings and abs(r.companies - companies) <= 0.05 * companies

    n = exact.total_listings
    true = {r.company: r.open_roles for r in jobs.groupBy("company").agg(F.count(F.lit(1)).alias("open_roles")).collect()}
    twentieth = sorted(true.values(), reverse=True)[19]
    top = {r.company: r.open_roles for r in approx.approx_top_companies(jobs).collect()}
    assert len(top) <= 20
    for company, estimate in top.items():
        assert abs(estimate - true[company]) <= 0.005 * n
        assert true[company] >= twentieth - 0.01 * n
    for company, count in true.items():
        if count > twentieth + 0.01 * n:
            assert company in top


def test_hot_group_dedupes_exactly(spark):
    # Made-up rows: one (run, title, company) holds most of the input, re-delivered twice over.
    t0 = dt.datetime(2024, 1, 1)
    hot = [(1, seq, "Data Analyst", "Hot Agency", None, None, None, None, None, "NetCards", "t", t0)
           for seq in range(1000, 4000)]
    others = [(1, seq, f"Role {seq}", "Other Co", None, None, None, None, None, "NetCards", "t", t0)
              for seq in range(1, 500)]
    raw = spark.createDataFrame(hot + hot + others, RAW_LISTINGS).repartition(8)
    out = cleaning.clean_listings(raw)
    got = out.filter(F.col("company") == "Hot Agency").select("seq").collect()
    assert [r.seq for r in got] == [1000]
    assert out.count() == 1 + 499
