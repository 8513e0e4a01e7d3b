"""Physical-plan checks: pushdown, pruning, no Python outside page parsing, no cartesian products."""

from pyspark.sql import functions as F

from hirescope.operators import cleaning as C
from hirescope.plans import reports as R
from hirescope.sources import extract, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf0001):
    for report in (R.overview, R.hiring_rank, R.intern_employers, R.skill_demand, R.skills_gap, R.kpis,
                   R.daily_trend, R.weekly_growth, R.company_weekly_trend, R.skill_cooccurrence, R.search_term_yield):
        plan = _plan(report(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, report.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, report.__name__


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    raw = tables.raw_listings(spark, sf0001)
    plan = _plan(raw.filter(F.col("run_id") == 5).select("run_id", "seq", "title"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,5)]" in plan
    assert "ReadSchema: struct<run_id:bigint,seq:bigint,title:string>" in plan


def test_dedupe_limits_groups_before_the_shuffle(spark, sf0001):
    raw = tables.raw_listings(spark, sf0001)
    plan = _plan(C.dedupe_listings(C.fill_defaults(C.drop_blank_titles(raw))))
    assert "WindowGroupLimit" in plan


def test_html_leaves_no_task(spark, sf0001):
    plan = _plan(extract.extract_listing_pages(tables.listing_pages(spark, sf0001)))
    assert "MapInArrow" in plan
    # Shuffles after parsing carry parsed pages only, never the html column.
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "html" not in line
