"""Data-quality reports: run health, duplicate accounting, company spellings.

All of them aggregate per run or per company first and join the small
aggregates on their key, so each input table is scanned once per report
and no row-level join is needed.  Their outputs grow with the data, so
they are returned unsorted: a global sort would add a range shuffle that
no consumer needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope.functions.calendar import wall_micros
from hirescope.operators import cleaning as C
from hirescope.sources import extract


def run_health(crawl_runs: DataFrame, raw: DataFrame, pages: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Per collection run: crash flag, landing delay, pages, failed pages, raw and kept rows.

    ``jobs`` is the cleaned history of ``raw`` when already at hand; it is
    cleaned here otherwise.
    """
    def count_pages(some: DataFrame, name: str) -> DataFrame:
        return extract.distinct_pages(some.select(*extract.PAGE_KEY)).groupBy("run_id").agg(F.count("*").alias(name))

    # Only the scan for failed pages touches the page text, and it skips row groups without nulls.
    page_counts = count_pages(pages, "pages").join(
        count_pages(pages.where("html is null"), "failed_pages"), "run_id", "left"
    )
    raw_counts = C.distinct_raw(raw).groupBy("run_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    jobs = C.clean_listings(raw) if jobs is None else jobs
    kept_counts = jobs.groupBy("run_id").agg(F.count(F.lit(1)).alias("kept_rows"))
    delay = F.floor((wall_micros("landed_at") - wall_micros("started_at")) / F.lit(60_000_000)).cast("long")
    runs = crawl_runs.select(
        "run_id",
        "collector",
        "capture",
        F.col("finished_at").isNull().alias("crashed"),
        delay.alias("landing_delay_minutes"),
    )
    out = runs.join(page_counts, "run_id", "left").join(raw_counts, "run_id", "left").join(kept_counts, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id",
        "collector",
        "capture",
        "crashed",
        "landing_delay_minutes",
        F.coalesce("pages", zero).alias("pages"),
        F.coalesce("failed_pages", zero).alias("failed_pages"),
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("kept_rows", zero).alias("kept_rows"),
    )


def collection_outages(crawl_runs: DataFrame, raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Stretches of a collector's runs in which a search term brought no card from a board.

    Every run searches its terms on both boards. A stretch is ongoing if no later search of that term on
    that board brought a card. Runs that did not search the term don't interrupt it.
    """
    key = ["collector", "source", "search_term"]
    terms = F.array_distinct(F.filter("search_terms", lambda t: t.isNotNull()))
    searches = crawl_runs.where(F.col("capture").isin("records", "html")).select(
        "run_id", "capture", "collector", "started_at", F.explode(terms).alias("search_term")
    )
    searches = searches.withColumn("source", F.explode(F.array(*map(F.lit, extract.BOARDS))))
    search = ["run_id", "source", "search_term"]
    cards = raw.select(*search, F.lit("records").alias("capture")).union(
        extract.kept_pages(pages).select(*search, F.lit("html").alias("capture"))
    )
    found = searches.join(cards.distinct().withColumn("found", F.lit(1)), [*search, "capture"], "left")
    found = found.withColumn("found", F.coalesce("found", F.lit(0)))
    # Windows run over one row per search; empty searches between the same successes form a stretch.
    w = Window.partitionBy(*key)
    upto = w.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumns({"successes": F.sum("found").over(upto), "all_successes": F.sum("found").over(w)})
    order = F.struct("started_at", "run_id")
    outages = found.where("found = 0").groupBy(*key, "successes", "all_successes").agg(
        F.min_by("run_id", order).alias("first_run_id"),
        F.max_by("run_id", order).alias("last_run_id"),
        F.count("*").alias("runs"),
    )
    ongoing = (F.col("successes") == F.col("all_successes")).alias("ongoing")
    return outages.select(*key, "first_run_id", "last_run_id", "runs", ongoing)


def duplicate_report(raw: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Per run: raw rows, re-delivered copies, blank titles, duplicates removed, kept rows,
    and kept rows whose normalised (title, company) repeats an earlier kept row.

    ``jobs`` is the cleaned history of ``raw`` when already at hand.
    """
    stored = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct = (
        C.distinct_raw(raw)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("_distinct"),
            F.count_if(~F.coalesce(HF.has_non_blank("title"), F.lit(False))).cast("long").alias("blank_titles"),
        )
    )
    jobs = C.clean_listings(raw) if jobs is None else jobs
    kept = (
        jobs.groupBy("run_id", "title", "company")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_id")
        .agg(
            F.sum("_n").cast("long").alias("kept"),
            F.sum(F.col("_n") - F.lit(1)).cast("long").alias("collide_after_normalising"),
        )
    )
    zero = F.lit(0).cast("long")
    out = stored.join(distinct, "run_id").join(kept, "run_id", "left")
    return out.select(
        "run_id",
        "raw_rows",
        (F.col("raw_rows") - F.col("_distinct")).alias("redelivered"),
        "blank_titles",
        (F.col("_distinct") - F.col("blank_titles") - F.coalesce("kept", zero)).alias("duplicates_removed"),
        F.coalesce("kept", zero).alias("kept"),
        F.coalesce("collide_after_normalising", zero).alias("collide_after_normalising"),
    )


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Normalised companies with two or more raw spellings among the kept rows."""
    kept = C.dedupe_listings(C.fill_defaults(C.drop_blank_titles(raw)))
    spelled = kept.select(F.col("company").alias("raw_company"), HF.title_case(HF.strip("company")).alias("company"))
    return (
        spelled.groupBy("company")
        .agg(F.array_sort(F.collect_set("raw_company")).alias("variants"), F.count(F.lit(1)).alias("listings"))
        .withColumn("spellings", F.size("variants").cast("long"))
        .filter(F.col("spellings") >= 2)
        .select("company", "spellings", "listings", "variants")
    )


# Expected-result SQL (DuckDB).  RUN_HEALTH_SQL and DUPLICATE_REPORT_SQL read the
# collected tables and ``jobs`` (see ``cleaning.with_jobs``).
RUN_HEALTH_SQL = """
SELECT r.run_id, r.collector, r.capture, r.finished_at IS NULL AS crashed,
       floor(date_diff('microsecond', r.started_at, r.landed_at) / 60000000)::BIGINT AS landing_delay_minutes,
       coalesce(p.pages, 0)::BIGINT AS pages, coalesce(p.failed_pages, 0)::BIGINT AS failed_pages,
       coalesce(w.raw_rows, 0)::BIGINT AS raw_rows, coalesce(k.kept_rows, 0)::BIGINT AS kept_rows
FROM crawl_runs r
LEFT JOIN (SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE html IS NULL) AS failed_pages
           FROM (SELECT DISTINCT * FROM listing_pages) GROUP BY 1) p USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS raw_rows FROM (SELECT DISTINCT * FROM raw_listings) GROUP BY 1) w
  USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS kept_rows FROM jobs GROUP BY 1) k USING (run_id)
"""

DUPLICATE_REPORT_SQL = """
WITH s AS (SELECT run_id, count(*) AS raw_rows FROM raw_listings GROUP BY 1),
     d AS (SELECT run_id, count(*) AS distinct_rows,
                  count(*) FILTER (WHERE title IS NULL OR NOT regexp_matches(title,
                    '[^\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]'))
                    AS blank_titles
           FROM (SELECT DISTINCT * FROM raw_listings) GROUP BY 1),
     k AS (SELECT run_id, count(*) AS kept, count(*) - count(DISTINCT (title, company)) AS collide
           FROM jobs GROUP BY 1)
SELECT s.run_id, s.raw_rows::BIGINT AS raw_rows, (s.raw_rows - d.distinct_rows)::BIGINT AS redelivered,
       d.blank_titles::BIGINT AS blank_titles,
       (d.distinct_rows - d.blank_titles - coalesce(k.kept, 0))::BIGINT AS duplicates_removed,
       coalesce(k.kept, 0)::BIGINT AS kept, coalesce(k.collide, 0)::BIGINT AS collide_after_normalising
FROM s JOIN d USING (run_id) LEFT JOIN k USING (run_id)
"""

COMPANY_NAME_VARIANTS_SQL = f"""
SELECT {C.sql_title_case(C.sql_strip('company'))} AS company,
       count(DISTINCT company)::BIGINT AS spellings, count(*)::BIGINT AS listings,
       list_sort(list_distinct(list(company))) AS variants
FROM ({C.DEDUPE_LISTINGS_SQL})
GROUP BY 1 HAVING count(DISTINCT company) >= 2
"""
