"""Ready-to-run reports over a folder of collected tables.

Each function takes a session and the folder holding the Parquet tables,
cleans ``raw_listings`` into the listing history and runs one report or
per-row step on it.  These are the entry points a scheduler or notebook
calls; the operators they wrap take and return DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope import rules
from hirescope.operators import adverts as AD
from hirescope.operators import analytics as A
from hirescope.operators import approx as AP
from hirescope.operators import cleaning as C
from hirescope.operators import companies as CO
from hirescope.operators import discovery as D
from hirescope.operators import explore as E
from hirescope.operators import forecast as FO
from hirescope.operators import insights as I
from hirescope.operators import models as M
from hirescope.operators import pay as P
from hirescope.operators import pay_estimate as PE
from hirescope.operators import places as PL
from hirescope.operators import posting as PO
from hirescope.operators import quality as Q
from hirescope.operators import search as SE
from hirescope.operators import shifts as SH
from hirescope.operators import trends as TR
from hirescope.operators import vacancies as V
from hirescope.schema import HISTORY, HISTORY_COLUMNS, RAW_COLUMNS
from hirescope.sources import extract as X
from hirescope.sources import storage as S
from hirescope.sources import tables


def history_path(spark: SparkSession, folder: str) -> str:
    """The listing history of ``folder``'s raw listings, cleaned once and stored.

    The history is written under the shared folder, named by a digest of
    the raw files (names, sizes, modification times), so every report of a
    session scans one stored table instead of re-cleaning, and a changed
    input gets a new history.  It is built in a staging folder and
    published by a single rename; once published it never changes, so it
    is a plain (unpartitioned) read copy whose scan needs no partition
    discovery, and its scan is reused for the rest of the session.
    """
    raw_path = tables.table_path(folder, "raw_listings")
    target = f"{S.shared_folder(spark)}/hirescope/history-{S.fingerprint(spark, raw_path)}"
    if not S.is_published(spark, target):
        staged = S.fresh_folder(spark, "history-build")
        cleaned = C.history_rows(C.clean_listings(tables.raw_listings(spark, folder)))
        # Sorting each task's rows by run keeps row-group statistics tight, so
        # run filters skip row groups; it adds no shuffle.
        cleaned.sortWithinPartitions("run_id", "seq").write.mode("overwrite").parquet(staged)
        return S.publish(spark, staged, target)
    return target


_SCANS: dict[str, DataFrame] = {}


def jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listing history (with the skills array) of ``folder``'s raw listings."""
    path = history_path(spark, folder)
    scan = _SCANS.get(path)
    if scan is None or scan.sparkSession is not spark:
        scan = C.jobs_from_history(spark.read.schema(HISTORY).parquet(path).select(*HISTORY_COLUMNS))
        _SCANS[path] = scan
    return scan


#: Who offers internships outside Dublin.
DEFAULT_QUERY = """
SELECT company, location, count(*) AS listings FROM jobs
WHERE job_type = 'Internship / Graduate' AND lower(location) NOT LIKE '%dublin%'
GROUP BY company, location
"""


def query_listings(spark: SparkSession, query: str, history: str, snapshots: str) -> DataFrame:
    """The result of a SQL query over the view ``jobs``.

    The view holds the listing history at ``history``, or the newest snapshot in ``snapshots`` where there
    is no history, or no rows where there is neither.
    """
    S.read_listings(spark, history, snapshots).createOrReplaceTempView("jobs")
    return spark.sql(query)


def listings_sql(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """The result of a SQL query over ``folder``'s cleaned listings, registered as the view ``jobs``."""
    return query_listings(spark, query, history_path(spark, folder), f"{folder}/snapshots")


def _distinct_raw(spark: SparkSession, folder: str) -> DataFrame:
    return C.distinct_raw(tables.raw_listings(spark, folder))


# Cleaning steps -----------------------------------------------------------


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    return jobs(spark, folder)


def drop_blank_titles(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_blank_titles(_distinct_raw(spark, folder)).select(*RAW_COLUMNS)


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_defaults(_distinct_raw(spark, folder)).select(*RAW_COLUMNS)


def dedupe_listings(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.raw_listings(spark, folder)
    return C.dedupe_listings(C.fill_defaults(C.drop_blank_titles(raw))).select(*RAW_COLUMNS)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize_text(_distinct_raw(spark, folder)).select("run_id", "seq", "title", "company", "location")


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    raw = _distinct_raw(spark, folder).withColumn("skills", HF.extract_skills("summary"))
    return raw.select("run_id", "seq", "skills", HF.join_skills("skills").alias("skills_mentioned"))


def clean_salary(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_raw(spark, folder).select("run_id", "seq", "salary", HF.clean_salary("salary").alias("salary_clean"))


def resolve_url(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_raw(spark, folder).select(
        "run_id", "seq", "url", HF.resolve_url("url", "source").alias("url_resolved")
    )


# Per-listing labels of the cleaned history --------------------------------


def classify_job_type(spark: SparkSession, folder: str) -> DataFrame:
    return jobs(spark, folder).select("run_id", "seq", "title", "job_type")


def classify_seniority(spark: SparkSession, folder: str) -> DataFrame:
    return jobs(spark, folder).select("run_id", "seq", "title", "seniority")


def city_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return jobs(spark, folder).select("run_id", "seq", "location", HF.city_bucket("location").alias("city"))


def city_bucket_detailed(spark: SparkSession, folder: str) -> DataFrame:
    return jobs(spark, folder).select(
        "run_id", "seq", "location", HF.city_bucket_detailed("location").alias("city")
    )


def work_model(spark: SparkSession, folder: str) -> DataFrame:
    return jobs(spark, folder).select("run_id", "seq", HF.work_model("title", "summary").alias("work_model"))


def calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    return jobs(spark, folder).select(
        "run_id",
        "seq",
        HF.scrape_date("scraped_at").alias("scrape_date"),
        HF.week_num("scraped_at").alias("week_num"),
    )


def explode_skills(spark: SparkSession, folder: str) -> DataFrame:
    return A.explode_skills(jobs(spark, folder))


# Reports ------------------------------------------------------------------


def overview(spark: SparkSession, folder: str) -> DataFrame:
    return A.overview(jobs(spark, folder))


def source_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.source_share(jobs(spark, folder))


def job_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.job_type_share(jobs(spark, folder))


def top_companies(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.top_companies(jobs(spark, folder), n)


def intern_employers(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.intern_employers(jobs(spark, folder), n)


def seniority_breadth(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.seniority_breadth(jobs(spark, folder), n)


def skill_demand(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.skill_demand(jobs(spark, folder), n)


def intern_skill_demand(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return A.intern_skill_demand(jobs(spark, folder), n)


def skills_gap(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.skills_gap(jobs(spark, folder), n)


def city_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.city_share(jobs(spark, folder))


def work_model_split(spark: SparkSession, folder: str) -> DataFrame:
    return A.work_model_split(jobs(spark, folder))


def salary_disclosure(spark: SparkSession, folder: str) -> DataFrame:
    return A.salary_disclosure(jobs(spark, folder))


def company_salary_transparency(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.company_salary_transparency(jobs(spark, folder), n)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_trend(jobs(spark, folder))


def weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekly_growth(jobs(spark, folder))


def weekly_growth_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekly_growth_by_year(jobs(spark, folder))


def internship_target_score(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return A.internship_target_score(jobs(spark, folder), n)


def hiring_rank(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    return A.hiring_rank(jobs(spark, folder), n)


# Dashboard ----------------------------------------------------------------


def facet_filter(spark: SparkSession, folder: str, **facets: str) -> DataFrame:
    return E.facet_filter(jobs(spark, folder), **facets).select(*HISTORY_COLUMNS)


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    return E.facet_options(jobs(spark, folder))


def filter_status(spark: SparkSession, folder: str, **facets: str) -> DataFrame:
    return E.filter_status(jobs(spark, folder), **facets)


def kpis(spark: SparkSession, folder: str, **facets: str) -> DataFrame:
    return E.kpis(E.facet_filter(jobs(spark, folder), **facets))


def facet_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return E.facet_kpis(jobs(spark, folder))


def job_type_counts(spark: SparkSession, folder: str, **facets: str) -> DataFrame:
    return E.job_type_counts(E.facet_filter(jobs(spark, folder), **facets))


def seniority_counts(spark: SparkSession, folder: str, **facets: str) -> DataFrame:
    return E.seniority_counts(E.facet_filter(jobs(spark, folder), **facets))


def company_counts(spark: SparkSession, folder: str, n: int = 20, **facets: str) -> DataFrame:
    return E.company_counts(E.facet_filter(jobs(spark, folder), **facets), n)


def skill_counts(
    spark: SparkSession, folder: str, n: int = 15, intern_only: bool = False, **facets: str
) -> DataFrame:
    return E.skill_counts(E.facet_filter(jobs(spark, folder), **facets), n, intern_only)


def city_counts(spark: SparkSession, folder: str, **facets: str) -> DataFrame:
    return E.city_counts(E.facet_filter(jobs(spark, folder), **facets))


def source_counts(spark: SparkSession, folder: str, **facets: str) -> DataFrame:
    return E.source_counts(E.facet_filter(jobs(spark, folder), **facets))


def dashboard_page(
    spark: SparkSession, folder: str, job_type: str = E.ALL, source: str = rules.BOARD_B, seniority: str = rules.SENIOR_LABEL
) -> DataFrame:
    return E.dashboard_page(E.facet_filter(jobs(spark, folder), job_type, source, seniority))


# Trends, adverts and data quality -------------------------------------------


def company_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.company_weekly_trend(jobs(spark, folder))


def skill_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.skill_weekly_trend(jobs(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return TR.skill_cooccurrence(jobs(spark, folder))


def salary_disclosure_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.salary_disclosure_trend(jobs(spark, folder))


def search_term_yield(spark: SparkSession, folder: str) -> DataFrame:
    return TR.search_term_yield(jobs(spark, folder))


def advert_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return TR.advert_lifetimes(jobs(spark, folder))


def weekly_new_adverts(spark: SparkSession, folder: str) -> DataFrame:
    return TR.weekly_new_adverts(jobs(spark, folder))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    return Q.run_health(
        tables.crawl_runs(spark, folder),
        tables.raw_listings(spark, folder),
        tables.listing_pages(spark, folder),
        jobs(spark, folder),
    )


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_report(tables.raw_listings(spark, folder), jobs(spark, folder))


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.company_name_variants(tables.raw_listings(spark, folder))


def approx_overview(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_overview(jobs(spark, folder))


def approx_top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_top_companies(jobs(spark, folder))


def approx_weekly_companies(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_weekly_companies(jobs(spark, folder))


# Page extraction ------------------------------------------------------------


def extract_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_listing_pages(tables.listing_pages(spark, folder))


def extract_board_a_cards(spark: SparkSession, folder: str) -> DataFrame:
    return X.board_cards(tables.listing_pages(spark, folder), rules.BOARD_A)


def extract_board_b_cards(spark: SparkSession, folder: str) -> DataFrame:
    return X.board_cards(tables.listing_pages(spark, folder), rules.BOARD_B)


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return X.kept_pages(tables.listing_pages(spark, folder))


def markup_drift(spark: SparkSession, folder: str) -> DataFrame:
    return X.markup_drift(tables.listing_pages(spark, folder))


def advert_linking(spark: SparkSession, folder: str) -> DataFrame:
    return AD.advert_linking(jobs(spark, folder))


def advert_versions(spark: SparkSession, folder: str) -> DataFrame:
    return AD.advert_versions(jobs(spark, folder))


def vacancy_survival(spark: SparkSession, folder: str) -> DataFrame:
    return AD.vacancy_survival(jobs(spark, folder), tables.crawl_runs(spark, folder))


#: What the job seeker of the shortlist knows unless told otherwise.
DEFAULT_KNOWN = ("sql", "python", "excel")


def application_shortlist(
    spark: SparkSession, folder: str, known: Sequence[str] = DEFAULT_KNOWN, job_type: str = rules.INTERN_LABEL
) -> DataFrame:
    return AD.application_shortlist(jobs(spark, folder), tables.crawl_runs(spark, folder), known, job_type)


def collection_outages(spark: SparkSession, folder: str) -> DataFrame:
    return Q.collection_outages(
        tables.crawl_runs(spark, folder), tables.raw_listings(spark, folder), tables.listing_pages(spark, folder)
    )


def company_alias_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return CO.company_alias_resolution(jobs(spark, folder))


def same_vacancy_matching(spark: SparkSession, folder: str) -> DataFrame:
    return V.same_vacancy(jobs(spark, folder))


def posting_dates(spark: SparkSession, folder: str) -> DataFrame:
    return PO.posting_dates(jobs(spark, folder))


def place_names(spark: SparkSession, folder: str) -> DataFrame:
    return PL.place_names(jobs(spark, folder))


def hiring_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return SH.hiring_shifts(jobs(spark, folder))


# Pay, skills and rules --------------------------------------------------------


def parse_salary(spark: SparkSession, folder: str) -> DataFrame:
    return P.stated_salaries(jobs(spark, folder))


def salary_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return P.salary_benchmark(jobs(spark, folder))


def pay_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return PE.pay_estimate(jobs(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return FO.demand_forecast(jobs(spark, folder))


def new_skills(spark: SparkSession, folder: str) -> DataFrame:
    return D.new_skills(jobs(spark, folder))


def other_titles(spark: SparkSession, folder: str) -> DataFrame:
    return D.other_titles(jobs(spark, folder))


def weekly_insights(spark: SparkSession, folder: str) -> DataFrame:
    return I.weekly_insights(jobs(spark, folder))


def learning_path(spark: SparkSession, folder: str) -> DataFrame:
    return I.learning_path(jobs(spark, folder))


def keyword_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return I.keyword_rule_audit(jobs(spark, folder), tables.listing_reviews(spark, folder))


# Learned labels -------------------------------------------------------------


def job_type_model(spark: SparkSession, folder: str) -> DataFrame:
    predictions, _ = M.job_type_model(jobs(spark, folder), tables.listing_reviews(spark, folder))
    return predictions


def job_type_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    _, quality = M.job_type_model(jobs(spark, folder), tables.listing_reviews(spark, folder))
    return quality


def seniority_model(spark: SparkSession, folder: str) -> DataFrame:
    predictions, _ = M.seniority_model(jobs(spark, folder), tables.listing_reviews(spark, folder))
    return predictions


def seniority_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    _, quality = M.seniority_model(jobs(spark, folder), tables.listing_reviews(spark, folder))
    return quality


# Search and browse -----------------------------------------------------------

# The dashboard's example search: listings naming either core query language.
DEFAULT_SEARCH = "python|sql"


def search_listings(spark: SparkSession, folder: str, pattern: str = DEFAULT_SEARCH) -> DataFrame:
    return E.search_listings(jobs(spark, folder), pattern).select(*HISTORY_COLUMNS)


def ranked_search(spark: SparkSession, folder: str, text: str = SE.DEFAULT_SEARCH) -> DataFrame:
    """Index the adverts of ``folder`` in a new index, the newest run as a later addition, and search them."""
    listings, index = jobs(spark, folder), S.fresh_folder(spark, "search-index")
    newest = listings.agg(F.max("run_id")).first()[0]
    if newest is not None:
        SE.add_runs(listings.where(F.col("run_id") < newest), index)
        SE.add_runs(listings.where(F.col("run_id") == newest), index)
    return SE.search(spark, index, text)


def browse_listings(spark: SparkSession, folder: str) -> DataFrame:
    return E.browse_listings(jobs(spark, folder))


def employer_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.employer_weekly_trend(jobs(spark, folder), CO.employer_key)


def advert_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    j = jobs(spark, folder)
    return TR.advert_weekly_trend(AD.advert_linking(j), j)
