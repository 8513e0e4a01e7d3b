"""Weekly trends, advert lifetimes, skill pairs and search-term yield.

Weeks are Monday-based calendar weeks (``week_start``).  Windows that
follow one key over time (a company, a job type) are partitioned by that
key but run over one row per key and week, so a hot key costs at most
one row per week of history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope import rules


def _week(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", HF.week_start("scraped_at"))


def with_advert_key(jobs: DataFrame) -> DataFrame:
    """Add ``advert_url``: the resolved link without its query string (null without a link)."""
    return jobs.withColumn("advert_url", HF.advert_key("url", "source"))


def company_weekly_trend(jobs: DataFrame) -> DataFrame:
    """Listings per company and week, with the change from the company's previous active week."""
    counts = _week(jobs).groupBy("company", "week_start").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("company").orderBy("week_start")
    return counts.withColumn("prev_listings", F.lag("listings").over(w)).withColumn(
        "change", F.col("listings") - F.col("prev_listings")
    )


def skill_weekly_trend(jobs: DataFrame) -> DataFrame:
    """Per skill and week: listings mentioning it, and all listings of that week."""
    weekly = _week(jobs)
    totals = weekly.groupBy("week_start").agg(F.count(F.lit(1)).alias("week_listings"))
    mentions = (
        weekly.select("week_start", F.explode(F.array_distinct("skills")).alias("skill"))
        .groupBy("skill", "week_start")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return mentions.join(totals, "week_start").select("skill", "week_start", "mentions", "week_listings").orderBy(
        "skill", "week_start"
    )


def skill_cooccurrence(jobs: DataFrame) -> DataFrame:
    """Listings mentioning each unordered pair of different skills (``skill_a < skill_b``).

    Pairs are built inside each listing's (at most 18-entry) skills array:
    each skill is paired with the skills sorting after it, by two
    generators over the sorted array, then counted with a partial
    aggregate; no join of listings against themselves.
    """
    sorted_skills = jobs.filter(F.size("skills") >= 2).select(
        F.array_sort(F.array_distinct("skills")).alias("_s")
    )
    firsts = sorted_skills.select("_s", F.posexplode("_s").alias("_i", "skill_a"))
    pairs = firsts.select("skill_a", F.explode(F.slice("_s", F.col("_i") + 2, F.size("_s"))).alias("skill_b"))
    return (
        pairs.groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("listings"))
        .orderBy(F.desc("listings"), "skill_a", "skill_b")
    )


def salary_disclosure_trend(jobs: DataFrame) -> DataFrame:
    """Weekly share of listings stating a salary, per job board."""
    stated = F.col("salary_clean").isNotNull() & (F.col("salary_clean") != F.lit(rules.NO_SALARY))
    g = _week(jobs).groupBy("source", "week_start").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(stated).cast("long").alias("with_salary"),
    )
    pct = F.round(F.col("with_salary").cast("double") * F.lit(100.0) / F.col("listings"), 1)
    return g.withColumn("pct", pct).orderBy("source", "week_start")


def search_term_yield(jobs: DataFrame) -> DataFrame:
    """Per board and search term: sightings, distinct companies and distinct adverts."""
    keyed = with_advert_key(jobs)
    return (
        keyed.groupBy("source", "search_term")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("company").alias("unique_companies"),
            F.countDistinct("advert_url").alias("adverts"),
        )
        .orderBy("source", "search_term")
    )


def advert_lifetimes(jobs: DataFrame) -> DataFrame:
    """Per advert key: first and last sighting, sightings, runs and weeks seen."""
    keyed = _week(with_advert_key(jobs)).filter(F.col("advert_url").isNotNull())
    return keyed.groupBy("advert_url").agg(
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("run_id").alias("runs_seen"),
        F.countDistinct("week_start").alias("weeks_seen"),
    )


def weekly_new_adverts(jobs: DataFrame) -> DataFrame:
    """Per week: distinct adverts sighted, and adverts first seen that week."""
    keyed = _week(with_advert_key(jobs)).filter(F.col("advert_url").isNotNull())
    active = keyed.groupBy("week_start").agg(F.countDistinct("advert_url").alias("active_adverts"))
    first = (
        keyed.groupBy("advert_url")
        .agg(F.min("scraped_at").alias("first_seen"))
        .groupBy(HF.week_start("first_seen").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_adverts"))
    )
    return (
        active.join(first, "week_start", "left")
        .select("week_start", "active_adverts", F.coalesce("new_adverts", F.lit(0)).cast("long").alias("new_adverts"))
        .orderBy("week_start")
    )


def employer_weekly_trend(jobs: DataFrame, employer_key) -> DataFrame:
    """Listings per resolved employer and week, with the change from its previous active week.

    ``employer_key`` maps a company column to its employer (see
    :func:`hirescope.operators.companies.employer_key`).
    """
    keyed = jobs.withColumn("employer_key", employer_key(F.col("company")))
    counts = _week(keyed).groupBy("employer_key", "week_start").agg(F.count(F.lit(1)).alias("listings"))
    w = Window.partitionBy("employer_key").orderBy("week_start")
    return counts.withColumn("prev_listings", F.lag("listings").over(w)).withColumn(
        "change", F.col("listings") - F.col("prev_listings")
    )


def advert_weekly_trend(linked: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per week: linked adverts live, and adverts whose first sighting falls in that week.

    ``linked`` is the output of advert linking (one advert id per row).
    """
    rows = _week(jobs.select("run_id", "seq", "scraped_at")).join(linked, ["run_id", "seq"])
    advert = F.struct("advert_run_id", "advert_seq")
    active = rows.groupBy("week_start").agg(F.countDistinct(advert).alias("active_adverts"))
    first = (
        rows.groupBy(advert.alias("_advert"))
        .agg(F.min("scraped_at").alias("first_seen"))
        .groupBy(HF.week_start("first_seen").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_adverts"))
    )
    return active.join(first, "week_start", "left").select(
        "week_start", "active_adverts", F.coalesce("new_adverts", F.lit(0)).cast("long").alias("new_adverts")
    )


# Expected-result SQL (DuckDB) over the cleaned history ``jobs`` (see ``cleaning.with_jobs``).
_WEEK_SQL = "date_trunc('week', scraped_at)::DATE"
_ADVERT_SQL = """CASE WHEN url IS NULL OR url = '' THEN NULL
  ELSE split_part(CASE WHEN source = 'VacancyHub.example' AND starts_with(url, '/')
                       THEN 'https://www.vacancyhub.example' || url ELSE url END, '?', 1) END"""

COMPANY_WEEKLY_TREND_SQL = f"""
SELECT company, week_start, listings,
       lag(listings) OVER w AS prev_listings, listings - lag(listings) OVER w AS change
FROM (SELECT company, {_WEEK_SQL} AS week_start, count(*)::BIGINT AS listings FROM jobs GROUP BY 1, 2)
WINDOW w AS (PARTITION BY company ORDER BY week_start)
"""

SKILL_WEEKLY_TREND_SQL = f"""
SELECT m.skill, m.week_start, m.mentions, t.week_listings
FROM (SELECT skill, week_start, count(*)::BIGINT AS mentions
      FROM (SELECT unnest(skills) AS skill, {_WEEK_SQL} AS week_start FROM jobs) GROUP BY 1, 2) m
JOIN (SELECT {_WEEK_SQL} AS week_start, count(*)::BIGINT AS week_listings FROM jobs GROUP BY 1) t
  USING (week_start)
"""

SKILL_COOCCURRENCE_SQL = """
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*)::BIGINT AS listings
FROM (SELECT run_id, seq, unnest(skills) AS skill FROM jobs) a
JOIN (SELECT run_id, seq, unnest(skills) AS skill FROM jobs) b
  ON a.run_id = b.run_id AND a.seq = b.seq AND a.skill < b.skill
GROUP BY 1, 2
"""

SALARY_DISCLOSURE_TREND_SQL = f"""
SELECT source, week_start, listings, with_salary, round(with_salary::DOUBLE * 100 / listings, 1) AS pct
FROM (SELECT source, {_WEEK_SQL} AS week_start, count(*)::BIGINT AS listings,
             count(*) FILTER (WHERE salary_clean IS NOT NULL AND salary_clean <> 'Not specified')::BIGINT
               AS with_salary
      FROM jobs GROUP BY 1, 2)
"""

SEARCH_TERM_YIELD_SQL = f"""
SELECT source, search_term, count(*)::BIGINT AS listings, count(DISTINCT company)::BIGINT AS unique_companies,
       count(DISTINCT {_ADVERT_SQL})::BIGINT AS adverts
FROM jobs GROUP BY 1, 2
"""

ADVERT_LIFETIMES_SQL = f"""
SELECT advert_url, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(*)::BIGINT AS sightings, count(DISTINCT run_id)::BIGINT AS runs_seen,
       count(DISTINCT {_WEEK_SQL})::BIGINT AS weeks_seen
FROM (SELECT *, {_ADVERT_SQL} AS advert_url FROM jobs) WHERE advert_url IS NOT NULL GROUP BY 1
"""

WEEKLY_NEW_ADVERTS_SQL = f"""
WITH k AS (SELECT {_ADVERT_SQL} AS advert_url, scraped_at, {_WEEK_SQL} AS week_start FROM jobs),
     k2 AS (SELECT * FROM k WHERE advert_url IS NOT NULL),
     firsts AS (SELECT advert_url, date_trunc('week', min(scraped_at))::DATE AS week_start FROM k2 GROUP BY 1)
SELECT a.week_start, a.active_adverts, coalesce(f.new_adverts, 0)::BIGINT AS new_adverts
FROM (SELECT week_start, count(DISTINCT advert_url)::BIGINT AS active_adverts FROM k2 GROUP BY 1) a
LEFT JOIN (SELECT week_start, count(*) AS new_adverts FROM firsts GROUP BY 1) f USING (week_start)
"""
