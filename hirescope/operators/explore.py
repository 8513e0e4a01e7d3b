"""Dashboard result sets: facet filtering, headline figures, chart counts, search and browse.

Each function returns a lazy DataFrame that any client can draw.  Chart
counts follow the dashboard's conventions: null keys are left out and rows
are ordered by descending count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope import rules

ALL = "All"
FACETS = ("job_type", "source", "seniority")

# Browse table: the columns shown and their display labels.
BROWSE_COLUMNS = [
    ("title", "Title"),
    ("company", "Company"),
    ("location", "Location"),
    ("job_type", "Job Type"),
    ("seniority", "Seniority"),
    ("salary_clean", "Salary"),
    ("skills_mentioned", "Skills"),
    ("source", "Source"),
    ("posted", "Posted"),
]


def facet_predicate(job_type: str = ALL, source: str = ALL, seniority: str = ALL) -> Column:
    """AND of exact equality tests; a facet set to ``All`` imposes nothing."""
    chosen = {"job_type": job_type, "source": source, "seniority": seniority}
    conds = [F.col(c) == F.lit(v) for c, v in chosen.items() if v != ALL]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def facet_filter(jobs: DataFrame, job_type: str = ALL, source: str = ALL, seniority: str = ALL) -> DataFrame:
    """Rows matching the chosen facets (a null column never matches a chosen value)."""
    if (job_type, source, seniority) == (ALL, ALL, ALL):
        return jobs
    return jobs.filter(facet_predicate(job_type, source, seniority))


def facet_options(jobs: DataFrame) -> DataFrame:
    """Distinct non-null values of each facet column (``facet, value``)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in FACETS]))
    return (
        jobs.select(pairs.alias("p"))
        .select("p.facet", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
        .orderBy("facet", "value")
    )


def filter_status(jobs: DataFrame, job_type: str = ALL, source: str = ALL, seniority: str = ALL) -> DataFrame:
    """How many rows the facets keep, and the date of the latest sighting overall."""
    return jobs.agg(
        F.count_if(facet_predicate(job_type, source, seniority)).cast("long").alias("matching"),
        F.to_date(F.max("scraped_at")).alias("last_updated"),
    )


def kpis(filtered: DataFrame) -> DataFrame:
    """The five headline figures of already facet-filtered rows.

    A null ``salary_clean`` counts as with salary.  Boards are few, so their
    distinct count is a small set; only companies use a distinct aggregate.
    """
    return filtered.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.countDistinct("company").alias("unique_companies"),
        F.count_if(F.col("job_type") == F.lit(rules.INTERN_LABEL)).cast("long").alias("internship_roles"),
        F.count_if(~F.col("salary_clean").eqNullSafe(F.lit(rules.NO_SALARY))).cast("long").alias("roles_with_salary"),
        F.size(F.collect_set("source")).cast("long").alias("sources_scraped"),
    )


def facet_kpis(jobs: DataFrame) -> DataFrame:
    """The five headline figures for every facet selection at once, ``All`` included.

    One row per combination of job type, board and seniority values, each
    facet also taken as ``All``: exactly what :func:`kpis` gives for that
    selection.  Rows are first reduced to one per (facets, company) with a
    partial aggregate, and the cube runs over that reduced table, so the
    eight-fold expansion of grouping sets never touches the raw history.
    """
    reduced = jobs.groupBy(*FACETS, "company").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("job_type") == F.lit(rules.INTERN_LABEL)).alias("_intern"),
        F.count_if(~F.col("salary_clean").eqNullSafe(F.lit(rules.NO_SALARY))).alias("_salary"),
    )
    cubed = reduced.cube(*FACETS).agg(
        F.sum("_n").cast("long").alias("total_listings"),
        F.countDistinct("company").alias("unique_companies"),
        F.sum("_intern").cast("long").alias("internship_roles"),
        F.sum("_salary").cast("long").alias("roles_with_salary"),
        F.size(F.collect_set("source")).cast("long").alias("sources_scraped"),
        *[F.grouping(c).alias(f"_all_{c}") for c in FACETS],
    )
    facets = [F.when(F.col(f"_all_{c}") == 1, F.lit(ALL)).otherwise(F.col(c)).alias(c) for c in FACETS]
    return cubed.select(
        *facets, "total_listings", "unique_companies", "internship_roles", "roles_with_salary", "sources_scraped"
    )


def _value_counts(df: DataFrame, key: Column, key_name: str, count_name: str) -> DataFrame:
    return (
        df.select(key.alias(key_name))
        .filter(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), key_name)
    )


def job_type_counts(filtered: DataFrame) -> DataFrame:
    """Rows per job type."""
    return _value_counts(filtered, F.col("job_type"), "job_type", "count")


def seniority_counts(filtered: DataFrame) -> DataFrame:
    """Rows per seniority level."""
    return _value_counts(filtered, F.col("seniority"), "seniority", "count")


def source_counts(filtered: DataFrame) -> DataFrame:
    """Rows per job board."""
    return _value_counts(filtered, F.col("source"), "source", "listings")


def company_counts(filtered: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` companies with most rows."""
    counts = filtered.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("open_roles")
    )
    return counts.orderBy(F.desc("open_roles"), "company").limit(n)


def skill_counts(filtered: DataFrame, n: int = 15, intern_only: bool = False) -> DataFrame:
    """The ``n`` most mentioned skills, from the joined skills text."""
    if intern_only:
        filtered = filtered.filter(F.col("job_type") == F.lit(rules.INTERN_LABEL))
    pieces = filtered.filter(F.col("skills_mentioned").isNotNull()).select(
        F.explode(HF.split_skills("skills_mentioned")).alias("skill")
    )
    counts = pieces.groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.orderBy(F.desc("mentions"), "skill").limit(n)


def with_city(filtered: DataFrame) -> DataFrame:
    """Add the dashboard's nine-label location bucket as ``city``."""
    return filtered.withColumn("city", HF.city_bucket_detailed("location"))


def city_counts(filtered: DataFrame) -> DataFrame:
    """Rows per detailed location bucket."""
    return _value_counts(filtered, HF.city_bucket_detailed("location"), "city", "listings")


def dashboard_page(filtered: DataFrame) -> DataFrame:
    """All panels of the dashboard for already facet-filtered rows, as ``panel, label, value``."""
    figures = kpis(filtered)
    panels = {
        "kpis": figures.unpivot([], figures.columns, "label", "value"),
        "job_type_counts": job_type_counts(filtered),
        "seniority_counts": seniority_counts(filtered),
        "company_counts": company_counts(filtered),
        "skill_counts": skill_counts(filtered),
        "intern_skill_counts": skill_counts(filtered, intern_only=True),
        "city_counts": city_counts(filtered),
        "source_counts": source_counts(filtered),
    }
    return reduce(DataFrame.union, [counts.select(F.lit(name).alias("panel"), "*") for name, counts in panels.items()]).toDF(
        "panel", "label", "value"
    )


def search_listings(jobs: DataFrame, pattern: str, regex: bool = True) -> DataFrame:
    """Rows where any browse column matches ``pattern`` case-insensitively.

    ``pattern`` is a Java regular expression unless ``regex=False``, in which
    case it is matched literally.  Nulls never match; an empty pattern keeps
    every row.
    """
    if not pattern:
        return jobs
    rx = pattern if regex else "\\Q" + pattern.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    present = [c for c, _ in BROWSE_COLUMNS if c in jobs.columns]
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).rlike("(?iu)" + rx), F.lit(False)) for c in present])
    return jobs.filter(cond)


def browse_listings(jobs: DataFrame) -> DataFrame:
    """The browse table: whichever display columns exist, relabelled."""
    return jobs.select(*[F.col(c).alias(label) for c, label in BROWSE_COLUMNS if c in jobs.columns])


# Expected-result SQL (DuckDB) of the dashboard sets with every facet at All,
# over the cleaned history ``jobs`` (see ``cleaning.with_jobs``).
FACET_OPTIONS_SQL = """
SELECT 'job_type' AS facet, job_type AS value FROM jobs WHERE job_type IS NOT NULL
UNION SELECT 'source', source FROM jobs WHERE source IS NOT NULL
UNION SELECT 'seniority', seniority FROM jobs WHERE seniority IS NOT NULL
"""

FILTER_STATUS_SQL = "SELECT count(*)::BIGINT AS matching, max(scraped_at)::DATE AS last_updated FROM jobs"

KPIS_SQL = """
SELECT count(*)::BIGINT AS total_listings,
       count(DISTINCT company)::BIGINT AS unique_companies,
       count(*) FILTER (WHERE job_type = 'Internship / Graduate')::BIGINT AS internship_roles,
       count(*) FILTER (WHERE salary_clean IS DISTINCT FROM 'Not specified')::BIGINT AS roles_with_salary,
       count(DISTINCT source)::BIGINT AS sources_scraped
FROM jobs
"""

JOB_TYPE_COUNTS_SQL = 'SELECT job_type, count(*)::BIGINT AS "count" FROM jobs WHERE job_type IS NOT NULL GROUP BY 1'
SENIORITY_COUNTS_SQL = 'SELECT seniority, count(*)::BIGINT AS "count" FROM jobs WHERE seniority IS NOT NULL GROUP BY 1'
SOURCE_COUNTS_SQL = "SELECT source, count(*)::BIGINT AS listings FROM jobs WHERE source IS NOT NULL GROUP BY 1"

COMPANY_COUNTS_SQL = """
SELECT company, count(*)::BIGINT AS open_roles FROM jobs WHERE company IS NOT NULL
GROUP BY 1 ORDER BY open_roles DESC, company LIMIT 20
"""

SKILL_COUNTS_SQL = """
SELECT skill, count(*)::BIGINT AS mentions
FROM (SELECT trim(unnest(string_split(skills_mentioned, ','))) AS skill FROM jobs
      WHERE skills_mentioned IS NOT NULL)
WHERE skill <> '' GROUP BY 1 ORDER BY mentions DESC, skill LIMIT 15
"""

CITY_DETAILED_SQL_EXPR = """CASE WHEN location IS NULL THEN 'Not Specified'
  WHEN contains(lower(location), 'dublin') THEN 'Dublin'
  WHEN contains(lower(location), 'cork') THEN 'Cork'
  WHEN contains(lower(location), 'limerick') THEN 'Limerick'
  WHEN contains(lower(location), 'galway') THEN 'Galway'
  WHEN contains(lower(location), 'waterford') THEN 'Waterford'
  WHEN contains(lower(location), 'remote') THEN 'Remote'
  WHEN contains(lower(location), 'hybrid') THEN 'Hybrid'
  ELSE 'Other' END"""

CITY_COUNTS_SQL = f"SELECT {CITY_DETAILED_SQL_EXPR} AS city, count(*)::BIGINT AS listings FROM jobs GROUP BY 1"

FACET_FILTER_SQL = "SELECT * EXCLUDE (skills) FROM jobs"

# Search with the example pattern ``python|sql`` over the nine browse columns.
SEARCH_LISTINGS_SQL = """
SELECT * EXCLUDE (skills) FROM jobs
WHERE coalesce(regexp_matches(title, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(company, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(location, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(job_type, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(seniority, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(salary_clean, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(skills_mentioned, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(source, '(?i)python|sql'), false)
   OR coalesce(regexp_matches(posted, '(?i)python|sql'), false)
"""

BROWSE_LISTINGS_SQL = """
SELECT title AS "Title", company AS "Company", location AS "Location", job_type AS "Job Type",
       seniority AS "Seniority", salary_clean AS "Salary", skills_mentioned AS "Skills",
       source AS "Source", posted AS "Posted"
FROM jobs
"""

FACET_KPIS_SQL = """
SELECT CASE WHEN grouping(job_type) = 1 THEN 'All' ELSE job_type END AS job_type,
       CASE WHEN grouping(source) = 1 THEN 'All' ELSE source END AS source,
       CASE WHEN grouping(seniority) = 1 THEN 'All' ELSE seniority END AS seniority,
       count(*)::BIGINT AS total_listings,
       count(DISTINCT company)::BIGINT AS unique_companies,
       count(*) FILTER (WHERE job_type = 'Internship / Graduate')::BIGINT AS internship_roles,
       count(*) FILTER (WHERE salary_clean IS DISTINCT FROM 'Not specified')::BIGINT AS roles_with_salary,
       count(DISTINCT source)::BIGINT AS sources_scraped
FROM jobs GROUP BY CUBE (job_type, source, seniority)
"""
