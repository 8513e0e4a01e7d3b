"""Cleaning of raw listing records into the listing history.

The steps run in a fixed order because the order changes the answer:
blank titles go first, defaults are filled, duplicates are removed on the
text *as given*, and only then is the text normalised.  Two spellings of a
title in one run therefore both survive, and identical rows in different
runs are both kept.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope import rules
from hirescope.schema import HISTORY_COLUMNS, JOBS_COLUMNS, RAW_COLUMNS


def distinct_raw(raw: DataFrame) -> DataFrame:
    """One row per raw record: re-delivered copies share ``(run_id, seq)`` and are identical."""
    return raw.dropDuplicates(["run_id", "seq"])


def drop_blank_titles(raw: DataFrame) -> DataFrame:
    """Remove rows whose title is null or holds only whitespace."""
    return raw.filter(HF.has_non_blank("title"))


def fill_defaults(raw: DataFrame, company=rules.DEFAULT_COMPANY, location=rules.DEFAULT_LOCATION) -> DataFrame:
    """Null company and location get their defaults; empty strings are kept."""
    return raw.fillna({"company": company, "location": location})


def dedupe_listings(raw: DataFrame, scope=("run_id",)) -> DataFrame:
    """Keep the smallest ``seq`` of each ``(title, company)`` within each scope group.

    Comparison is exact (before any trimming or re-casing).  Because the
    rows sharing a ``(run_id, seq)`` are identical copies, the same step also
    removes re-delivered rows.  ``row_number() == 1`` lets Spark insert a
    partial per-group limit before the shuffle, so a hot group costs one row
    per map task, not all of its rows.
    """
    keys = list(scope) + ["title", "company"]
    w = Window.partitionBy(*keys).orderBy(F.col("seq").asc())
    return raw.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def normalize_text(raw: DataFrame) -> DataFrame:
    """Strip and title-case title and company; strip location."""
    return raw.withColumns(
        {
            "title": HF.title_case(HF.strip("title")),
            "company": HF.title_case(HF.strip("company")),
            "location": HF.strip("location"),
        }
    )


def enrich(jobs: DataFrame) -> DataFrame:
    """Add job type, seniority, skills and cleaned salary to normalised rows."""
    return (
        jobs.withColumns(
            {
                "job_type": HF.classify_job_type("title"),
                "seniority": HF.classify_seniority("title"),
                "skills": HF.extract_skills("summary"),
                "salary_clean": HF.clean_salary("salary"),
            }
        )
        .withColumn("skills_mentioned", HF.join_skills("skills"))
        .select(*JOBS_COLUMNS)
    )


def clean_listings(raw: DataFrame, scope=("run_id",)) -> DataFrame:
    """Raw listing records to listing-history rows (with the ``skills`` array).

    Drop blank titles, fill defaults, dedupe within each run, normalise,
    then classify.  Empty input gives no rows.
    """
    raw = raw.select(*RAW_COLUMNS)
    kept = dedupe_listings(fill_defaults(drop_blank_titles(raw)), scope=scope)
    return enrich(normalize_text(kept))


def history_rows(jobs: DataFrame) -> DataFrame:
    """The stored form of cleaned rows: every column except the skills array."""
    return jobs.select(*HISTORY_COLUMNS)


def jobs_from_history(history: DataFrame) -> DataFrame:
    """Rebuild the skills array of stored rows from their joined text."""
    return history.withColumn("skills", HF.split_skills("skills_mentioned")).select(*JOBS_COLUMNS)


# Expected-result SQL (DuckDB) for the cleaning steps, written independently of
# the rule tables above.  The views ``raw_listings`` etc. are the collected
# tables; ``jobs`` is the cleaned history.  RE2 has no White_Space class, so
# Python's whitespace set is spelled out.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NOT_WS = _WS.replace("[", "[^", 1)


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_title(x: str) -> str:
    # Title form of a run's first letter; DuckDB maps case one code point to
    # one, so the letters whose title form differs are listed.
    first = (
        "CASE left(r, 1) WHEN 'ß' THEN 'Ss' "
        "WHEN 'ǆ' THEN 'ǅ' WHEN 'Ǆ' THEN 'ǅ' WHEN 'ǅ' THEN 'ǅ' "
        "WHEN 'ǉ' THEN 'ǈ' WHEN 'Ǉ' THEN 'ǈ' WHEN 'ǈ' THEN 'ǈ' "
        "WHEN 'ǌ' THEN 'ǋ' WHEN 'Ǌ' THEN 'ǋ' WHEN 'ǋ' THEN 'ǋ' "
        "WHEN 'ǳ' THEN 'ǲ' WHEN 'Ǳ' THEN 'ǲ' WHEN 'ǲ' THEN 'ǲ' "
        "ELSE upper(left(r, 1)) END"
    )
    return (
        "array_to_string(list_transform("
        rf"regexp_extract_all({x}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+'), "
        rf"lambda r: CASE WHEN regexp_matches(r, '^[\p{{Lu}}\p{{Ll}}\p{{Lt}}]') "
        f"THEN {first} || lower(substr(r, 2)) ELSE r END), '')"
    )


sql_strip = _sql_strip
sql_title_case = _sql_title

DISTINCT_RAW_SQL = "SELECT DISTINCT * FROM raw_listings"

DROP_BLANK_TITLES_SQL = f"""
SELECT * FROM ({DISTINCT_RAW_SQL})
WHERE title IS NOT NULL AND regexp_matches(title, '{_NOT_WS}')
"""

FILL_DEFAULTS_SQL = f"""
SELECT * REPLACE (coalesce(company, 'Not specified') AS company,
                  coalesce(location, 'Ireland') AS location)
FROM ({DISTINCT_RAW_SQL})
"""

DEDUPE_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT * REPLACE (coalesce(company, 'Not specified') AS company,
                    coalesce(location, 'Ireland') AS location)
  FROM ({DROP_BLANK_TITLES_SQL})
)
QUALIFY row_number() OVER (PARTITION BY run_id, title, company ORDER BY seq) = 1
"""

NORMALIZE_TEXT_SQL = f"""
SELECT run_id, seq,
       {_sql_title(_sql_strip('title'))} AS title,
       {_sql_title(_sql_strip('company'))} AS company,
       {_sql_strip('location')} AS location
FROM ({DISTINCT_RAW_SQL})
"""

_SKILL_WORDS_SQL = [
    "python", "sql", "power bi", "tableau", "excel", "machine learning", "azure", "aws", "gcp", "dbt",
    "airflow", "pandas", "scikit-learn", "tensorflow", "pytorch", "snowflake", "databricks", "spark",
]
_SQL_SKILLS = (
    "list_filter(["
    + ", ".join(
        rf"CASE WHEN regexp_matches(lower(summary), '(^|[^\p{{L}}\p{{N}}_]){w}([^\p{{L}}\p{{N}}_]|$)') "
        f"THEN '{w}' END"
        for w in _SKILL_WORDS_SQL
    )
    + "], lambda s: s IS NOT NULL)"
)

_SQL_SALARY = f"""CASE
  WHEN salary IS NULL OR {_sql_strip('salary')} IN ('Not specified', 'nan', '') THEN 'Not specified'
  WHEN contains(lower(salary), '€') OR contains(lower(salary), '£') OR contains(lower(salary), 'k')
       OR contains(lower(salary), 'per') OR contains(lower(salary), 'year')
       OR contains(lower(salary), 'annual') OR contains(lower(salary), '000')
  THEN {_sql_strip('salary')}
  ELSE 'Not specified' END"""

EXTRACT_SKILLS_SQL = f"""
SELECT run_id, seq, skills, array_to_string(skills, ', ') AS skills_mentioned
FROM (SELECT run_id, seq, {_SQL_SKILLS} AS skills FROM ({DISTINCT_RAW_SQL}))
"""

CLEAN_SALARY_SQL = f"SELECT run_id, seq, salary, {_SQL_SALARY} AS salary_clean FROM ({DISTINCT_RAW_SQL})"

RESOLVE_URL_SQL = f"""
SELECT run_id, seq, url,
       CASE WHEN source = 'VacancyHub.example' AND starts_with(url, '/')
            THEN 'https://www.vacancyhub.example' || url ELSE url END AS url_resolved
FROM ({DISTINCT_RAW_SQL})
"""

CLEAN_LISTINGS_SQL = f"""
SELECT run_id, seq, title, company, location, salary, summary, posted, url, source, search_term,
       scraped_at,
       CASE
         WHEN contains(lower(title), 'intern') OR contains(lower(title), 'internship')
           OR contains(lower(title), 'graduate') OR contains(lower(title), 'grad')
           OR contains(lower(title), 'placement') THEN 'Internship / Graduate'
         WHEN contains(lower(title), 'scientist') OR contains(lower(title), 'science') THEN 'Data Scientist'
         WHEN contains(lower(title), 'engineer') OR contains(lower(title), 'engineering') THEN 'Data Engineer'
         WHEN contains(lower(title), 'bi ') OR contains(lower(title), 'business intelligence')
           OR contains(lower(title), 'power bi') OR contains(lower(title), 'tableau') THEN 'BI / Visualisation'
         WHEN contains(lower(title), 'analyst') THEN 'Data Analyst'
         ELSE 'Other' END AS job_type,
       CASE
         WHEN contains(lower(title), 'intern') OR contains(lower(title), 'internship')
           OR contains(lower(title), 'junior') OR contains(lower(title), 'graduate')
           OR contains(lower(title), 'entry') OR contains(lower(title), 'jr')
           OR contains(lower(title), 'placement') THEN 'Junior / Entry'
         WHEN contains(lower(title), 'senior') OR contains(lower(title), 'sr.')
           OR contains(lower(title), 'lead') OR contains(lower(title), 'principal')
           OR contains(lower(title), 'head') OR contains(lower(title), 'staff') THEN 'Senior'
         WHEN contains(lower(title), 'manager') OR contains(lower(title), 'director')
           OR contains(lower(title), 'vp') OR contains(lower(title), 'chief') THEN 'Manager / Director'
         ELSE 'Mid-Level' END AS seniority,
       array_to_string(skills, ', ') AS skills_mentioned,
       salary_clean,
       skills
FROM (
  SELECT * REPLACE ({_sql_title(_sql_strip('title'))} AS title,
                    {_sql_title(_sql_strip('company'))} AS company,
                    {_sql_strip('location')} AS location),
         {_SQL_SKILLS} AS skills,
         {_SQL_SALARY} AS salary_clean
  FROM ({DEDUPE_LISTINGS_SQL})
)
"""


def with_jobs(sql: str) -> str:
    """Prefix an expected-result query with the cleaned history as CTE ``jobs``."""
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH jobs AS ({CLEAN_LISTINGS_SQL}),\n{body[5:]}"
    return f"WITH jobs AS ({CLEAN_LISTINGS_SQL})\n{body}"
