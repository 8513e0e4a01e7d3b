"""Standing questions about the market, and how well the keyword rules answer them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope import rules


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part * 100.0, whole)


def weekly_insights(jobs: DataFrame, leaders: Sequence[str] = ("sql", "python")) -> DataFrame:
    """Per week: shares of Dublin, flexible work and internships, who states pay, and how skills compare.

    ``skill_lead`` is how many times as often the less wanted of ``leaders`` is asked for as the most
    wanted other skill; ``skill_overlap_pct`` the share of skills that both senior and junior roles ask for.
    """
    weekly = jobs.withColumn("week_start", HF.week_start("scraped_at"))
    city, listings = HF.city_bucket("location"), F.count("*")
    intern, paid = F.col("job_type") == rules.INTERN_LABEL, F.col("salary_clean") != rules.NO_SALARY
    shares = weekly.groupBy("week_start").agg(
        listings.alias("listings"),
        _pct(F.count_if(city == "Dublin"), listings).alias("dublin_pct"),
        _pct(F.count_if(city.isin("Remote", "Hybrid / Flexible")), listings).alias("flexible_pct"),
        _pct(F.count_if(intern), listings).alias("intern_pct"),
        _pct(F.count_if(intern & paid), F.count_if(intern)).alias("intern_salary_pct"),
        _pct(F.count_if(~intern & paid), F.count_if(~intern)).alias("other_salary_pct"),
    )
    mentions = weekly.select("week_start", "seniority", F.explode(F.array_distinct("skills")).alias("skill"))
    mentions = mentions.groupBy("week_start", "skill").agg(
        F.count("*").alias("n"),
        F.bool_or(F.col("seniority") == rules.SENIOR_LABEL).alias("senior"),
        F.bool_or(F.col("seniority") == rules.JUNIOR_LABEL).alias("junior"),
    )
    leading = [F.coalesce(F.max(F.when(F.col("skill") == s, F.col("n"))), F.lit(0)) for s in leaders]
    others = F.max(F.when(~F.col("skill").isin(*leaders), F.col("n")))
    skills = mentions.groupBy("week_start").agg(
        F.try_divide(F.least(*leading), others).alias("skill_lead"),
        _pct(F.count_if(F.col("senior") & F.col("junior")), F.count_if(F.col("senior") | F.col("junior"))).alias(
            "skill_overlap_pct"
        ),
    )
    return shares.join(skills, "week_start", "left")


def learning_path(jobs: DataFrame, vocabulary: Sequence[str] = tuple(rules.SKILLS)) -> DataFrame:
    """The order in which to learn skills so that each next one opens the most listings.

    A listing is open to someone who knows all skills it mentions. Ties go to the skill that comes first
    in ``vocabulary``. Listings are first counted by their set of skills; each step then aggregates these
    counts and returns at most one number for each skill.
    """
    spark = jobs.sparkSession
    sets = jobs.select(F.array_distinct("skills").alias("skills")).where(F.size("skills") > 0)
    sets = sets.groupBy("skills").agg(F.count("*").alias("n")).checkpoint()
    total = sets.agg(F.sum("n")).first()[0]
    known, path, before = [], [], 0
    while len(known) < len(vocabulary):
        missing = F.array_except("skills", F.array(*map(F.lit, known)).cast("array<string>"))
        nearly_open = sets.select("n", missing.alias("missing")).where(F.size("missing") <= 1)
        opened_by = nearly_open.groupBy(F.try_element_at("missing", F.lit(1)).alias("skill")).agg(F.sum("n").alias("n"))
        counts = {row.skill: row.n for row in opened_by.collect()}
        best = max((s for s in vocabulary if s not in known), key=lambda s: counts.get(s, 0))
        now = counts.get(None, 0) + counts.get(best, 0)
        known.append(best)
        path.append((len(known), best, now, now - before, now * 100 / total if total else None))
        before = now
    return spark.createDataFrame(path, "step long, skill string, open_listings long, gained long, open_pct double")


def keyword_rule_audit(jobs: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each keyword of the job type and seniority rules: listings it decides, and how reviewers judge them.

    The deciding keyword is the first one, in rule order, that a title holds; it is empty where no rule
    matches. Listings without reviews count only as ``listings``.
    """
    title = F.lower("title")

    def decided(rule_set: str, rule_list, label: str) -> Column:
        keyword = HF.first_match(title, [(k, [k]) for _, keywords in rule_list for k in keywords], "")
        return F.struct(F.lit(rule_set).alias("rule_set"), keyword.alias("keyword"), F.col(label).alias("label"))

    both = F.array(
        decided("job_type", rules.JOB_TYPE_RULES, "job_type"), decided("seniority", rules.SENIORITY_RULES, "seniority")
    )
    rows = jobs.select("run_id", "seq", F.inline(both))
    judged = reviews.select(
        "run_id",
        "seq",
        F.explode(F.create_map(F.lit("job_type"), "job_type_label", F.lit("seniority"), "seniority_label")).alias(
            "rule_set", "judged"
        ),
    ).where("judged is not null")
    keys = ["rule_set", "keyword", "label"]
    listings = rows.groupBy(*keys).agg(F.count("*").alias("listings"))
    reviewed = rows.join(judged, ["run_id", "seq", "rule_set"]).groupBy(*keys).agg(
        F.count("*").alias("reviews"), F.count_if(F.col("judged") == F.col("label")).alias("agreeing")
    )
    return listings.join(reviewed, keys, "left").fillna(0, ["reviews", "agreeing"])


# Expected-result SQL (DuckDB) over the cleaned history ``jobs``.
WEEKLY_INSIGHTS_SQL = """
WITH j AS (SELECT *, date_trunc('week', scraped_at)::DATE AS week_start, job_type = 'Internship / Graduate' AS intern,
             salary_clean <> 'Not specified' AS paid FROM jobs),
m AS (SELECT week_start, skill, count(*) AS n, bool_or(seniority = 'Senior') AS s, bool_or(seniority = 'Junior / Entry') AS e
      FROM (SELECT week_start, seniority, unnest(skills) AS skill FROM j) GROUP BY ALL),
k AS (SELECT week_start,
        least(coalesce(max(n) FILTER (skill = 'sql'), 0), coalesce(max(n) FILTER (skill = 'python'), 0))
          / max(n) FILTER (skill NOT IN ('sql', 'python')) AS skill_lead,
        100 * count(*) FILTER (s AND e) / nullif(count(*) FILTER (s OR e), 0) AS skill_overlap_pct
      FROM m GROUP BY ALL)
SELECT week_start, count(*) AS listings,
  100 * avg((location ILIKE '%dublin%')::INT) AS dublin_pct,
  100 * avg((NOT regexp_matches(location, 'dublin|cork|limerick|galway', 'i')
             AND regexp_matches(location, 'remote|hybrid', 'i'))::INT) AS flexible_pct,
  100 * avg(intern::INT) AS intern_pct,
  100 * avg(paid::INT) FILTER (intern) AS intern_salary_pct,
  100 * avg(paid::INT) FILTER (NOT intern) AS other_salary_pct,
  any_value(skill_lead) AS skill_lead, any_value(skill_overlap_pct) AS skill_overlap_pct
FROM j LEFT JOIN k USING (week_start) GROUP BY week_start
"""
