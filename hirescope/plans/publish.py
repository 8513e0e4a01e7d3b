"""Derived versions of the listing history: tables for business-intelligence tools, and new labels.

Both write to a new folder and leave every earlier version as it is, so readers are never disturbed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope import rules
from hirescope.plans import reports
from hirescope.sources import storage as S


def member_key(*columns: str) -> Column:
    """A key that depends on nothing but a dimension member's values, so that it never changes."""
    return F.md5(F.to_json(F.struct(*columns)))


def star_schema(jobs: DataFrame) -> dict[str, DataFrame]:
    """The listing history as one fact table, four dimensions and the skills of each listing."""
    date = HF.scrape_date("scraped_at").alias("date_key")
    company, location = member_key("company").alias("company_key"), member_key("location").alias("location_key")
    role = member_key("job_type", "seniority").alias("role_key")
    city, week = HF.city_bucket_detailed("location").alias("city"), HF.week_start("date_key").alias("week_start")
    return {
        "fact_listing": jobs.select("run_id", "seq", "source", "scraped_at", company, location, role, date),
        "dim_company": jobs.select("company").distinct().select(company, "company"),
        "dim_location": jobs.select("location").distinct().select(location, "location", city),
        "dim_role": jobs.select("job_type", "seniority").distinct().select(role, "job_type", "seniority"),
        "dim_date": jobs.select(date).distinct().select("date_key", week),
        "bridge_listing_skill": jobs.select("run_id", "seq", F.explode("skills").alias("skill")),
    }


def publish_star_schema(jobs: DataFrame, folder: str) -> DataFrame:
    """Write the star schema into the new ``folder``; return the number of rows of each table."""
    spark, counts = jobs.sparkSession, []
    for name, table in star_schema(jobs).items():
        table.write.parquet(f"{folder}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
        counts.append(written.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")))
    return reduce(DataFrame.union, counts)


def relabel_history(
    history: DataFrame,
    path: str,
    vocabulary: Sequence[str] = tuple(rules.SKILLS),
    job_type_rules=rules.JOB_TYPE_RULES,
    seniority_rules=rules.SENIORITY_RULES,
) -> DataFrame:
    """Write ``history`` with labels by other rules to the new ``path``; return the rows whose labels changed."""
    labels = {
        "job_type": HF.classify_job_type("title", job_type_rules),
        "seniority": HF.classify_seniority("title", seniority_rules),
        "skills_mentioned": HF.join_skills(HF.extract_skills("summary", vocabulary)),
    }
    if S.history_exists(history.sparkSession, path):
        raise ValueError(f"{path} already exists")
    S.write_history(history.withColumns(labels), path)
    both = history.select("run_id", "seq", F.struct(*labels).alias("old"), F.struct(*(v.alias(c) for c, v in labels.items())).alias("new"))
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    old_skills = F.col("old.skills_mentioned").alias("old_skills")
    return changed.select("run_id", "seq", "new.job_type", "new.seniority", old_skills, "new.skills_mentioned")


# Ready-made jobs over a folder of collected tables, writing under the cluster's shared folder.


def publish_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_star_schema(reports.jobs(spark, folder), S.fresh_folder(spark, "star-schema"))


def relabel_history_job(
    spark: SparkSession, folder: str, more_skills: Sequence[str] = ("mysql", "pyspark", "sqlalchemy")
) -> DataFrame:
    """Tag the stored listings with ``more_skills`` besides the known ones."""
    return relabel_history(reports.jobs(spark, folder), S.fresh_folder(spark, "history"), [*rules.SKILLS, *more_skills])
