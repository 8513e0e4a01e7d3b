"""Approximate reports for very large histories, built on Spark's sketch aggregates.

``approx_count_distinct`` (HyperLogLog++) and ``approx_top_k`` (a
frequent-items sketch) both merge partial sketches across tasks, so the
shuffle carries one small sketch per task instead of distinct values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import functions as HF

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Items tracked by the heavy-hitter sketch; its count error is below
# 3.5 / capacity of all rows, i.e. far below 0.5% at this size.
TOP_K_CAPACITY = 10000


def approx_overview(jobs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The overview row with estimated distinct companies and titles."""
    return jobs.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.approx_count_distinct("company", rsd).alias("unique_companies"),
        F.approx_count_distinct("title", rsd).alias("unique_job_titles"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
    )


def approx_top_companies(jobs: DataFrame, n: int = 20, capacity: int = TOP_K_CAPACITY) -> DataFrame:
    """The ``n`` companies with most listings, by a mergeable frequent-items sketch."""
    top = jobs.select(F.expr(f"approx_top_k(company, {int(n)}, {int(capacity)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("company"), F.col("t.count").cast("long").alias("open_roles")
    )


def approx_weekly_companies(jobs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per week: exact listings and an estimate of distinct hiring companies."""
    return (
        jobs.groupBy(HF.week_start("scraped_at").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("listings"), F.approx_count_distinct("company", rsd).alias("companies"))
        .orderBy("week_start")
    )
