"""Readers of the collected tables, always under a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from hirescope import schema

TABLE_SCHEMAS = {
    "raw_listings": schema.RAW_LISTINGS,
    "listing_pages": schema.LISTING_PAGES,
    "crawl_runs": schema.CRAWL_RUNS,
    "listing_reviews": schema.LISTING_REVIEWS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one collected table from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_listings")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def crawl_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_runs")


def listing_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_reviews")
