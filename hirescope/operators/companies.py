"""Employer resolution: merge company names that denote one employer.

Names that differ only in legal form or country suffix (``Ltd``,
``Ltd.``, ``Limited``, ``DAC``, ``plc``, ``Ireland``, ``& Co`` ...),
punctuation, spacing or case resolve to one employer key.  The key is a
column expression; the report groups companies first (one row per
distinct name, a partial aggregate however hot a name is) and resolves
keys over those distinct names only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import as_column

# Trailing words that mark a legal form or a country rather than a name,
# removed repeatedly from the end of the name.
LEGAL_SUFFIXES = [
    "ltd", "limited", "plc", "dac", "uc", "clg", "teoranta", "teo", "inc", "llc", "gmbh",
    "co", "ireland", "irl", "ie",
]


def employer_key(company) -> Column:
    """Lower-cased name without punctuation, ``&``/``and`` joiners at the end, or legal suffixes.

    A country after ``of`` is part of the name: Bank of Ireland.
    """
    c = F.lower(as_column(company))
    c = F.regexp_replace(c, r"[^\p{L}\p{N}&]+", " ")
    words = "|".join(LEGAL_SUFFIXES)
    # Strip trailing suffix words (and a dangling "&" / "and") until none is left.
    c = F.regexp_replace(c, r"(?:(?<!\bof)\s+(?:&|and|" + words + r"))+\s*$", "")
    c = F.regexp_replace(F.trim(c), r"\s+", " ")
    return F.when(c == F.lit(""), F.lower(F.trim(as_column(company)))).otherwise(c)


def company_alias_resolution(jobs: DataFrame) -> DataFrame:
    """``company, employer_key, employer, company_listings, employer_listings, variants``.

    ``employer`` is the employer's most listed name (ties: the greatest name),
    ``variants`` the number of distinct names merged into it.
    """
    names = jobs.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("company_listings")
    )
    keyed = names.withColumn("employer_key", employer_key("company"))
    employers = keyed.groupBy("employer_key").agg(
        F.max(F.struct("company_listings", "company")).getField("company").alias("employer"),
        F.sum("company_listings").alias("employer_listings"),
        F.count(F.lit(1)).alias("variants"),
    )
    return keyed.join(employers, "employer_key").select(
        "company", "employer_key", "employer", "company_listings", "employer_listings", "variants"
    )
