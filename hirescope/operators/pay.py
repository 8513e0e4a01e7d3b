"""Stated pay: ranges, currency and period read from free salary text, and what roles pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.operators import adverts as AD

_NUMBER = r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?k?"
# A sign directly before another number belongs to that number.
_FIGURE = rf"(?:[€£]\s*)?{_NUMBER}(?:\s*[€£](?!\s*[0-9]))?"
_FIGURE_OR_RANGE = rf"(?:\bup\s+to\s*)?{_FIGURE}(?:\s*(?:-|–|to)\s*{_FIGURE})?"
_PERIOD = r"(?:\b(?:per|an|a)\s+|/\s*)(hour|day|week|month|year|annum)\b"


def _value(number: Column) -> Column:
    return F.regexp_replace(number, "[,k]", "").cast("double") * F.when(number.endswith("k"), 1000.0).otherwise(1.0)


def _numbers(text) -> Column:
    return F.regexp_extract_all(text, F.lit(_NUMBER), F.lit(0))


def parse_salary(jobs: DataFrame) -> DataFrame:
    """``jobs`` with ``salary_min``, ``salary_max``, ``currency`` and ``period`` of ``salary_clean``.

    The pay is the first figure or range that has a currency sign, a ``k`` or a value from 1,000, so
    ``5 days, €40k - €50k`` gives 40,000 to 50,000. ``40 - 50k`` means thousands on both sides, and
    ``up to`` leaves the lower end open. Without a stated period the pay is yearly. All four are null
    for text without pay.
    """

    def is_pay(text: Column) -> Column:
        return text.rlike("[€£]") | F.exists(_numbers(text), lambda n: n.endswith("k") | (_value(n) >= 1000))

    text = F.lower("salary_clean")
    found = F.filter(F.regexp_extract_all(text, F.lit(_FIGURE_OR_RANGE), F.lit(0)), is_pay)
    rows = jobs.withColumn("_pay", F.try_element_at(found, F.lit(1))).withColumn("_numbers", _numbers(F.col("_pay")))
    one, two = F.try_element_at("_numbers", F.lit(1)), F.try_element_at("_numbers", F.lit(2))
    shares_k = two.endswith("k") & ~one.endswith("k") & (_value(one) < 1000)
    rows = rows.withColumns({"_one": _value(one) * F.when(shares_k, 1000.0).otherwise(1.0), "_two": _value(two)})
    sign, period = F.regexp_extract("_pay", "[€£]", 0), F.regexp_extract(text, _PERIOD, 1)
    open_below = F.col("_two").isNull() & F.col("_pay").startswith("up")
    return rows.withColumns(
        {
            "salary_min": F.when(~open_below, F.least("_one", "_two")),
            "salary_max": F.greatest("_one", "_two"),
            "currency": F.when(sign == "€", "EUR").when(sign == "£", "GBP"),
            "period": F.when(F.col("_pay").isNotNull(), F.when(period.isin("", "annum"), "year").otherwise(period)),
        }
    ).drop("_pay", "_numbers", "_one", "_two")


def stated_salaries(jobs: DataFrame) -> DataFrame:
    """The parsed salary of every listing that states one."""
    stated = jobs.where(F.col("salary_clean") != rules.NO_SALARY)
    return parse_salary(stated.select("run_id", "seq", "salary_clean"))


def salary_benchmark(jobs: DataFrame) -> DataFrame:
    """Quartiles of yearly pay in euro per job type and seniority, each advert counted once.

    An advert's pay is the middle of the range that its latest sighting states. Equal pays are counted
    first, so that a group's quartiles need memory only for its distinct pays.
    """
    latest = AD.latest_sightings(jobs, "job_type", "seniority", "salary_clean")
    paid = parse_salary(latest).where("currency = 'EUR' and period = 'year'")
    pay = ((F.col("salary_min") + F.col("salary_max")) / 2).alias("pay")
    counts = paid.select("job_type", "seniority", pay).where("pay is not null")
    counts = counts.groupBy("job_type", "seniority", "pay").agg(F.count("*").alias("n"))
    quartiles = F.percentile("pay", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    found = counts.groupBy("job_type", "seniority").agg(F.sum("n").alias("adverts"), quartiles.alias("q"))
    names = ("pay_p25", "pay_median", "pay_p75")
    return found.select("job_type", "seniority", "adverts", *(F.col("q")[i].alias(name) for i, name in enumerate(names)))
