"""When adverts were posted, worked out from the date texts of all their sightings.

A date text such as ``3 days ago`` or ``30+ days ago`` limits the posting date from the day it was seen.
An advert seen again says so once more in other words; the dates that all its sightings allow are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope.functions.text import WHITESPACE_CLASS

#: Minutes in each unit; a month counts as 30 days.
UNITS = {"minute": 1, "hour": 60, "day": 1440, "week": 10080, "month": 43200}
_AGO = rf"^([0-9]{{1,4}})(\+?)({'|'.join(UNITS)})s?ago$"


def date_limits(posted, seen_at) -> tuple[Column, Column]:
    """The first and the last date that a date text seen at ``seen_at`` allows; null where it sets no limit."""
    seen = F.col(seen_at)
    text = F.lower(F.regexp_replace(posted, f"(?U)[{WHITESPACE_CLASS}]+", ""))
    stated = F.try_to_date(F.regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), "yyyy-MM-dd")
    number, plus, unit = (F.regexp_extract(text, _AGO, i) for i in (1, 2, 3))
    minutes = F.coalesce(*(F.when(unit == name, F.lit(n)) for name, n in UNITS.items()))

    def before(count: Column) -> Column:
        return F.to_date(seen - F.make_dt_interval(mins=(count * minutes).cast("int")))

    count = F.when(number != "", number.cast("int"))
    today, yesterday = F.when(text.isin("today", "justposted"), F.to_date(seen)), F.when(text == "yesterday", F.date_sub(F.to_date(seen), 1))
    exact = F.coalesce(stated, today, yesterday)
    return F.coalesce(exact, F.when(plus == "", before(count + 1))), F.coalesce(exact, before(count))


def posting_dates(jobs: DataFrame) -> DataFrame:
    """``advert_url``, ``posted_from``, ``posted_to`` and ``conflict`` for each advert.

    The two dates are the first and the last that all sightings allow; ``posted_from`` is null if nothing
    limits it. No advert was posted after it was seen. ``conflict`` marks adverts whose sightings contradict
    each other; they have no dates.
    """
    keyed = jobs.withColumn("advert_url", HF.advert_key("url", "source")).where("advert_url is not null")
    first, last = date_limits("posted", "scraped_at")
    found = keyed.groupBy("advert_url").agg(
        F.max(first).alias("first"), F.min(F.least(last, F.to_date("scraped_at"))).alias("last")
    )
    conflict = F.coalesce(F.col("first") > F.col("last"), F.lit(False))
    return found.select(
        "advert_url", F.when(~conflict, F.col("first")).alias("posted_from"), F.when(~conflict, F.col("last")).alias("posted_to"),
        conflict.alias("conflict"),
    )


# Expected-result SQL (DuckDB) over the cleaned history ``jobs``.
POSTING_DATES_SQL = r"""
WITH said AS (
  SELECT split_part(CASE WHEN source = 'VacancyHub.example' AND starts_with(url, '/')
                         THEN 'https://www.vacancyhub.example' || url ELSE url END, '?', 1) AS advert_url,
         scraped_at, lower(regexp_replace(posted, '\s+', '', 'g')) AS said FROM jobs WHERE url <> ''),
parts AS (
  SELECT *, try_cast(regexp_extract(said, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
         try_cast(regexp_extract(said, '^([0-9]{1,4})\+?(minute|hour|day|week|month)s?ago$', 1) AS INT) AS n,
         contains(said, '+') AS more,
         CASE regexp_extract(said, '(minute|hour|day|week|month)s?ago$', 1) WHEN 'minute' THEN INTERVAL 1 MINUTE
           WHEN 'hour' THEN INTERVAL 1 HOUR WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
           WHEN 'month' THEN INTERVAL 30 DAY END AS unit
  FROM said),
limits AS (
  SELECT advert_url, scraped_at::DATE AS seen,
         CASE WHEN day IS NOT NULL THEN day WHEN said IN ('today', 'justposted') THEN scraped_at::DATE
              WHEN said = 'yesterday' THEN scraped_at::DATE - 1 WHEN NOT more THEN (scraped_at - (n + 1) * unit)::DATE END AS a,
         CASE WHEN day IS NOT NULL THEN day WHEN said IN ('today', 'justposted') THEN scraped_at::DATE
              WHEN said = 'yesterday' THEN scraped_at::DATE - 1 ELSE (scraped_at - n * unit)::DATE END AS b
  FROM parts),
both_ends AS (SELECT advert_url, max(a) AS a, least(min(b), min(seen)) AS b FROM limits GROUP BY advert_url)
SELECT advert_url, CASE WHEN a > b THEN NULL ELSE a END AS posted_from, CASE WHEN a > b THEN NULL ELSE b END AS posted_to,
       coalesce(a > b, false) AS conflict
FROM both_ends
"""
