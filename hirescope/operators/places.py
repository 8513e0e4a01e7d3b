"""Which place a free-text location names, also when it is misspelled.

Misspelled words are looked up in an index of the places' names with one letter left out: two words that
differ by one letter become equal when the right letter is dropped from either or both. So a word meets the
few names like it and is never compared with the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Irish counties, the larger cities' first.
COUNTIES = (
    "Dublin, Cork, Limerick, Galway, Waterford, Antrim, Armagh, Carlow, Cavan, Clare, Derry, Donegal, Down, Fermanagh, Kerry, "
    "Kildare, Kilkenny, Laois, Leitrim, Longford, Louth, Mayo, Meath, Monaghan, Offaly, Roscommon, Sligo, Tipperary, Tyrone, "
    "Westmeath, Wexford, Wicklow"
).split(", ")
#: Shorter names are too easily confused with other words to be misspelled.
MIN_LETTERS = 6


def _keys(word: Column) -> Column:
    """``word`` as it is and with each of its letters left out."""
    return F.array_distinct(
        F.concat(
            F.array(word),
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
                lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))),
            ),
        )
    )


def place_names(jobs: DataFrame, places: list[str] = COUNTIES) -> DataFrame:
    """``location``, ``place`` and ``listings`` for each distinct location text of ``jobs``.

    ``place`` is the listed place that equals one of the location's words (runs of letters, in any case);
    failing that, one of at least six letters that differs from a word by one letter inserted, dropped or
    replaced; otherwise null. If several qualify alike, the first in the list wins.
    """
    spark = jobs.sparkSession
    locations = jobs.groupBy("location").agg(F.count("*").alias("listings"))
    found = F.transform(F.regexp_extract_all("location", F.lit(r"(?U)\p{L}+"), F.lit(0)), F.lower)
    words = locations.select("location", F.explode(F.array_distinct(found)).alias("word"))
    listed = spark.createDataFrame([(i, p) for i, p in enumerate(places)], "rank int, place string")
    listed = listed.withColumn("name", F.lower("place"))
    index = listed.withColumn("key", F.explode(F.when(F.length("name") >= MIN_LETTERS, _keys(F.col("name"))).otherwise(F.array("name"))))
    near = words.select("word").distinct().withColumn("key", F.explode(_keys(F.col("word")))).join(index, "key")
    letters = F.levenshtein("word", "name")
    near = near.where((letters == 0) | (letters == 1) & (F.length("name") >= MIN_LETTERS))
    best = near.groupBy("word").agg(F.min(F.struct(letters.alias("letters"), "rank", "place")).alias("best"))
    named = words.join(best, "word").groupBy("location").agg(F.min("best")["place"].alias("place"))
    return locations.join(named, "location", "left").select("location", "place", "listings")


# Expected-result SQL (DuckDB) over the cleaned history ``jobs``.
PLACE_NAMES_SQL = f"""
WITH places AS (SELECT unnest({COUNTIES}) AS place, unnest(range({len(COUNTIES)})) AS rank),
locations AS (SELECT location, count(*) AS listings FROM jobs GROUP BY location),
words AS (SELECT location, lower(unnest(regexp_extract_all(location, '\\p{{L}}+'))) AS word FROM locations),
named AS (
  SELECT location, arg_min(place, (levenshtein(word, lower(place)), rank)) AS place FROM words, places
  WHERE word = lower(place) OR length(place) >= {MIN_LETTERS} AND levenshtein(word, lower(place)) = 1 GROUP BY location)
SELECT location, place, listings FROM locations LEFT JOIN named USING (location)
"""
