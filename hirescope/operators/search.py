"""Search over adverts by words, the most relevant first, from a stored index that grows with each run.

The index has two tables. ``adverts`` holds what each run showed of each advert, with a partition for each
update; a run that was added again counts as the latest update has it. ``postings`` holds how often each word occurs in each text of an advert,
partitioned by a hash of the word, so a search reads only the partitions of its words. A text seen again is
not indexed again, and a text that an advert no longer has is passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope.sources import storage as S

SEARCHED = ("title", "company", "location", "summary")
#: Partitions of the postings.
WORD_GROUPS = 64
#: BM25: how fast repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
ADVERTS = "advert_url string, scraped_at timestamp_ntz, seq bigint, title string, company string, text_id bigint, words bigint, run_id bigint, added bigint"
POSTINGS = "word string, advert_url string, text_id bigint, times bigint, word_group int"


def split_words(*texts) -> Column:
    """The words of all texts in order, repeats kept: runs of letters and digits in lower case."""
    whole = F.concat_ws(" ", *texts)
    return F.transform(F.regexp_extract_all(whole, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _word_group(word) -> Column:
    return F.pmod(F.hash(word), F.lit(WORD_GROUPS))


def _stored(spark: SparkSession, path: str, fields: str) -> DataFrame:
    return spark.read.schema(fields).parquet(path) if S.history_exists(spark, path) else spark.createDataFrame([], fields)


def _current(adverts: DataFrame) -> DataFrame:
    """The rows of ``adverts`` that count: each run's from the latest update that had it."""
    latest = adverts.groupBy("run_id").agg(F.max("added").alias("added"))
    return adverts.join(latest, ["run_id", "added"]).where("advert_url is not null")


def add_runs(jobs: DataFrame, path: str) -> None:
    """Add the runs of ``jobs`` to the index at ``path``, which is created if needed.

    Only these runs' texts are split into words. An update that failed can be repeated.
    """
    spark = jobs.sparkSession
    keyed = jobs.withColumn("advert_url", HF.advert_key("url", "source")).where("advert_url is not null")
    shown = F.max_by(F.struct("scraped_at", "seq", *SEARCHED), F.struct("scraped_at", "seq"))
    latest = keyed.groupBy("run_id", "advert_url").agg(shown.alias("shown")).select("run_id", "advert_url", "shown.*")
    latest = latest.withColumn("split", split_words(*SEARCHED)).withColumn("text_id", F.xxhash64("split")).checkpoint()

    stored = _stored(spark, f"{path}/adverts", ADVERTS)
    known = stored.select("advert_url", "text_id").distinct()
    new = latest.dropDuplicates(["advert_url", "text_id"]).join(known, ["advert_url", "text_id"], "left_anti")
    counts = new.select("advert_url", "text_id", F.explode("split").alias("word")).groupBy("word", "advert_url", "text_id")
    postings = counts.agg(F.count("*").alias("times")).withColumn("word_group", _word_group("word"))
    postings = postings.hint("rebalance", "word_group").sortWithinPartitions("word_group", "word")
    postings.write.mode("append").partitionBy("word_group").parquet(f"{path}/postings")

    adverts = latest.select("advert_url", "scraped_at", "seq", "title", "company", "text_id", F.size("split").cast("long").alias("words"), "run_id")
    # A row without an advert for each run, so that a run which has lost all of them is replaced too.
    adverts = adverts.unionByName(jobs.select("run_id").distinct(), allowMissingColumns=True)
    added = (stored.agg(F.max("added")).first()[0] or 0) + 1
    adverts.withColumn("added", F.lit(added).cast("long")).write.mode("append").partitionBy("added").parquet(f"{path}/adverts")


def search(spark: SparkSession, path: str, text: str) -> DataFrame:
    """``advert_url``, ``title``, ``company`` and ``score`` of adverts with a word of ``text``, highest scores first.

    Each advert counts with its latest sighting. The score is BM25: words that few adverts have count more,
    repeats count less and less, and long texts are held back.
    """
    seen = F.struct("scraped_at", "run_id", "seq")
    adverts = _current(_stored(spark, f"{path}/adverts", ADVERTS))
    shown = F.max_by(F.struct("title", "company", "text_id", "words"), seen).alias("shown")
    latest = adverts.groupBy("advert_url").agg(shown).select("advert_url", "shown.*")
    wanted = spark.createDataFrame([(text,)], "text string").select(F.explode(F.array_distinct(split_words("text"))).alias("word"))
    wanted = [tuple(r) for r in wanted.select("word", _word_group("word")).collect()]
    postings = _stored(spark, f"{path}/postings", POSTINGS)
    postings = postings.where(F.col("word_group").isin([g for _, g in wanted]) & F.col("word").isin([w for w, _ in wanted]))
    # An update that was repeated may have written a posting twice.
    postings = postings.select("word", "advert_url", "text_id", "times").distinct()
    found = latest.join(postings, ["advert_url", "text_id"])
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    totals = latest.agg(F.count("*").alias("adverts"), F.avg("words").alias("mean_words"))
    rarity = F.log(1 + (F.col("adverts") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("words") / F.col("mean_words")
    weight = rarity * F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * length)
    # One row for each searched word, and one of totals.
    weighed = found.join(F.broadcast(holders.join(totals)), "word")
    scores = weighed.groupBy("advert_url").agg(F.first("title").alias("title"), F.first("company").alias("company"), F.sum(weight).alias("score"))
    return scores.orderBy(F.desc("score"), "advert_url")


# Expected-result SQL (DuckDB) over the cleaned history ``jobs``, for DEFAULT_SEARCH.
DEFAULT_SEARCH = "senior python engineer dublin"
RANKED_SEARCH_SQL = rf"""
WITH latest AS (
  SELECT split_part(CASE WHEN source = 'VacancyHub.example' AND starts_with(url, '/')
                         THEN 'https://www.vacancyhub.example' || url ELSE url END, '?', 1) AS advert_url, *
  FROM jobs WHERE url <> ''
  QUALIFY row_number() OVER (PARTITION BY advert_url ORDER BY scraped_at DESC, run_id DESC, seq DESC) = 1),
split AS (
  SELECT advert_url, title, company, list_transform(
    regexp_extract_all(concat_ws(' ', title, company, location, summary), '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w)) AS words
  FROM latest),
wanted AS (SELECT DISTINCT unnest(string_split('{DEFAULT_SEARCH}', ' ')) AS word),
hits AS (
  SELECT advert_url, title, company, word, len(words) AS l, len(list_filter(words, lambda w: w = word)) AS f
  FROM split, wanted WHERE list_contains(words, word)),
weights AS (SELECT word, (SELECT count(*) FROM split) AS total, count(*) AS n FROM hits GROUP BY word)
SELECT advert_url, title, company,
       sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / (SELECT avg(len(words)) FROM split)))) AS score
FROM hits JOIN weights USING (word) GROUP BY advert_url, title, company
"""
