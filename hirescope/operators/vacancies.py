"""Adverts of one vacancy: on both boards, posted again with other wording, or by an agency and the employer.

Adverts are compared by employer, title, place, text, pay and time. How much each agreement or difference
says is learned from the data itself, without labels: pairs drawn at random show how often unrelated
adverts agree, and expectation-maximisation over the likely pairs finds how often adverts of one vacancy do.
Pairs that are very probably one vacancy are linked, and links are followed.

Likely pairs are neighbours: adverts are sorted within the same employer and title, and within shared rare
parts of their text, and each is compared with the few that follow. So the work grows with the number of
adverts, however many one agency places.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import functions as HF
from hirescope import rules
from hirescope.operators import adverts as AD
from hirescope.operators import pay as P
from hirescope.operators.companies import employer_key
from hirescope.operators.components import connected_components

#: Hashes kept of a text's word triples; the first few also bring adverts together.
SKETCH, TEXT_KEYS = 64, 6
#: Word triples of more different texts than this are a manner of speaking and say nothing about a vacancy.
COMMON = 30
#: An advert is compared with this many that follow it in each sorted group.
NEIGHBOURS = 3
#: Adverts further apart than this were not open for one vacancy.
MAX_GAP_DAYS = 120
MIN_PROBABILITY = 0.9


class Field(NamedTuple):
    """A compared field's levels, and how often adverts of one vacancy are expected to reach each.

    The expectation counts as much as :data:`BELIEF` pairs; beyond these the data decide. That of the text
    stays as it is: without an anchor, the learning would find whatever sets some pairs apart from others,
    such as employers with many vacancies, and not those of one vacancy.
    """

    name: str
    expected: tuple[float, ...]


#: Levels from difference to agreement; where a field can be unknown, that is the last level.
FIELDS = [
    Field("employer", (0.25, 0.7, 0.05)),
    Field("title", (0.03, 0.17, 0.8)),
    Field("place", (0.05, 0.75, 0.2)),
    Field("text", (0.04, 0.16, 0.7, 0.1)),
    Field("pay", (0.05, 0.25, 0.7)),
    Field("time", (0.1, 0.9)),
]
BELIEF = 200.0
ANCHOR = "text"


def profiles(jobs: DataFrame) -> DataFrame:
    """What is compared of each advert, from its latest sighting."""
    latest = AD.latest_sightings(jobs, "source", "title", "company", "location", "summary", "salary_clean")
    words = F.filter(F.split(F.lower(F.coalesce("summary", F.lit(""))), r"[^\p{L}\p{N}+#]+"), lambda w: w != "")
    # Stored, so that the words are split once and not again for each triple.
    rows = P.parse_salary(latest).withColumn("words", words).drop("summary").checkpoint()
    triples = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))), lambda i: F.xxhash64(F.array_join(F.slice("words", i, 3), " "))
    )
    sketched = {
        "text_id": F.xxhash64("words"),
        "long": F.size("words") >= 8,
        "triples": F.slice(F.sort_array(F.array_distinct(triples)), 1, SKETCH),
    }
    # Stored too, as three steps below need the hashes.
    rows = rows.withColumns(sketched).drop("words").checkpoint()
    said = rows.where("long").select("text_id", F.explode("triples").alias("triple")).distinct()
    common = said.groupBy("triple").agg(F.count("*").alias("texts")).where(F.col("texts") > COMMON)
    telling = said.join(common, "triple", "left_anti").groupBy("text_id").agg(F.sort_array(F.collect_list("triple")).alias("sketch"))
    rows = rows.join(telling, "text_id", "left")
    title = F.sort_array(F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}+#]+"), F.lit(0))))
    place = HF.city_bucket_detailed("location")
    vague = [rules.CITY_DETAILED_OTHER, rules.CITY_DETAILED_MISSING, "Remote", "Hybrid"]
    return rows.select(
        "advert_url", "source", "title", "company", "first_seen", "last_seen",
        F.when(F.lower("company") != rules.DEFAULT_COMPANY.lower(), employer_key("company")).alias("employer"),
        title.alias("title_words"),
        F.when(~place.isin(vague), place).alias("place"),
        "sketch",
        F.coalesce("salary_max", "salary_min").alias("pay"),
    )


def _with_levels(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``levels``, the level of each field for the adverts in struct columns ``a`` and ``b``."""

    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    def same(name: str) -> Column:
        return F.when(of("a", name).isNull() | of("b", name).isNull(), 2).otherwise((of("a", name) == of("b", name)).cast("int"))

    common = F.size(F.array_intersect(of("a", "title_words"), of("b", "title_words")))
    alike = common / F.greatest(F.size(F.array_union(of("a", "title_words"), of("b", "title_words"))), F.lit(1))
    # The share of common hashes among the smallest of both texts estimates the share of common triples.
    smallest = F.slice(F.sort_array(F.array_union(of("a", "sketch"), of("b", "sketch"))), 1, SKETCH)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(of("a", "sketch"), of("b", "sketch")))) / F.size(smallest)
    gap = F.date_diff(F.greatest(of("a", "first_seen"), of("b", "first_seen")), F.least(of("a", "last_seen"), of("b", "last_seen")))
    pay = F.abs(of("a", "pay") - of("b", "pay")) <= 0.02 * F.greatest(of("a", "pay"), of("b", "pay"))
    # Columns of their own, as each is compared with two limits.
    pairs = pairs.withColumns({"alike": alike, "shared": shared})
    alike, shared = F.col("alike"), F.col("shared")
    levels = F.struct(
        same("employer").alias("employer"),
        F.when(alike == 1, 2).when(alike >= 0.5, 1).otherwise(0).alias("title"),
        same("place").alias("place"),
        F.when(of("a", "sketch").isNull() | of("b", "sketch").isNull(), 3).when(shared >= 0.4, 2).when(shared >= 0.15, 1).otherwise(0).alias("text"),
        F.when(pay.isNull(), 2).otherwise(pay.cast("int")).alias("pay"),
        (gap <= MAX_GAP_DAYS).cast("int").alias("time"),
    )
    return pairs.withColumn("levels", levels).drop("alike", "shared")


def _neighbours(rows: DataFrame, keys: list[str], order: list[str], count: int) -> DataFrame:
    """Each row's advert ``a`` with those of the ``count`` rows after it in the group of equal ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*order, "advert.advert_url")
    following = F.array(*(F.lead("advert", i).over(window) for i in range(1, count + 1)))
    pairs = rows.select(F.col("advert").alias("a"), following.alias("following"))
    return pairs.select("a", F.explode("following").alias("b")).where("b is not null and a.advert_url != b.advert_url")


def likely_pairs(adverts: DataFrame) -> DataFrame:
    """``a``, ``b``, ``by`` and ``levels`` of pairs that may be one vacancy. ``by`` tells what brought them together."""
    rows = adverts.select(F.struct(*adverts.columns).alias("advert"))
    by_title = rows.where("advert.employer is not null").withColumns(
        {"e": F.col("advert.employer"), "t": F.col("advert.title_words"), "at": F.col("advert.first_seen")}
    )
    by_text = rows.select("advert", F.posexplode(F.slice("advert.sketch", 1, TEXT_KEYS)).alias("i", "key"))
    # Texts that also share their next hashes lie next to each other, also in a group of a common phrase.
    by_text = by_text.withColumn("rest", F.slice("advert.sketch", F.col("i") + 2, 4))
    found = _neighbours(by_title, ["e", "t"], ["at"], NEIGHBOURS).withColumn("by", F.lit("title"))
    found = found.unionByName(_neighbours(by_text, ["key"], ["rest"], NEIGHBOURS).withColumn("by", F.lit("text")))
    a, b = F.least("a.advert_url", "b.advert_url"), F.greatest("a.advert_url", "b.advert_url")
    return _with_levels(found).select(a.alias("a"), b.alias("b"), "by", "levels").dropDuplicates(["a", "b"])


def _random_pairs(adverts: DataFrame) -> DataFrame:
    """Levels of pairs of unrelated adverts: neighbours in an order that has nothing to do with them."""
    rows = adverts.select(F.struct(*adverts.columns).alias("advert"))
    rows = rows.withColumn("group", F.xxhash64("advert.advert_url") % 4096).withColumn("draw", F.xxhash64(F.lit(1), "advert.advert_url"))
    return _with_levels(_neighbours(rows, ["group"], ["draw"], 8)).select("levels")


def _counts(pairs: DataFrame) -> list:
    """How many pairs have each combination of levels; there are a few hundred."""
    return pairs.groupBy("levels").agg(F.count("*").alias("n")).collect()


def _shares(rows: list) -> list[np.ndarray]:
    """For each field, the share of pairs at each level."""
    totals = [np.full(len(f.expected), 0.5) for f in FIELDS]
    for row in rows:
        for field, total in zip(FIELDS, totals):
            total[row.levels[field.name]] += row.n
    return [t / t.sum() for t in totals]


def learn_weights(patterns: np.ndarray, n: np.ndarray, unrelated: list[np.ndarray], given: set[str], steps: int = 200) -> np.ndarray:
    """The probability of one vacancy for each row of ``patterns``, the levels of ``n`` pairs each.

    ``unrelated`` holds each field's shares among unrelated adverts. Fields in ``given`` brought the pairs
    together, so they say nothing about these pairs beyond that.
    """
    matching = [np.array(f.expected) for f in FIELDS]
    used = [i for i, f in enumerate(FIELDS) if f.name not in given]
    share = 0.05
    for _ in range(steps):
        log = sum(np.log(matching[i][patterns[:, i]] / unrelated[i][patterns[:, i]]) for i in used)
        chance = 1 / (1 + np.exp(-np.clip(log + np.log(share / (1 - share)), -50, 50)))
        weight = chance * n
        share = (weight.sum() + 0.05 * BELIEF) / (n.sum() + BELIEF)
        for i in (i for i in used if FIELDS[i].name != ANCHOR):
            seen = np.bincount(patterns[:, i], weight, len(FIELDS[i].expected))
            matching[i] = (seen + BELIEF * np.array(FIELDS[i].expected)) / (weight.sum() + BELIEF)
    return chance


def same_vacancy(jobs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``advert_url``, ``vacancy_url``, ``adverts``, ``source``, ``title`` and ``company`` of each advert.

    ``vacancy_url`` is the smallest link among the adverts of one vacancy, ``adverts`` counts them.
    Intermediate tables are checkpointed in ``spark.checkpoint.dir``.
    """
    adverts = profiles(jobs).checkpoint()
    pairs = likely_pairs(adverts).checkpoint()
    names = [f.name for f in FIELDS]
    chance_levels = _shares(_counts(_random_pairs(adverts)))
    # Pairs brought together by a common phrase have more text in common than others. How much, those
    # show that have neither employer nor title in common.
    phrases = _shares(_counts(pairs.where("by = 'text' and levels.employer = 0 and levels.title = 0")))
    by_text = [phrases[i] if name == "text" else levels for i, (name, levels) in enumerate(zip(names, chance_levels))]
    chosen = []
    for by, unrelated, given in (("title", chance_levels, {"employer", "title"}), ("text", by_text, set())):
        rows = _counts(pairs.where(F.col("by") == by))
        if rows:
            patterns = np.array([[r.levels[name] for name in names] for r in rows])
            chance = learn_weights(patterns, np.array([r.n for r in rows], dtype=float), unrelated, given)
            chosen += [(by, *map(int, p)) for p, c in zip(patterns, chance) if c >= min_probability]
    # A few hundred combinations at most.
    kinds = ", ".join(f"{name} int" for name in names)
    linking = jobs.sparkSession.createDataFrame(chosen, f"by string, {kinds}")
    links = pairs.select("a", "b", "by", "levels.*").join(F.broadcast(linking), ["by", *names], "left_semi").select("a", "b")
    groups = connected_components(links).select(F.col("node").alias("advert_url"), F.col("component").alias("vacancy_url"))
    named = adverts.join(groups, "advert_url", "left").withColumn("vacancy_url", F.coalesce("vacancy_url", "advert_url"))
    sizes = groups.groupBy("vacancy_url").agg(F.count("*").alias("adverts"))
    return named.join(sizes, "vacancy_url", "left").select(
        "advert_url", "vacancy_url", F.coalesce("adverts", F.lit(1)).cast("long").alias("adverts"), "source", "title", "company"
    )
