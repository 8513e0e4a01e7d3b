"""Edge cases of the column expressions, on small rows built here."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirescope import functions as HF


def _apply(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


TITLES = [
    # title, normalised, job type, seniority
    ("senior data scientist", "Senior Data Scientist", "Data Scientist", "Senior"),
    ("Internal Audit Analyst", "Internal Audit Analyst", "Internship / Graduate", "Junior / Entry"),
    ("grad analyst", "Grad Analyst", "Internship / Graduate", "Mid-Level"),
    ("data science engineer", "Data Science Engineer", "Data Scientist", "Mid-Level"),
    ("BI analyst", "Bi Analyst", "BI / Visualisation", "Mid-Level"),
    ("head of BI", "Head Of Bi", "Other", "Senior"),
    ("sr. data analyst", "Sr. Data Analyst", "Data Analyst", "Senior"),
    ("sr data analyst", "Sr Data Analyst", "Data Analyst", "Mid-Level"),
    ("senior analytics manager", "Senior Analytics Manager", "Other", "Senior"),
    ("VP AI/ML engineering", "Vp Ai/Ml Engineering", "Data Engineer", "Manager / Director"),
    ("data entry clerk", "Data Entry Clerk", "Other", "Junior / Entry"),
]


def test_title_rules(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TITLES], "title string")
    norm = df.select(HF.title_case(HF.strip("title")).alias("t"))
    got = norm.select("t", HF.classify_job_type("t"), HF.classify_seniority("t")).collect()
    assert [tuple(r) for r in got] == [(n, j, s) for _, n, j, s in TITLES]


def test_null_title_labels(spark):
    df = spark.createDataFrame([(None,)], "t string")
    r = df.select(HF.classify_job_type("t"), HF.classify_seniority("t")).first()
    assert tuple(r) == ("Other", "Mid-Level")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("o'neill data", "O'Neill Data"),
        ("ai/ml", "Ai/Ml"),
        ("3m", "3M"),
        ("mcKENNA", "Mckenna"),
        ("DATA ENGINEER", "Data Engineer"),
        ("ßtraße", "Sstraße"),
        ("ǆungla", "ǅungla"),
        ("DÚN LAOGHAIRE", "Dún Laoghaire"),
    ],
)
def test_title_case_examples(spark, text, expected):
    assert _apply(spark, [text], HF.title_case) == [expected]
    assert expected == text.title()


def test_strip_all_python_whitespace(spark):
    # Every character Python's str.strip() removes, plus a zero-width space that it keeps.
    ws = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    values = [ws + "a b" + ws, "​x​", "", None, "\t\n"]
    assert _apply(spark, values, HF.strip) == [v.strip() if v is not None else None for v in values]


_ALPHABET = st.sampled_from(list("abcXYZ éÉúÚßǆǄ'/-3 \t  .&()") + ["​"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python(spark, texts):
    got = _apply(spark, texts, lambda c: HF.title_case(HF.strip(c)))
    assert got == [t.strip().title() for t in texts]


@pytest.mark.parametrize(
    "summary,expected",
    [
        ("Spark, T-SQL and PYTHON; python", "python, sql, spark"),
        ("MySQL, PySpark, excellent", ""),
        ("SparkSQL and machine-learning", ""),
        ("power bi_x power bi", "power bi"),
        ("Machine Learning with scikit-learn on AWS/GCP", "machine learning, aws, gcp, scikit-learn"),
        ("", ""),
        (None, ""),
    ],
)
def test_extract_skills(spark, summary, expected):
    got = _apply(spark, [summary], lambda c: HF.join_skills(HF.extract_skills(c)))
    assert got == [expected]


@pytest.mark.parametrize(
    "salary,expected",
    [
        (" 60k ", "60k"),
        ("Competitive package", "Competitive package"),
        ("Depends on experience", "Depends on experience"),
        ("Competitive", "Not specified"),
        ("$50", "Not specified"),
        ("nan", "Not specified"),
        (" Not specified ", "Not specified"),
        ("", "Not specified"),
        (None, "Not specified"),
        ("€45,000 - €55,000", "€45,000 - €55,000"),
    ],
)
def test_clean_salary(spark, salary, expected):
    assert _apply(spark, [salary], HF.clean_salary) == [expected]


def test_city_buckets(spark):
    values = ["Remote - DUBLIN", "Waterford", "Dún Laoghaire", "Galway (Remote)", "hybrid", "", None, "CORK"]
    assert _apply(spark, values, HF.city_bucket) == [
        "Dublin", "Other / Not Specified", "Other / Not Specified", "Galway", "Hybrid / Flexible",
        "Other / Not Specified", "Other / Not Specified", "Cork",
    ]
    assert _apply(spark, values + ["Hybrid remote in Dublin", "Ireland"], HF.city_bucket_detailed) == [
        "Dublin", "Waterford", "Other", "Galway", "Hybrid", "Other", "Not Specified", "Cork", "Dublin", "Other",
    ]


def test_work_model(spark):
    df = spark.createDataFrame(
        [("Analyst (Hybrid)", "remote days"), ("Analyst", None), ("HYBRID role", ""), (None, "remote")],
        "title string, summary string",
    )
    got = [r[0] for r in df.select(HF.work_model("title", "summary")).collect()]
    assert got == ["Remote", "On-site / Not Specified", "Hybrid", "On-site / Not Specified"]


def test_calendar_keys(spark):
    days = [dt.datetime(2025, 1, 2, 10), dt.datetime(2023, 12, 4), dt.datetime(2024, 12, 2), dt.datetime(2024, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = df.select(HF.week_num("ts"), HF.scrape_date("ts"), HF.week_start("ts")).collect()
    assert [r[0] for r in got] == ["00", "49", "49", "01"]
    assert [r[0] for r in got] == [d.strftime("%W") for d in days]
    assert [r[2] for r in got] == [(d - dt.timedelta(days=d.weekday())).date() for d in days]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1995, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=1, max_size=40))
def test_week_num_matches_strftime(spark, days):
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(12)),) for d in days], "ts timestamp_ntz")
    assert [r[0] for r in df.select(HF.week_num("ts")).collect()] == [d.strftime("%W") for d in days]


def test_resolve_url_and_advert_key(spark):
    rows = [
        ("/job/1?x=1", "VacancyHub.example"),
        ("/view/2", "NetCards"),
        ("https://a.example/j/3?trk=1", "NetCards"),
        ("", "VacancyHub.example"),
        (None, "VacancyHub.example"),
    ]
    df = spark.createDataFrame(rows, "url string, source string")
    got = df.select(HF.resolve_url("url", "source"), HF.advert_key("url", "source")).collect()
    assert [tuple(r) for r in got] == [
        ("https://www.vacancyhub.example/job/1?x=1", "https://www.vacancyhub.example/job/1"),
        ("/view/2", "/view/2"),
        ("https://a.example/j/3?trk=1", "https://a.example/j/3"),
        ("", None),
        (None, None),
    ]


def test_search_literal_and_nulls(spark):
    from hirescope.operators import explore as E

    df = spark.createDataFrame(
        [("C++ (dev)", None), ("c++ (DEV) lead", "x"), ("Java", "C++ (dev)"), (None, None)],
        "title string, company string",
    )
    assert E.search_listings(df, "c++ (dev)", regex=False).count() == 3
    assert E.search_listings(df, "^java$").count() == 1
    assert E.search_listings(df, "").count() == 4


def test_employers_named_after_places_stay_apart(spark):
    from hirescope.operators.companies import employer_key

    names = ["Bank Of Ireland", "Bank Of Europe", "Acme Ireland Ltd", "Acme"]
    rows = spark.createDataFrame([(n,) for n in names], "company string").select("company", employer_key("company").alias("k"))
    keys = dict(map(tuple, rows.collect()))
    assert keys["Bank Of Ireland"] != keys["Bank Of Europe"] and keys["Acme Ireland Ltd"] == keys["Acme"]


def test_skills_with_symbols_are_found(spark):
    from hirescope.functions import extract_skills

    row = spark.createDataFrame([("C++ and R",)], "summary string").select(extract_skills("summary", ["c++", "r"]).alias("s")).first()
    assert row.s == ["c++", "r"]
