"""Page extraction on hand-written result pages (all markup below is made up for the test)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hirescope.schema import LISTING_PAGES
from hirescope.sources import cards, extract, tables

T0 = dt.datetime(2024, 6, 24, 11, 0, 0)


def card_a(title="Data Analyst", company="Acme", location="Dublin", posted='<time datetime="2024-06-01">x</time>', href="https://n.example/v/1"):
    t = f'<h3 class="base-search-card__title">{title}</h3>' if title is not None else ""
    c = f'<h4 class="base-search-card__subtitle"><a class="hidden-nested-link">{company}</a></h4>' if company is not None else ""
    loc = f'<span class="job-search-card__location">{location}</span>' if location is not None else ""
    return f'<div class="base-card job-search-card"><a class="base-card__full-link" href="{href}"></a>{t}{c}{loc}{posted}</div>'


def page(*body):
    return "<html><head><script>var x = '<div class=\"base-card\">';</script></head><body><ul>" + "".join(body) + "</ul></body></html>"


def test_board_a_fields_and_rejects():
    html = page(
        card_a(title="Data <b>Analyst</b> R&amp;D"),
        card_a(title="  "),
        card_a(company=None),
        card_a(location=None, posted='<span class="job-search-card__listed-time">3 days ago</span>', href="/rel"),
    )
    ok, n, found = cards.extract_page("NetCards", html)
    assert ok and n == 4
    first, blank, nocompany, fallback = found
    assert (first["title"], first["company"], first["location"], first["posted"], first["url"]) == (
        "DataAnalystR&D", "Acme", "Dublin", "2024-06-01", "https://n.example/v/1",
    )
    assert first["salary"] == "Not specified" and first["reason"] is None
    assert blank["reason"] == "missing title"
    assert nocompany["reason"] == "missing company"
    assert (fallback["location"], fallback["posted"], fallback["url"]) == ("Ireland", "3 days ago", "/rel")


def test_board_a_fallback_selectors():
    html = page(
        '<li class="result-card"><h3>Analyst</h3><h4>Beta</h4><span class="job-location">Cork</span>'
        '<time>yesterday</time></li>',
        '<li class="jobs-search__item"><span class="title">Engineer</span>'
        '<a class="hidden-nested-link" href="/c">Gamma</a></li>',
        '<li class="other"><h3>Ignored</h3></li>',
    )
    ok, n, found = cards.extract_page("NetCards", html)
    assert ok and n == 2
    assert [(c["title"], c["company"], c["location"], c["posted"], c["url"]) for c in found] == [
        ("Analyst", "Beta", "Cork", "yesterday", None),
        ("Engineer", "Gamma", "Ireland", None, "/c"),
    ]


def test_nested_wrappers_each_count():
    inner = card_a(title="Inner")
    html = page('<div class="base-card outer">' + inner + "</div>")
    ok, n, found = cards.extract_page("NetCards", html)
    assert ok and n == 2
    assert [c["title"] for c in found] == ["Inner", "Inner"]


def card_b(i, title=None, company=True, salary=None, href=None):
    t = f"<h2><a href=\"{href or f'/job/{i}'}\">{title if title is not None else f'Role {i}'}</a></h2>"
    c = '<span class="company-name">Delta</span>' if company is True else (company or "")
    s = f'<span class="salary">{salary}</span>' if salary is not None else ""
    return f'<div class="job-result">{t}{c}<span class="location">Galway</span>{s}<span class="posted">Today</span></div>'


def test_board_b_limit_salary_and_links():
    blocks = [card_b(i) for i in range(51)]
    ok, n, found = cards.extract_page("VacancyHub.example", "<div class='vacancy-promo'><p>Ad</p></div>" + "".join(blocks))
    # The promotional block is one of the first 50 candidates but has no title element.
    assert ok and n == 49
    assert found[0]["url"] == "https://www.vacancyhub.example/job/0"
    assert (found[0]["company"], found[0]["salary"], found[0]["posted"]) == ("Delta", "Not specified", "Today")
    html = card_b(1, salary=" €50k ", company="<span class='employer'></span>", href="https://x.example/j") + card_b(
        2, title="", company=False
    )
    ok, n, found = cards.extract_page("VacancyHub.example", html)
    assert n == 2
    assert (found[0]["salary"], found[0]["company"], found[0]["url"]) == ("€50k", "", "https://x.example/j")
    assert found[1]["reason"] == "missing title" and found[1]["company"] == "Not specified"


def test_unknown_board_and_null_page():
    assert cards.extract_page("Elsewhere", "<div class='base-card'><h3>x</h3></div>") == (False, 0, [])
    assert cards.extract_page("NetCards", None) == (False, 0, [])


def _pages(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES)


def test_cutoff_numbering_and_rejects(spark):
    full = page(card_a(title="A1", href="/a1"), card_a(title="A2", href="/a2"), card_a(title=""))
    empty = "<html><body><p>No results</p></body></html>"
    rows = [
        (1, "NetCards", "t1", 1, T0, full),
        (1, "NetCards", "t1", 2, T0 + dt.timedelta(seconds=1), None),
        (1, "NetCards", "t1", 3, T0 + dt.timedelta(seconds=2), full),
        (1, "NetCards", "t1", 3, T0 + dt.timedelta(seconds=2), full),
        (1, "NetCards", "t1", 4, T0 + dt.timedelta(seconds=3), empty),
        (1, "NetCards", "t1", 5, T0 + dt.timedelta(seconds=4), full),
        (1, "VacancyHub.example", "t1", 1, T0 + dt.timedelta(seconds=10), card_b(7)),
        (1, "Elsewhere", "t1", 1, T0, full),
        (2, "NetCards", "t2", 1, T0, empty),
        (2, "NetCards", "t2", 2, T0, full),
    ]
    pages = _pages(spark, rows)
    kept = sorted(tuple(r) for r in extract.kept_pages(pages).collect())
    assert kept == [
        (1, "NetCards", "t1", 1, 3),
        (1, "NetCards", "t1", 3, 3),
        (1, "VacancyHub.example", "t1", 1, 1),
    ]
    listings = extract.extract_listing_pages(pages).orderBy("run_id", "seq").collect()
    assert [(r.run_id, r.seq, r.title, r.summary) for r in listings] == [
        (1, 1, "A1", ""), (1, 2, "A2", ""), (1, 3, "A1", ""), (1, 4, "A2", ""), (1, 5, "Role 7", ""),
    ]
    assert listings[4].scraped_at == T0 + dt.timedelta(seconds=10)
    rejects = sorted(tuple(r) for r in extract.extraction_rejects(pages).collect())
    assert rejects == [(1, "NetCards", "t1", 1, 3, "missing title"), (1, "NetCards", "t1", 3, 3, "missing title")]


def test_numbering_is_dense_and_ordered(spark, sf001):
    rows = extract.extract_listing_pages(tables.listing_pages(spark, sf001)).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append((r.seq, r.scraped_at))
    assert by_run
    for seqs in by_run.values():
        seqs.sort()
        assert [s for s, _ in seqs] == list(range(1, len(seqs) + 1))
        assert [t for _, t in seqs] == sorted(t for _, t in seqs)


def test_pages_in_one_second_keep_page_order(spark):
    same = T0.replace(microsecond=0)
    rows = [
        (1, "NetCards", "t1", 2, same + dt.timedelta(microseconds=500), page(card_a(title="B1"), card_a(title="B2"))),
        (1, "NetCards", "t1", 1, same + dt.timedelta(microseconds=100), page(card_a(title="A1"))),
        (1, "NetCards", "t2", 1, same + dt.timedelta(microseconds=500), page(card_a(title="C1"))),
        (1, "NetCards", "t1", 3, same + dt.timedelta(seconds=1), page(card_a(title="D1"))),
    ]
    got = extract.extract_listing_pages(_pages(spark, rows)).orderBy("seq").collect()
    # Equal fetch times fall back to page number: C1 (page 1) before B1, B2 (page 2).
    assert [(r.seq, r.title) for r in got] == [(1, "A1"), (2, "C1"), (3, "B1"), (4, "B2"), (5, "D1")]


def test_board_card_queries_ignore_cutoff(spark):
    rows = [
        (1, "NetCards", "t", 1, T0, page("<p>none</p>")),
        (1, "NetCards", "t", 2, T0, page(card_a(title="Late"))),
    ]
    got = extract.board_cards(_pages(spark, rows), "NetCards").collect()
    assert [(r.page_no, r.card_no, r.title) for r in got] == [(2, 1, "Late")]


def test_foreign_pages_give_no_cards(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet")
    foreign = spark.read.parquet(path).select("html")
    for board in ("NetCards", "VacancyHub.example"):
        pages = foreign.select(
            F.lit(1).cast("long").alias("run_id"),
            F.lit(board).alias("source"),
            F.lit("t").alias("search_term"),
            F.lit(1).alias("page_no"),
            F.lit(T0).cast("timestamp_ntz").alias("fetched_at"),
            "html",
        )
        parsed = extract.parse_pages(pages)
        assert parsed.filter(F.col("n_cards") > 0).count() == 0


def test_bare_less_than_keeps_its_spaces():
    _, _, found = cards.extract_page("NetCards", page(card_a(title="Analyst < 2 years")))
    assert found[0]["title"] == "Analyst < 2 years"


def test_unreadable_page_is_rejected_with_a_reason(monkeypatch):
    def fail(html):
        raise ValueError("made up for the test")

    monkeypatch.setattr(cards, "parse_html", fail)
    assert cards.extract_page("NetCards", "<p>") == (True, 1, [{"card_no": 0, "reason": "unreadable page: ValueError"}])


def _drift(spark, rows):
    return {tuple(r)[:4]: r.cards for r in extract.markup_drift(_pages(spark, rows)).collect()}


def test_markup_drift_names_the_place_of_each_field(spark):
    plain = '<li class="result-card"><h3>Analyst</h3><h4></h4><span class="listed-time">x</span></li>'
    bare = '<li class="result-card"><a class="hidden-nested-link" href="/c">Gamma</a></li>'
    rows = [
        (1, "NetCards", "t", 1, T0, page(card_a(), card_a(title=None))),
        (1, "NetCards", "t", 1, T0, page(card_a(), card_a(title=None))),
        (1, "NetCards", "u", 1, T0, page(plain, bare)),
        (1, "NetCards", "u", 2, T0, page()),
        (1, "NetCards", "u", 3, T0, page(card_a())),
        (2, "VacancyHub.example", "t", 1, T0, card_b(1, salary="60k") + card_b(2, company='<p class="company">E</p>')),
        (2, "VacancyHub.example", "t", 2, T0, None),
        (3, "Elsewhere", "t", 1, T0, page(card_a())),
    ]
    a, b = (1, "NetCards"), (2, "VacancyHub.example")
    assert _drift(spark, rows) == {
        (*a, "card", 1): 2, (*a, "card", 2): 2,
        (*a, "title", 1): 1, (*a, "title", 2): 1, (*a, "title", 0): 2,
        (*a, "company", 1): 2, (*a, "company", 2): 1, (*a, "company", 3): 1,
        (*a, "location", 1): 2, (*a, "location", 0): 2,
        (*a, "posted", 1): 2, (*a, "posted", 2): 1, (*a, "posted", 0): 1,
        (*a, "url", 1): 3, (*a, "url", 0): 1,
        (*b, "title", 1): 2, (*b, "company", 1): 1, (*b, "company", 2): 1, (*b, "location", 1): 2,
        (*b, "salary", 1): 1, (*b, "salary", 0): 1, (*b, "posted", 1): 2, (*b, "url", 1): 2,
    }


def test_markup_drift_counts_every_card_of_kept_pages(spark, sf001):
    pages = tables.listing_pages(spark, sf001)
    kept = {(r.run_id, r.source): r.n for r in extract.kept_pages(pages).groupBy("run_id", "source").agg(F.sum("n_cards").alias("n")).collect()}
    fields = extract.markup_drift(pages).groupBy("run_id", "source", "field").agg(F.sum("cards").alias("n")).collect()
    assert {(r.run_id, r.source) for r in fields} == set(kept)
    assert all(r.n == kept[r.run_id, r.source] for r in fields)
