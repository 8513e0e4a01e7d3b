"""Stored result pages to raw listing records, as Spark jobs.

Plan: project only the page columns the parser needs, parse each page in
an Arrow-batched ``mapInArrow`` task (the HTML never leaves the task: one
small row per page comes back, holding its card count and card fields),
then cut each page sequence at its first empty page with a window over
``(run_id, source, search_term)``, drop re-delivered pages in the same
partitioning, and number cards within each run from per-page offsets.
The only shuffles carry parsed cards, never HTML.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.schema import PARSED_PAGE, RAW_COLUMNS, USED_PLACES
from hirescope.functions.calendar import wall_micros
from hirescope.sources import cards as card_parser

PAGE_KEY = ["run_id", "source", "search_term", "page_no"]
SEQUENCE_KEY = ["run_id", "source", "search_term"]
_PAGE_INPUT = ["run_id", "source", "search_term", "page_no", "fetched_at", "html"]

# Python workers may not have this package on their path: ship the parser by value.
cloudpickle.register_pickle_by_value(card_parser)


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page: ``parsed``, ``n_cards`` and the extracted ``cards``.

    ``parsed`` is false for a failed fetch (null html), an unknown board or
    a page the parser rejects; such pages have no cards.  Narrow: no shuffle.
    """
    return pages.select(*_PAGE_INPUT).mapInArrow(card_parser.parse_batches, PARSED_PAGE)


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """Drop re-delivered pages (copies share the page key and are identical)."""
    return parsed.dropDuplicates(PAGE_KEY)


def page_cutoff(parsed: DataFrame) -> DataFrame:
    """Pages before the first parsed page with no cards, per run, board and term.

    Pages that were not fetched or not parsed are dropped without ending
    their sequence.  Copies of a page are removed in the same partitioning
    as the window, so this costs one shuffle.
    """
    seq = Window.partitionBy(*SEQUENCE_KEY)
    empty = F.col("parsed") & (F.col("n_cards") == 0)
    cut = F.min(F.when(empty, F.col("page_no"))).over(seq)
    kept = parsed.withColumn("_cut", cut).filter(
        F.col("parsed") & (F.col("_cut").isNull() | (F.col("page_no") < F.col("_cut")))
    )
    return distinct_pages(kept.drop("_cut"))


def accepted_cards(pages: DataFrame) -> DataFrame:
    """Flatten the accepted cards of parsed pages: one row per card with its ``card_no``."""
    acc = pages.select(
        *PAGE_KEY, "fetched_at", F.explode(F.filter("cards", lambda c: c["reason"].isNull())).alias("c")
    )
    return acc.select(*PAGE_KEY, "fetched_at", "c.*").drop("reason")


def rejected_cards(pages: DataFrame) -> DataFrame:
    """Cards the board profile drops, with the reason (``missing title`` / ``missing company``)."""
    rej = pages.select(*PAGE_KEY, F.explode(F.filter("cards", lambda c: c["reason"].isNotNull())).alias("c"))
    return rej.select(*PAGE_KEY, F.col("c.card_no").alias("card_no"), F.col("c.reason").alias("reason"))


def board_cards(pages: DataFrame, board: str) -> DataFrame:
    """Accepted cards of every stored page of one board (no cutoff), copies once."""
    parsed = distinct_pages(parse_pages(pages.filter(F.col("source") == F.lit(board))))
    return accepted_cards(parsed).select(
        "run_id", "search_term", "page_no", "card_no", "title", "company", "location", "salary", "posted", "url"
    )


def number_cards(kept: DataFrame) -> DataFrame:
    """Raw listing records from kept pages, ``seq`` numbered 1, 2, ... within each run.

    Order is page ``fetched_at``, then ``page_no``, then card position.  A
    card's number is the number of accepted cards on earlier pages of its
    run plus its position, a prefix sum taken in two levels so that no
    task has to hold a whole run: pages are grouped into one-second fetch
    blocks, block totals are a partial aggregate, block offsets a window
    over one row per block of the run (bounded by the run's duration), and
    page offsets a window within one block.
    """
    pages = kept.select(
        *PAGE_KEY,
        "fetched_at",
        F.floor(wall_micros("fetched_at") / 1_000_000).alias("_blk"),
        F.filter("cards", lambda c: c["reason"].isNull()).alias("cards"),
    ).withColumn("_n", F.size("cards"))
    earlier = (Window.unboundedPreceding, -1)
    blocks = pages.groupBy("run_id", "_blk").agg(F.sum("_n").alias("_blk_n"))
    blocks = blocks.withColumn(
        "_blk_offset",
        F.coalesce(F.sum("_blk_n").over(Window.partitionBy("run_id").orderBy("_blk").rowsBetween(*earlier)), F.lit(0)),
    ).drop("_blk_n")
    in_block = Window.partitionBy("run_id", "_blk").orderBy("fetched_at", "page_no", "source", "search_term")
    pages = pages.withColumn("_page_offset", F.coalesce(F.sum("_n").over(in_block.rowsBetween(*earlier)), F.lit(0)))
    pages = pages.join(blocks, ["run_id", "_blk"]).withColumn("_offset", F.col("_blk_offset") + F.col("_page_offset"))
    rows = pages.select("run_id", "source", "search_term", "fetched_at", "_offset", F.posexplode("cards"))
    return rows.select(
        "run_id",
        (F.col("_offset") + F.col("pos") + F.lit(1)).cast("long").alias("seq"),
        F.col("col.title").alias("title"),
        F.col("col.company").alias("company"),
        F.col("col.location").alias("location"),
        F.col("col.salary").alias("salary"),
        F.lit("").alias("summary"),
        F.col("col.posted").alias("posted"),
        F.col("col.url").alias("url"),
        "source",
        "search_term",
        F.col("fetched_at").alias("scraped_at"),
    ).select(*RAW_COLUMNS)


def extract_listing_pages(pages: DataFrame) -> DataFrame:
    """Stored pages of html runs to raw listing records (see the module plan)."""
    return number_cards(page_cutoff(parse_pages(pages)))


def extraction_rejects(pages: DataFrame) -> DataFrame:
    """Cards found on kept pages but rejected by their board profile."""
    return rejected_cards(page_cutoff(parse_pages(pages)))


def kept_pages(pages: DataFrame) -> DataFrame:
    """``run_id, source, search_term, page_no, n_cards`` of the pages the cutoff keeps."""
    return page_cutoff(parse_pages(pages)).select(*PAGE_KEY, "n_cards")


def markup_drift(pages: DataFrame) -> DataFrame:
    """Which of the places that a board profile tries supplied each field, per run: a sign of changed markup.

    One row per run, board, field and ``choice`` that occurs, with the number of ``cards`` on kept pages:
    1 is the place tried first, 0 means that a card has none of them. See :func:`cards.used_places`.
    """
    found = pages.select(*PAGE_KEY, "html").mapInArrow(card_parser.used_place_batches, USED_PLACES)
    choices = page_cutoff(found).select("run_id", "source", F.explode("choices").alias("c")).select("run_id", "source", "c.*")
    return choices.groupBy("run_id", "source", "field", "choice").agg(F.sum("cards").alias("cards"))


BOARDS = (rules.BOARD_A, rules.BOARD_B)
