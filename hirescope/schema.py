"""Declared schemas of every table the engine reads or writes.

Nothing is ever inferred: sources are read with these schemas so that a
malformed file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()

RAW_LISTINGS = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("seq", _L),
        T.StructField("title", _S),
        T.StructField("company", _S),
        T.StructField("location", _S),
        T.StructField("salary", _S),
        T.StructField("summary", _S),
        T.StructField("posted", _S),
        T.StructField("url", _S),
        T.StructField("source", _S),
        T.StructField("search_term", _S),
        T.StructField("scraped_at", _TS),
    ]
)
RAW_COLUMNS = RAW_LISTINGS.fieldNames()

# Columns added by cleaning, in output order.
ENRICHED_COLUMNS = ["job_type", "seniority", "skills_mentioned", "salary_clean"]

# The stored listing history (and every CSV snapshot): raw columns plus
# the enrichment, without the skills array (it is rebuilt from
# skills_mentioned on read).
HISTORY = T.StructType(
    RAW_LISTINGS.fields + [T.StructField(c, _S) for c in ENRICHED_COLUMNS]
)
HISTORY_COLUMNS = HISTORY.fieldNames()

# In-memory cleaned listings: the history plus the skills array.
JOBS = T.StructType(HISTORY.fields + [T.StructField("skills", T.ArrayType(_S))])
JOBS_COLUMNS = JOBS.fieldNames()

LISTING_PAGES = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("source", _S),
        T.StructField("search_term", _S),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("html", _S),
    ]
)

CRAWL_RUNS = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("collector", _S),
        T.StructField("capture", _S),
        T.StructField("started_at", _TS),
        T.StructField("finished_at", _TS),
        T.StructField("landed_at", _TS),
        T.StructField("search_terms", T.ArrayType(_S)),
    ]
)

LISTING_REVIEWS = T.StructType(
    [
        T.StructField("review_id", _L),
        T.StructField("run_id", _L),
        T.StructField("seq", _L),
        T.StructField("job_type_label", _S),
        T.StructField("seniority_label", _S),
        T.StructField("reviewer", _S),
        T.StructField("reviewed_at", _TS),
    ]
)

# One extracted card, as produced by the HTML profiles.
CARD = T.StructType(
    [
        T.StructField("card_no", T.IntegerType()),
        T.StructField("title", _S),
        T.StructField("company", _S),
        T.StructField("location", _S),
        T.StructField("salary", _S),
        T.StructField("posted", _S),
        T.StructField("url", _S),
        T.StructField("reason", _S),
    ]
)

# One parsed page: its identity, whether it was fetched and parsed, how many
# card elements the board profile found, and the cards themselves.
PARSED_PAGE = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("source", _S),
        T.StructField("search_term", _S),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("parsed", T.BooleanType()),
        T.StructField("n_cards", T.IntegerType()),
        T.StructField("cards", T.ArrayType(CARD)),
    ]
)

# Per page, how many of its cards took a field from which of the places its board profile tries.
USED_PLACES = T.StructType(
    [field for field in PARSED_PAGE if field.name not in ("fetched_at", "cards")]
    + [T.StructField("choices", T.ArrayType(T.StructType(
        [T.StructField("field", _S), T.StructField("choice", T.IntegerType()), T.StructField("cards", _L)]
    )))]
)
