"""Text column expressions that reproduce Python's ``str.strip`` and ``str.title``.

Spark's ``trim`` removes only spaces and ``initcap`` starts words only after
whitespace, so neither matches the cleaning rules.  These stay entirely in
the JVM: regular expressions plus a higher-order ``transform``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four information separators U+001C..U+001F,
# which is exactly the set Python's str.isspace() accepts.
WHITESPACE_CLASS = r"\s\x1c-\x1f"
_STRIP_PATTERN = r"(?U)^[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+\z"
_NON_BLANK_PATTERN = r"(?U)[^" + WHITESPACE_CLASS + r"]"

# Cased letters: Unicode categories Lu, Ll and Lt.
CASED_CLASS = r"\p{Lu}\p{Ll}\p{Lt}"
_RUNS_PATTERN = "[" + CASED_CLASS + "]+|[^" + CASED_CLASS + "]+"
_CASED_START = "^[" + CASED_CLASS + "]"


def as_column(c) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip()``)."""
    return F.regexp_replace(as_column(c), _STRIP_PATTERN, "")


def has_non_blank(c) -> Column:
    """True when the text holds a non-whitespace character; null for null."""
    return as_column(c).rlike(_NON_BLANK_PATTERN)


def title_case(c) -> Column:
    """Python ``str.title()``: title-case the first letter of each run of cased letters.

    The text is split into maximal runs of cased and uncased characters;
    each cased run goes through ``initcap`` (full title-case mapping of its
    first letter, lower case for the rest) and the runs are joined again.
    """
    runs = F.regexp_extract_all(as_column(c), F.lit(_RUNS_PATTERN), 0)
    return F.array_join(
        F.transform(runs, lambda r: F.when(r.rlike(_CASED_START), F.initcap(r)).otherwise(r)),
        "",
    )
