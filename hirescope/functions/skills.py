"""Skill tagging of advert text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import as_column, strip

# A skill counts only as a whole word: no Unicode letter, digit or
# underscore directly before or after it.
_WORD = r"[\p{L}\p{N}_]"
SKILL_SEPARATOR = ", "


def skill_pattern(vocabulary=rules.SKILLS) -> str:
    """One alternation matching any vocabulary entry as a whole word."""
    alternatives = "|".join(re.escape(skill) for skill in sorted(vocabulary, key=len, reverse=True))
    return "(?<!" + _WORD + ")(?:" + alternatives + ")(?!" + _WORD + ")"


def extract_skills(summary, vocabulary=rules.SKILLS) -> Column:
    """Array of the vocabulary skills the text mentions, each once, in vocabulary order.

    The lower-cased text is scanned once with a single alternation, and
    ``array_intersect`` with the vocabulary keeps vocabulary order.  (No
    lambda refers to the scan, so Catalyst cannot re-evaluate it per
    vocabulary entry.)  Null or empty text gives an empty array.
    """
    found = F.regexp_extract_all(F.lower(as_column(summary)), F.lit(skill_pattern(vocabulary)), 0)
    vocab = F.array(*[F.lit(s) for s in vocabulary])
    return F.coalesce(F.array_intersect(vocab, found), F.array().cast("array<string>"))


def join_skills(skills) -> Column:
    """The skills array as one text, comma and space separated; ``""`` when empty."""
    return F.array_join(as_column(skills), SKILL_SEPARATOR)


def split_skills(skills_mentioned) -> Column:
    """Skills from their joined text: split at commas, strip pieces, drop empty ones."""
    pieces = F.split(F.coalesce(as_column(skills_mentioned), F.lit("")), ",")
    return F.filter(F.transform(pieces, lambda p: strip(p)), lambda p: p != F.lit(""))
