"""Rule-based classifiers as ``Column -> Column`` expressions.

Every rule set is data (see :mod:`hirescope.rules`); :func:`first_match`
turns an ordered rule list into one ``CASE WHEN`` chain that Catalyst keeps
inside whole-stage code generation.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import as_column, strip


def _any(conditions):
    return reduce(lambda a, b: a | b, conditions)


def first_match(text: Column, rule_list, otherwise: str, matcher=None) -> Column:
    """Label of the first rule having a keyword in ``text``, else ``otherwise``.

    ``matcher(text, keyword)`` decides a match; the default is a plain
    substring test.  A null text matches nothing.
    """
    matcher = matcher or (lambda t, k: t.contains(k))
    expr = None
    for label, keywords in rule_list:
        cond = _any([matcher(text, k) for k in keywords])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def _ascii_ci(text: Column, keyword: str) -> Column:
    # Java regex (?i) without (?u) folds ASCII letters only, as SQL LIKE does
    # in engines with ASCII-only case folding; the keywords are plain letters.
    return text.rlike("(?i)" + keyword)


def classify_job_type(title, rule_list=rules.JOB_TYPE_RULES, otherwise=rules.JOB_TYPE_OTHER) -> Column:
    """One of six job types from substrings of the lower-cased title."""
    return first_match(F.lower(as_column(title)), rule_list, otherwise)


def classify_seniority(title, rule_list=rules.SENIORITY_RULES, otherwise=rules.SENIORITY_OTHER) -> Column:
    """One of four seniority levels from substrings of the lower-cased title."""
    return first_match(F.lower(as_column(title)), rule_list, otherwise)


def clean_salary(salary, markers=rules.SALARY_MARKERS, blanks=rules.SALARY_BLANKS) -> Column:
    """The stripped salary text when it carries a salary marker, else ``Not specified``."""
    s = as_column(salary)
    stripped = strip(s)
    has_marker = _any([F.lower(s).contains(m) for m in markers])
    return (
        F.when(s.isNull() | stripped.isin(*blanks), F.lit(rules.NO_SALARY))
        .when(has_marker, stripped)
        .otherwise(F.lit(rules.NO_SALARY))
    )


def city_bucket(location, rule_list=rules.CITY_RULES, otherwise=rules.CITY_OTHER) -> Column:
    """Seven location buckets; ASCII letters compare case-insensitively."""
    return first_match(as_column(location), rule_list, otherwise, matcher=_ascii_ci)


def city_bucket_detailed(
    location,
    rule_list=rules.CITY_DETAILED_RULES,
    otherwise=rules.CITY_DETAILED_OTHER,
    missing=rules.CITY_DETAILED_MISSING,
) -> Column:
    """Nine location buckets of the dashboard: adds Waterford and a missing label."""
    loc = as_column(location)
    return F.when(loc.isNull(), F.lit(missing)).otherwise(first_match(F.lower(loc), rule_list, otherwise))


def work_model(title, summary, rule_list=rules.WORK_MODEL_RULES, otherwise=rules.WORK_MODEL_OTHER) -> Column:
    """Remote, hybrid or on-site from ``title + ' ' + summary`` (null title: on-site)."""
    text = F.concat(as_column(title), F.lit(" "), F.coalesce(as_column(summary), F.lit("")))
    return first_match(text, rule_list, otherwise, matcher=_ascii_ci)


def resolve_url(url, source, bases=None) -> Column:
    """Prefix the board's origin to links starting with ``/``; other values pass through."""
    bases = rules.URL_BASES if bases is None else bases
    u, src = as_column(url), as_column(source)
    expr = u
    for board, base in bases.items():
        expr = F.when((src == F.lit(board)) & u.startswith("/"), F.concat(F.lit(base), u)).otherwise(expr)
    return expr


def advert_key(url, source, bases=None) -> Column:
    """Advert identity: the resolved link without its query string; null when there is no link."""
    resolved = resolve_url(url, source, bases)
    u = as_column(url)
    return F.when(u.isNull() | (u == F.lit("")), F.lit(None).cast("string")).otherwise(
        F.substring_index(resolved, "?", 1)
    )
