"""Column expressions: text normalisation, rule classifiers, skills and calendar keys."""

from hirescope.functions.calendar import scrape_date, week_num, week_start
from hirescope.functions.classify import (
    advert_key,
    city_bucket,
    city_bucket_detailed,
    classify_job_type,
    classify_seniority,
    clean_salary,
    first_match,
    resolve_url,
    work_model,
)
from hirescope.functions.skills import extract_skills, join_skills, split_skills
from hirescope.functions.text import has_non_blank, strip, title_case

__all__ = [
    "advert_key",
    "city_bucket",
    "city_bucket_detailed",
    "classify_job_type",
    "classify_seniority",
    "clean_salary",
    "extract_skills",
    "first_match",
    "has_non_blank",
    "join_skills",
    "resolve_url",
    "scrape_date",
    "split_skills",
    "strip",
    "title_case",
    "week_num",
    "week_start",
    "work_model",
]
