"""Published versions of the history: stable keys, whole joins, unchanged earlier versions."""

import uuid

from hirescope import rules
from hirescope.plans import publish, reports
from hirescope.sources import storage


def test_star_schema_joins_back(spark, sf0001):
    jobs = reports.jobs(spark, sf0001)
    tables = publish.star_schema(jobs)
    joined = tables["fact_listing"]
    for name, key in [("company", "company_key"), ("location", "location_key"), ("role", "role_key"), ("date", "date_key")]:
        joined = joined.join(tables[f"dim_{name}"], key)
    columns = ["run_id", "seq", "company", "location", "job_type", "seniority"]
    assert sorted(joined.select(*columns).collect()) == sorted(jobs.select(*columns).collect())


def test_keys_stay_when_more_runs_land(spark, sf0001):
    jobs = reports.jobs(spark, sf0001)
    middle = jobs.approxQuantile("run_id", [0.5], 0.1)[0]
    before = publish.star_schema(jobs.where(jobs.run_id <= middle))["dim_company"].collect()
    assert before and set(before) <= set(publish.star_schema(jobs)["dim_company"].collect())


def test_relabelled_history(spark, sf0001):
    jobs, folder = reports.jobs(spark, sf0001), storage.fresh_folder(spark, uuid.uuid4().hex)
    vocabulary = [*rules.SKILLS, "mysql"]
    changed = publish.relabel_history(jobs, folder, vocabulary).collect()
    assert changed and all(r.skills_mentioned.endswith("mysql") for r in changed)
    new = storage.scan_listings(spark, folder)
    same = [c for c in new.columns if c != "skills_mentioned"]
    assert new.select(*same).exceptAll(jobs.select(*same)).isEmpty() and new.count() == jobs.count()
    assert publish.relabel_history(new, f"{folder}-again", vocabulary).isEmpty()
