"""The command-line entry point lists and runs the ready-made jobs."""

import pytest

from hirescope import __main__ as cli
from hirescope.plans import reports


def test_runs_a_report(spark, sf0001, capsys):
    assert cli.main(["top_companies", sf0001, "--show", "3"]) == 0
    assert "open_roles" in capsys.readouterr().out


def test_options_reach_the_report(spark, sf0001, capsys):
    assert cli.main(["skill_counts", sf0001, "--n", "2", "--intern-only"]) == 0
    assert capsys.readouterr().out.count("\n|") == 3  # the header and two skills
    query = "SELECT count(*) AS seniors FROM jobs WHERE seniority = 'Senior'"
    assert cli.main(["listings_sql", sf0001, "--query", query]) == 0
    expected = reports.jobs(spark, sf0001).where("seniority = 'Senior'").count()
    assert expected and str(expected) in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["overview", sf0001, "--n", "2"])


def test_intern_skills_are_those_of_internships(spark, sf0001):
    found = reports.skill_counts(spark, sf0001, n=1000, intern_only=True).collect()
    counts = {}
    for row in reports.jobs(spark, sf0001).where("job_type like 'Intern%'").collect():
        for skill in row.skills:
            counts[skill] = counts.get(skill, 0) + 1
    assert {r.skill: r.mentions for r in found} == counts
