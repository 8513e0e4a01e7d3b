"""Run one ready-made job over a folder of collected tables.

    python -m hirescope REPORT TABLES_DIR [--out PATH] [--show N]

REPORT is any function of :mod:`hirescope.plans.reports` or a ``*_job``
function of :mod:`hirescope.plans.ingest` or :mod:`hirescope.plans.publish` (``python -m hirescope --list``
prints them).  The result is shown, or written as Parquet to ``--out``.
The session comes from ``spark-submit``/the environment; jobs that write
need ``spark.checkpoint.dir`` to name a shared folder.  ``--n`` sets the
length of a top list; ``listings_sql`` runs ``--query`` over the view ``jobs``;
``ranked_search`` searches for ``--text``; ``application_shortlist`` takes the skills in ``--known``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hirescope.plans import ingest, publish, reports


FACETS = ("job_type", "source", "seniority")
OPTIONS = ("n", "intern_only", "query", "text", "known")


def available() -> dict:
    jobs = {}
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == reports.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
            jobs[name] = fn
    for module in (ingest, publish):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and name.endswith("_job"):
                jobs[name.removesuffix("_job")] = fn
    jobs.pop("history_path", None)
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hirescope", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    for facet in FACETS:
        parser.add_argument(f"--{facet.replace('_', '-')}", help=f"only listings with this {facet.replace('_', ' ')}")
    parser.add_argument("--n", type=int, help="length of a top list")
    parser.add_argument("--intern-only", action="store_true", default=None, help="count skills of internships only")
    parser.add_argument("--query", help="SQL over the view jobs, for listings_sql")
    parser.add_argument("--text", help="words to search for, for ranked_search")
    parser.add_argument("--known", nargs="+", help="skills the job seeker knows, for application_shortlist")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.report:
        print("\n".join(sorted(jobs)))
        return 0
    if args.report not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; choose from: {', '.join(sorted(jobs))}")
    chosen = {name: value for name in (*FACETS, *OPTIONS) if (value := getattr(args, name)) is not None}
    taken = inspect.signature(jobs[args.report]).parameters
    for name in chosen:
        if name not in taken and not (name in FACETS and "facets" in taken):
            parser.error(f"{args.report} doesn't take --{name.replace('_', '-')}")
    spark = SparkSession.builder.appName(f"hirescope-{args.report}").getOrCreate()
    result = jobs[args.report](spark, args.tables_dir, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
