"""History, snapshot and export round trips (rows built here are made up for the test)."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from hirescope.operators import cleaning as C
from hirescope.schema import CRAWL_RUNS, HISTORY_COLUMNS, RAW_LISTINGS
from hirescope.sources import storage as S

T = dt.datetime(2024, 3, 4, 9, 30, 5)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_LISTINGS)


ODD_ROWS = [
    (1, 1, " Data Analyst ", "Acme", "  Dublin ", "", "", None, None, "NetCards", "t", T),
    (1, 2, 'He said "hi", ok', 'Quote "Co", Ltd', "line1\nline2", "€1,000 per day", "python\r\nsql", "2 days ago",
     "/job/1?x=1", "VacancyHub.example", "t", T),
    (2, 1, "Analyst ", None, None, None, "Spark and AWS", "", "", "NetCards", "t", T + dt.timedelta(days=7)),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_latest_snapshot_of_nothing(spark):
    assert S.read_latest_snapshot(spark, S.fresh_folder(spark, "test-none")).count() == 0


def test_snapshot_stands_in_for_a_missing_history(spark):
    jobs = C.clean_listings(_raw(spark, ODD_ROWS)).select(*HISTORY_COLUMNS)
    runs = spark.createDataFrame([(1, T), (2, T + dt.timedelta(days=7))], "run_id long, started_at timestamp_ntz")
    history, snapshots = S.fresh_folder(spark, "test-history"), S.fresh_folder(spark, "test-snapshots")
    S.write_snapshots(jobs, runs, snapshots)
    newest = S.read_listings(spark, history, snapshots)
    assert _sorted(newest.collect()) == _sorted(jobs.where("run_id = 2").collect())
    S.write_history(jobs, history)
    assert _sorted(S.read_listings(spark, history, snapshots).collect()) == _sorted(jobs.collect())


def test_many_snapshots_are_listed_by_few_tasks(spark):
    most = 4 * spark.sparkContext.defaultParallelism
    days = range(most + 40)
    jobs = C.clean_listings(_raw(spark, [(day, *ODD_ROWS[0][1:]) for day in days])).select(*HISTORY_COLUMNS)
    runs = spark.createDataFrame([(day, T + dt.timedelta(days=day)) for day in days], "run_id long, started_at timestamp_ntz")
    snapshots = S.fresh_folder(spark, "test-snapshots")
    S.write_snapshots(jobs, runs, snapshots)
    setting, context, group = spark.conf.get(S.LISTING_TASKS), spark.sparkContext, "test-listing"
    context.setJobGroup(group, "listing snapshots")
    try:
        found = S.read_snapshots(spark, snapshots)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= most
    assert spark.conf.get(S.LISTING_TASKS) == setting
    assert found.select("run_id").distinct().count() == len(days)


def test_history_has_a_partition_for_each_write_not_each_run(spark):
    path = S.fresh_folder(spark, "test-history")
    jobs = C.clean_listings(_raw(spark, ODD_ROWS)).select(*HISTORY_COLUMNS)
    S.write_history(jobs, path)
    assert S._list_dirs(spark, path) == ["written=1"]
    S.write_history(jobs.where("run_id = 2").withColumn("title", F.lit("Corrected")), path)
    assert sorted(S._list_dirs(spark, path)) == ["written=1", "written=2"]
    assert sorted(r.title for r in S.scan_listings(spark, path).collect() if r.run_id == 2) == ["Corrected"]
    assert S.scan_listings(spark, path).count() == jobs.count()


def test_half_published_folder_is_not_used(spark):
    base = S.fresh_folder(spark, "test-publish")
    spark.range(3).write.parquet(f"{base}/staged")
    spark.range(1).write.parquet(f"{base}/target")  # no completion marker
    assert S.publish(spark, f"{base}/staged", f"{base}/target") == f"{base}/staged"
    assert S.publish(spark, f"{base}/staged", f"{base}/other") == f"{base}/other"
    assert S.is_published(spark, f"{base}/other") and spark.read.parquet(f"{base}/other").count() == 3


def test_wall_clock_times_ignore_clock_changes(spark):
    from hirescope.functions.calendar import wall_micros

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")  # 01:00 to 02:00 is skipped on this day
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 00:30:00' a, TIMESTAMP_NTZ'2024-03-31 01:30:00.25' b")
        row = times.select((wall_micros("b") - wall_micros("a")).alias("apart"), S.snapshot_name(F.col("b")).alias("name")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.apart, row.name) == (3_600_250_000, "jobs_20240331_0130")
