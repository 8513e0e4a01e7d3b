"""Warnings, as runs land, that a collector skipped its weekly run.

For each collector the stream keeps which weeks have a run and which week is due next. A timer stands at the
end of the week that is due. Time is the latest landing of any run, so the timer also goes off for a
collector that has fallen silent, and the order or size of batches makes no difference.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hirescope.functions.calendar import wall_micros
from hirescope.schema import CRAWL_RUNS
from hirescope.sources import storage as S

WARNINGS = "collector string, week_start date"
_DAY = 86_400_000
#: Thursday, 1 January 1970 lies in week 0, which began three days before.
_FIRST_MONDAY = -3


def _ends(week: int) -> int:
    """The millisecond at which the Monday after ``week`` begins."""
    return (7 * (week + 1) + _FIRST_MONDAY) * _DAY


def _week(millis: int) -> int:
    return (millis // _DAY - _FIRST_MONDAY) // 7


def watch(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A collector's missed weeks that have ended since it was last looked at."""
    due, seen = state.get if state.exists else (None, [])
    seen, missed = set(seen), []

    def settle(now: int) -> None:
        nonlocal due
        while due is not None and _ends(due) <= now:
            if due not in seen:
                missed.append(due)
            seen.discard(due)
            due += 1

    settle(state.getCurrentWatermarkMs() - 1)
    rows = [row for batch in batches for row in zip(batch["landed"].tolist(), batch["run_id"].tolist(), batch["started"].tolist())]
    for landed, _, started in sorted(rows):
        settle(landed)
        if due is None:
            due = _week(started) + 1
            settle(landed)
        elif _week(started) >= due:
            seen.add(_week(started))
    state.update((due, sorted(seen)))
    state.setTimeoutTimestamp(max(_ends(due), state.getCurrentWatermarkMs()))
    mondays = [dt.date(1970, 1, 1) + dt.timedelta(days=7 * week + _FIRST_MONDAY) for week in missed]
    yield pd.DataFrame({"collector": [key[0]] * len(mondays), "week_start": pd.Series(mondays, dtype=object)})


def stream_missed_runs(spark: SparkSession, landing_path: str, warnings_path: str, checkpoint_path: str) -> DataFrame:
    """Read the runs that have landed since the last call and return all warnings so far.

    ``landing_path`` holds files of ``crawl_runs`` rows, written in landing order. A collector is due every
    week, Monday to Sunday, from the week after that of the first of its runs to land. It missed a week if
    no run begun in that week had landed when the week was over. Later runs don't withdraw a warning, and each
    warning is given once, also after a restart. The warnings and the checkpoint belong together.
    """
    runs = spark.readStream.schema(CRAWL_RUNS).parquet(landing_path)

    def millis(column: str):
        return F.floor(wall_micros(column) / 1000)

    # The clock runs ahead of the landings, and its watermark less so: runs that landed at the same moment as
    # the last one of an earlier batch are still in time.
    rows = runs.select("collector", "run_id", millis("landed_at").alias("landed"), millis("started_at").alias("started"))
    rows = rows.withColumn("clock", F.timestamp_millis(F.col("landed") + 2)).withWatermark("clock", "1 millisecond")
    found = rows.groupBy("collector").applyInPandasWithState(
        watch, WARNINGS, "due bigint, seen array<bigint>", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer.trigger(availableNow=True).start(warnings_path).awaitTermination()
    if not S.history_exists(spark, warnings_path):
        return spark.createDataFrame([], WARNINGS)
    return spark.read.schema(WARNINGS).parquet(warnings_path)


# Expected-result SQL (DuckDB) over the collected table.
STREAM_MISSED_RUNS_SQL = """
WITH runs AS (SELECT *, date_trunc('week', started_at)::DATE AS week FROM crawl_runs),
watched AS (SELECT collector, arg_min(week, (landed_at, run_id)) + 7 AS first FROM runs GROUP BY collector),
due AS (
  SELECT collector, unnest(generate_series(first::TIMESTAMP, (SELECT max(landed_at) FROM runs) - INTERVAL 7 DAY, INTERVAL 7 DAY))::DATE AS week_start
  FROM watched)
SELECT collector, week_start FROM due
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.collector = due.collector AND r.week = week_start AND r.landed_at < week_start + INTERVAL 7 DAY)
"""
