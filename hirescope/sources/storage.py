"""The listing history table, CSV snapshots and exports.

* The history is Parquet with a partition for each write, however many runs
  it brings.  Of a run written more than once, the latest write counts:
  re-running an ingest or replaying a stream batch never adds copies, and
  other runs are untouched.  A write appears whole, by one rename.
* Snapshots are CSV, one folder per snapshot name, written by one Spark job
  (``partitionBy("snapshot")``).  The CSV dialect round-trips exactly: quotes
  are doubled, leading and trailing spaces are kept, line breaks are quoted,
  an empty string is written ``""`` and a null as nothing.
* Scratch and output folders for ready-made jobs live under the cluster's
  shared checkpoint folder (``spark.checkpoint.dir``), never on local disk.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.schema import HISTORY, HISTORY_COLUMNS

SNAPSHOT_PREFIX = "jobs_"
SNAPSHOT_COLUMN = "snapshot"
#: How the names of folders begin that hold one write of the history, or one run.
WRITE, RUN = "written=", "run_id="

#: The setting for how many tasks list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# CSV dialect shared by writers and readers.  Reading with a null marker no
# text can hold keeps quoted empty strings as "" while bare empty fields
# (written nulls) read back as null.
_CSV_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_WRITE_OPTIONS = dict(_CSV_COMMON)
CSV_READ_OPTIONS = dict(_CSV_COMMON, multiLine=True, nullValue="\u0000", mode="FAILFAST")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not created yet)."""
    return f"{shared_folder(spark)}/hirescope/{name}-{uuid.uuid4().hex}"


def write_history(jobs: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Write cleaned rows into the history, replacing all that it holds of their runs.

    Those of ``runs`` that have no rows are emptied. One write at a time.
    """
    rows = jobs.select(*HISTORY_COLUMNS)
    if runs is not None:
        gone = runs.select("run_id").distinct().join(rows.select("run_id").distinct(), "run_id", "left_anti")
        # A row without a title, which no listing lacks, tells that its run was emptied.
        rows = rows.unionByName(gone.where("run_id is not null"), allowMissingColumns=True)
    spark, folder = jobs.sparkSession, path.rstrip("/")
    staged = f"{folder}/_staged-{uuid.uuid4().hex}"
    # Sorted, so that a filter on runs skips the pages of other runs.
    rows.sortWithinPartitions("run_id").write.parquet(staged)
    written = (int(name.removeprefix(WRITE)) for name in _list_dirs(spark, folder) if name.startswith(WRITE))
    fs, source = _fs(spark, staged)
    _, target = _fs(spark, f"{folder}/{WRITE}{max(written, default=0) + 1}")
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"could not move {staged} to {target}")


def replace_runs(rows: DataFrame, runs: DataFrame, path: str) -> None:
    """Make ``rows`` all that the table at ``path``, partitioned by ``run_id``, holds for ``runs``.

    Runs without rows are emptied; other runs stay as they are.
    """
    spark = rows.sparkSession
    rows.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_id"
    ).parquet(path)
    gone = runs.select("run_id").distinct().join(rows.select("run_id").distinct(), "run_id", "left_anti")
    empty = spark.createDataFrame([], rows.schema).drop("run_id")
    for row in gone.where("run_id is not null").toLocalIterator():
        partition = f"{path.rstrip('/')}/run_id={row.run_id}"
        if history_exists(spark, partition):
            empty.write.mode("overwrite").parquet(partition)


def of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``rows`` of ``runs``. Their lowest and highest id become a filter that skips others where rows are stored."""
    low, high = runs.agg(F.min("run_id"), F.max("run_id")).first()
    within = rows.where(F.col("run_id").between(low, high)) if low is not None else rows.limit(0)
    return within.join(runs.select("run_id").distinct(), "run_id", "left_semi").select(*rows.columns)


def _all_writes(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all writes, replaced ones too. ``written`` numbers the writes; it is null for rows outside of one.

    Histories may also hold a folder for each run, as they once did.
    """
    folder, names = path.rstrip("/"), _list_dirs(spark, path)
    reader = spark.read.schema(T.StructType([*HISTORY.fields, T.StructField("written", T.LongType())])).option("basePath", folder)
    kinds = [kind for kind in (RUN, WRITE) if any(name.startswith(kind) for name in names)]
    return reduce(DataFrame.unionByName, [reader.parquet(f"{folder}/{kind}*") for kind in kinds] or [reader.parquet(folder)])


def scan_listings(spark: SparkSession, path: str) -> DataFrame:
    """The whole history under its declared schema, each run as last written."""
    rows = _all_writes(spark, path).withColumn("written", F.coalesce("written", F.lit(0)))
    if len([name for name in _list_dirs(spark, path) if name.startswith((RUN, WRITE))]) > 1:
        writes = rows.groupBy(F.col("run_id").alias("run")).agg(F.min("written").alias("first"), F.max("written").alias("last"))
        # One row for each run that was written again.
        again = F.broadcast(writes.where("first < last"))
        rows = rows.join(again, F.col("run_id").eqNullSafe(F.col("run")), "left").where("last is null or written = last")
    return rows.where("title is not null").select(*HISTORY_COLUMNS)


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def history_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


#: Written into a published folder last, so a half-moved one is never taken for finished.
PUBLISHED = "_PUBLISHED"


def is_published(spark: SparkSession, path: str) -> bool:
    """True when :func:`publish` has moved a finished folder to ``path``."""
    fs, hpath = _fs(spark, f"{path}/{PUBLISHED}")
    return fs.exists(hpath)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of the files under ``path`` (names, sizes, modification times)."""
    fs, hpath = _fs(spark, path)
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:20]


def publish(spark: SparkSession, staged: str, target: str) -> str:
    """Move a committed folder to ``target`` and mark it as finished; return where its content is.

    If another session has published ``target`` first, that one is kept. If ``target`` is there but not
    finished, the content stays in ``staged``.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if is_published(spark, target):
        return target
    if fs.exists(dst):
        return staged
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {staged} to {target}")
    fs.create(_fs(spark, f"{target}/{PUBLISHED}")[1]).close()
    return target


def snapshot_name(started_at) -> F.Column:
    """``jobs_YYYYMMDD_HHMM`` of a run's start time."""
    digits = F.regexp_replace(started_at.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+):(\d+).*$", "$1$2$3_$4$5")
    return F.concat(F.lit(SNAPSHOT_PREFIX), digits)


def write_snapshots(jobs: DataFrame, crawl_runs: DataFrame, folder: str) -> None:
    """One CSV snapshot per run start minute (runs of the same minute share one).

    ``jobs`` holds all rows of these snapshots, which replace those in ``folder``; other snapshots
    stay. Runs without a ``crawl_runs`` row get no snapshot.
    """
    names = crawl_runs.select("run_id", snapshot_name(F.col("started_at")).alias(SNAPSHOT_COLUMN))
    named = jobs.select(*HISTORY_COLUMNS).join(names, "run_id").select(*HISTORY_COLUMNS, SNAPSHOT_COLUMN)
    writer = named.hint("rebalance", SNAPSHOT_COLUMN).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT_COLUMN).csv(folder)


def replace_snapshots(jobs: DataFrame, crawl_runs: DataFrame, names: DataFrame, folder: str) -> None:
    """Make ``jobs`` all that the snapshots in ``names`` (``snapshot``) hold; those without rows are emptied."""
    write_snapshots(jobs, crawl_runs, folder)
    runs = crawl_runs.join(jobs.select("run_id").distinct(), "run_id", "left_semi")
    gone = names.join(runs.select(snapshot_name(F.col("started_at")).alias(SNAPSHOT_COLUMN)), SNAPSHOT_COLUMN, "left_anti")
    empty = jobs.sparkSession.createDataFrame([], HISTORY)
    for row in gone.where(F.col(SNAPSHOT_COLUMN).isNotNull()).distinct().toLocalIterator():
        path = f"{folder.rstrip('/')}/{SNAPSHOT_COLUMN}={row[0]}"
        if history_exists(jobs.sparkSession, path):
            write_csv(empty, path)


def _list_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """Snapshot names found in ``folder``, sorted."""
    prefix = SNAPSHOT_COLUMN + "="
    return sorted(d[len(prefix):] for d in _list_dirs(spark, folder) if d.startswith(prefix + SNAPSHOT_PREFIX))


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One snapshot's rows under the declared history schema."""
    path = f"{folder.rstrip('/')}/{SNAPSHOT_COLUMN}={name}"
    return spark.read.schema(HISTORY).options(**CSV_READ_OPTIONS).csv(path)


def _all_snapshots(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All snapshots in ``folder``, found by a few tasks for each core.

    By default Spark starts a task for each of up to 10,000 folders, which takes longer than listing them.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all snapshots in ``folder``; none where it has no snapshots or doesn't exist."""
    if not list_snapshots(spark, folder):
        return spark.createDataFrame([], HISTORY)
    return _all_snapshots(spark, folder, HISTORY).select(*HISTORY_COLUMNS)


def stored_runs(spark: SparkSession, path: str) -> DataFrame:
    """``run_id`` of each run that was written into the history at ``path``, emptied ones included."""
    names = (name.removeprefix(RUN) for name in _list_dirs(spark, path) if name.startswith(RUN))
    own = spark.createDataFrame([(int(name),) for name in names if name.lstrip("-").isdigit()], "run_id long")
    return own.union(_all_writes(spark, path).select("run_id")).distinct() if history_exists(spark, path) else own


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the snapshot whose name sorts last, emptied ones aside; no rows when there is none."""
    for name in reversed(list_snapshots(spark, folder)):
        rows = read_snapshot(spark, folder, name)
        if not rows.isEmpty():
            return rows
    return spark.createDataFrame([], HISTORY)


def read_listings(spark: SparkSession, history: str, snapshots: str) -> DataFrame:
    """The listing history at ``history``, or the newest snapshot in ``snapshots`` where there is no history."""
    if history_exists(spark, history):
        return scan_listings(spark, history)
    return read_latest_snapshot(spark, snapshots).select(*HISTORY_COLUMNS)


def snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``snapshot, rows`` of every snapshot in ``folder``, read back from the files."""
    with_name = T.StructType(HISTORY.fields + [T.StructField(SNAPSHOT_COLUMN, T.StringType())])
    return _all_snapshots(spark, folder, with_name).groupBy(SNAPSHOT_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header in the exact round-trip dialect."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` under a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
