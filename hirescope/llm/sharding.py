"""Shards of nearly equal size by range partitioning on sampled splitters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each shard at least, rows in a range about, and sampled keys for each range.
RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 64
#: A range is subdivided if it is this many times as large as the mean.
OVERFULL = 2.0
MAX_ROUNDS = 5


class Split(NamedTuple):
    splitters: np.ndarray
    sizes: pd.DataFrame


def _range_of(key: Column, splitters: np.ndarray) -> Column:
    """The index of the range that ``key`` falls into."""

    @F.pandas_udf("int")
    def search(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    return search(key)


def _sampled(rows: DataFrame, unit: float) -> pd.DataFrame:
    """Keys drawn with a chance in proportion to size: one for each ``unit`` of size on average."""
    draw = F.pmod(F.xxhash64(F.lit("draw"), "_key", "_tie"), F.lit(1 << 30)) / (1 << 30)
    return rows.where(draw * unit < F.col("_size")).select("_key", F.greatest("_size", F.lit(unit)).alias("weight")).toPandas()


def _quantiles(sample: pd.DataFrame, pieces: int) -> np.ndarray:
    """Keys that cut the sampled weight into ``pieces`` nearly equal parts."""
    sample = sample.sort_values("_key")
    reached = sample["weight"].cumsum().to_numpy()
    at = np.searchsorted(reached, reached[-1] * np.arange(1, pieces) / pieces) if len(sample) else []
    return np.unique(sample["_key"].to_numpy()[at]).astype(np.int64) if len(sample) else np.zeros(0, np.int64)


def _split(rows: DataFrame, total: int, ranges: int, rounds: int) -> Split:
    """Splitters whose ranges are not overfull, or hold a single key, and the exact size of each range.

    After ``rounds`` subdivisions, ranges that are still overfull stay as they are.
    """
    unit = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    splitters = _quantiles(_sampled(rows, unit), ranges)
    while True:
        ranged = rows.withColumn("_range", _range_of(F.col("_key"), splitters))
        sizes = ranged.groupBy("_range").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).toPandas()
        over = sizes[sizes["size"] > OVERFULL * total / ranges]
        more = [splitters]
        for index, size in zip(over["_range"], over["size"]) if rounds else ():
            inside = ranged.where(F.col("_range") == int(index))
            pieces = int(np.ceil(size * ranges / total))
            more.append(_quantiles(_sampled(inside, max(1.0, size / (pieces * SAMPLES_PER_RANGE))), pieces))
        finer = np.unique(np.concatenate(more))
        if len(finer) == len(splitters):
            return Split(splitters, sizes.sort_values("_range"))
        splitters, rounds = finer, rounds - 1


def shard_by_size(rows: DataFrame, shards: int, size: str, group: Column, tie: Column, rounds: int = MAX_ROUNDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    The sums of the column ``size`` (zero or more, not null) are nearly equal: a shard is off by at most
    one row at either end. Rows of one ``group`` lie next to each other, so a group is split only where
    a shard ends; a group larger than a shard is spread over several. ``tie`` tells the rows of a group
    apart. All columns stay; columns called ``shard`` or ``slot`` are replaced. ``rows`` is read several
    times and should be cheap to read.

    Keys are sampled by size, the quantiles of the sample split the keys into ranges, and overfull
    ranges are subdivided, at most ``rounds`` times. Exact running sums within each range then give every row its place.
    """
    low_bits = (1 << 20) - 1
    spread = F.xxhash64(group).bitwiseAND(F.lit(~low_bits)).bitwiseOR(F.xxhash64(F.lit("tie"), tie).bitwiseAND(F.lit(low_bits)))
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*columns).alias("_row_"), spread.alias("_key"), F.xxhash64(tie).alias("_tie"), F.col(size).cast("long").alias("_size"))
    total, count = keyed.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    if not count:
        return rows.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(shards * RANGES_PER_SHARD, -(-count // ROWS_PER_RANGE))
    split = _split(keyed, max(1, total), ranges, rounds)
    before = split.sizes.assign(size=split.sizes["size"].cumsum() - split.sizes["size"], rows=split.sizes["rows"].cumsum() - split.sizes["rows"])
    offsets = rows.sparkSession.createDataFrame(before.astype("int64"), "_range long, _size_before long, _rows_before long")
    within = Window.partitionBy("_range").orderBy("_key", "_tie", "_size")
    ranged = keyed.withColumn("_range", _range_of(F.col("_key"), split.splitters))
    placed = (
        ranged.withColumn("_reached", F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_row", F.row_number().over(within))
        .join(F.broadcast(offsets), "_range")
    )
    middle = F.col("_size_before") + F.col("_reached") - F.col("_size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / max(1, total)), F.lit(shards - 1)).cast("int"))
    placed = placed.withColumn("_place", F.col("_rows_before") + F.col("_row") - 1).drop("_reached", "_row")
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    placed = placed.join(F.broadcast(firsts), "shard")
    return placed.select(*(F.col("_row_")[c].alias(c) for c in columns), "shard", (F.col("_place") - F.col("_first")).alias("slot"))
