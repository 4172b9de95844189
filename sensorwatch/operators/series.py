"""Ordered series on a cluster: row positions, running totals and row-count frames.

A plain ``Window.partitionBy(turbine).orderBy(time)`` shuffles rows once, but puts a
whole turbine's history in one task, so a turbine holding a large share of the rows
becomes the bottleneck. ``part_series`` tells series short enough for that from longer
ones, for which the other operators never do it:

* ``running_totals`` / ``index_series`` give every row its 0-based position (and
  any running sums) within its series by ranking rows inside small buckets
  (a turbine-day by default) and adding the prefix sums of per-bucket totals,
  which form a table far smaller than the data. A bucket that is itself hot (say,
  floods of copies of one reading) is split further before ranking.
* ``lookback_blocks`` cuts each series into blocks of ``block_rows`` positions and
  copies the last ``lookback`` rows of each block into the next, so a window frame
  of up to ``lookback`` previous rows can be evaluated per (series, block).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sensorwatch.functions.timeparse import utc_day_number
from sensorwatch.session import reliable_checkpoint


HOT_BUCKET_ROWS = 1_000_000
SPLIT_RANGE = 65_536
_SENTINEL = -(2**63)


def long_series(df: DataFrame, keys: Sequence[str], most: int) -> list[Row]:
    """Keys of the series that hold more than ``most`` rows of ``df``."""
    return df.groupBy(*keys).count().where(F.col("count") > most).select(*keys).na.drop().collect()


def part_series(df: DataFrame, keys: Sequence[str], long: list[Row]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of all series but ``long``, and those of ``long`` (None if it is empty). Rows with a null key belong to no series."""
    df = df.na.drop(subset=list(keys))
    if not long:
        return df, None
    named = F.broadcast(df.sparkSession.createDataFrame(long, df.select(*keys).schema))
    return tuple(df.join(named, list(keys), how).select(*df.columns) for how in ("left_anti", "left_semi"))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    totals: Mapping[str, Column] | None = None,
    position_col: str | None = "_idx",
    split: Sequence[Column] | None = None,
    hot_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Add each row's position and inclusive running sums within its series.

    ``bucket`` must never decrease along ``order`` inside a series; it only decides
    how the work is split (rows of one bucket are ranked in one task), never the result.
    The per-bucket totals are materialised first (a table far smaller than the data).
    Buckets holding more than ``hot_rows`` rows are then split by the ``split`` columns,
    which must also never decrease along ``order`` within a bucket, so that no bucket,
    however many copies it holds, is ranked in one task.
    """
    totals = dict(totals or {})
    keys = list(keys)
    spark = df.sparkSession
    b = df.withColumn("_b0", bucket)
    aggs = [F.count(F.lit(1)).alias("_bn"), *[F.sum(v).alias(f"_bs_{k}") for k, v in totals.items()]]
    coarse = reliable_checkpoint(b.groupBy(*keys, "_b0").agg(*aggs))
    bucket_cols = ["_b0"]
    per_bucket = coarse
    hot = [] if not split else coarse.filter(F.col("_bn") > hot_rows).select(*keys, "_b0").collect()
    if hot:
        split_cols = [f"_s{i}" for i in range(len(split))]
        hot_df = spark.createDataFrame(hot, coarse.select(*keys, "_b0").schema).withColumn("_hot", F.lit(True))
        hot_side = F.broadcast(hot_df) if len(hot) <= 100_000 else hot_df
        b = b.join(hot_side, on=[*keys, "_b0"], how="left")
        for name, c in zip(split_cols, split):
            b = b.withColumn(name, F.when(F.col("_hot"), c.cast("long")).otherwise(F.lit(_SENTINEL)))
        b = b.drop("_hot")
        bucket_cols = ["_b0", *split_cols]
        fine = b.join(hot_side.select(*keys, "_b0"), on=[*keys, "_b0"], how="left_semi").groupBy(
            *keys, *bucket_cols).agg(*aggs)
        rest = coarse.join(hot_side.select(*keys, "_b0"), on=[*keys, "_b0"], how="left_anti")
        for name in split_cols:
            rest = rest.withColumn(name, F.lit(_SENTINEL))
        per_bucket = rest.select(*keys, *bucket_cols, *fine.columns[len(keys) + len(bucket_cols):]).unionByName(fine)
    before = Window.partitionBy(*keys).orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        *bucket_cols,
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_bs_{k}").over(before), F.lit(0)).alias(f"_os_{k}") for k in totals],
    )
    within = Window.partitionBy(*keys, *bucket_cols).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = b.withColumn("_rn", F.row_number().over(within))
    for k, v in totals.items():
        ranked = ranked.withColumn(f"_rs_{k}", F.sum(v).over(upto))
    joined = ranked.join(offsets, on=[*keys, *bucket_cols], how="inner")
    out_cols = [F.col(c) for c in df.columns]
    if position_col:
        out_cols.append((F.col("_on") + F.col("_rn") - 1).alias(position_col))
    out_cols += [(F.col(f"_os_{k}") + F.col(f"_rs_{k}")).alias(k) for k in totals]
    return joined.select(*out_cols)


def index_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    position_col: str = "_idx",
    totals: Mapping[str, Column] | None = None,
    hot_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Position of every row in its series ordered by ``time_col`` then ``tiebreak``.

    Rows are ranked per (series, UTC day); a day holding more than ``hot_rows`` rows is
    ranked per (timestamp, range of the first tiebreak column) instead.
    """
    split = [F.unix_micros(F.col(time_col))]
    types = dict(df.dtypes)
    if tiebreak and types.get(tiebreak[0]) in ("bigint", "int", "smallint", "tinyint"):
        split.append(F.floor(F.col(tiebreak[0]) / F.lit(SPLIT_RANGE)))
    return running_totals(
        df, keys, utc_day_number(time_col), [time_col, *tiebreak], totals=totals, position_col=position_col,
        split=split, hot_rows=hot_rows,
    )


def lookback_blocks(
    df: DataFrame, keys: Sequence[str], position_col: str, lookback: int, block_rows: int
) -> DataFrame:
    """Assign rows to blocks of positions, copying each block's last ``lookback`` rows into the next.

    Adds ``_blk`` (the block a row copy belongs to) and ``_copy`` (true for the copies).
    A frame of at most ``lookback`` previous rows over ``Window.partitionBy(*keys, "_blk")``
    is then exact for every row with ``_copy = false``.
    """
    if lookback > block_rows:
        raise ValueError("lookback must not exceed block_rows")
    pos = F.col(position_col)
    home = F.floor(pos / F.lit(block_rows)).cast("long")
    offset_in_block = pos - home * F.lit(block_rows)
    blocks = F.when(offset_in_block >= F.lit(block_rows - lookback), F.array(home, home + 1)).otherwise(
        F.array(home)
    )
    return (
        df.withColumn("_home", home)
        .withColumn("_blk", F.explode(blocks))
        .withColumn("_copy", F.col("_blk") != F.col("_home"))
        .drop("_home")
    )


def block_window(keys: Sequence[str], position_col: str = "_idx") -> Window:
    """Window spec over one (series, block) in position order, for use after ``lookback_blocks``."""
    return Window.partitionBy(*keys, "_blk").orderBy(position_col)
