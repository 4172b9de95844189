"""Rolling, lag, deviation and calendar features of each turbine's series.

Frames count rows, not time, so gaps in the 10-minute cadence are ignored. NULL
values are skipped inside a frame and a NaN makes the frame's value NaN, as Spark's
``avg`` and ``stddev_samp`` do. Rows are dropped only after all frames are computed,
so a dropped row still counts in its neighbours' frames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.functions.timeparse import utc_day_of_week, utc_hour, utc_month
from sensorwatch.operators.series import block_window, index_series, long_series, lookback_blocks, part_series


def series_features(
    series: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    time_col: str = "timestamp",
    tiebreak: Sequence[str] = ("reading_id",),
    short_rows: int = K.SHORT_FRAME_ROWS,
    long_rows: int = K.LONG_FRAME_ROWS,
    rated_power: float = K.RATED_POWER_KW,
    block_rows: int = K.SERIES_ROWS,
    keep_position: bool = False,
    more_frames: Callable[[WindowSpec], Mapping[str, Column]] = lambda w: {},
    long: list[Row] | None = None,
) -> DataFrame:
    """Add the ten feature columns to every series row, dropping nothing.

    ``series`` holds one row per reading with a non-null ``time_col`` and the three
    measures. Series of up to ``block_rows`` rows are shuffled once and evaluated whole. Longer ones
    are evaluated per (series, block), so that no task holds more than ``block_rows + long_rows`` rows of one
    series; a caller that knows their keys names them in ``long``. ``more_frames`` names further
    columns to compute over the ordered series; they too may look back ``long_rows`` rows.
    """
    keys = list(keys)
    power = F.col(K.POWER)
    more = {}

    def frames(rows: DataFrame, w: WindowSpec, position: Column) -> DataFrame:
        more.update(more_frames(w))
        return rows.select(
            *rows.columns,
            position.alias("_idx"),
            F.avg(power).over(w.rowsBetween(-short_rows, 0)).alias("power_rolling_mean_1h"),
            F.stddev_samp(power).over(w.rowsBetween(-short_rows, 0)).alias("power_rolling_std_1h"),
            F.avg(K.WIND).over(w.rowsBetween(-long_rows, 0)).alias("wind_rolling_mean_24h"),
            F.lag(power, 1).over(w).alias("power_lag_1"),
            *[c.alias(name) for name, c in more.items()],
        )

    short, rest = part_series(series, keys, long_series(series, keys, block_rows) if long is None else long)
    whole = Window.partitionBy(*keys).orderBy(time_col, *tiebreak)
    framed = frames(short, whole, F.row_number().over(whole) - 1)
    if rest is not None:
        indexed = index_series(rest, keys, time_col, list(tiebreak), position_col="_pos")
        blocked = lookback_blocks(indexed, keys, "_pos", max(long_rows, short_rows, 1), block_rows)
        cut = frames(blocked, block_window(keys, "_pos"), F.col("_pos")).filter(~F.col("_copy"))
        framed = framed.unionByName(cut.drop("_pos", "_blk", "_copy"))
    ts = F.col(time_col)
    out = framed.select(
        *series.columns,
        *(["_idx"] if keep_position else []),
        "power_rolling_mean_1h",
        "power_rolling_std_1h",
        "wind_rolling_mean_24h",
        (power - F.col(K.THEORETICAL)).alias("power_deviation"),
        (power / F.lit(float(rated_power))).alias("capacity_factor"),
        utc_hour(ts).alias("hour"),
        utc_day_of_week(ts).alias("day_of_week"),
        utc_month(ts).alias("month"),
        "power_lag_1",
        (power - F.col("power_lag_1")).alias("power_delta"),
        *more,
    )
    return out


def missing(col: str, dtype: str) -> Column:
    """True when a column is NULL, or NaN for floating-point columns."""
    c = F.col(col)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_condition(df: DataFrame, columns: Sequence[str] = K.COMPLETENESS_COLUMNS) -> Column:
    """True when none of ``columns`` is NULL or NaN."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~missing(c, types[c])
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] = K.COMPLETENESS_COLUMNS) -> DataFrame:
    """Keep rows where none of ``columns`` is NULL or NaN."""
    return df.filter(complete_condition(df, columns))


def incomplete_columns(df: DataFrame, columns: Sequence[str] = K.COMPLETENESS_COLUMNS) -> Column:
    """Array of the names of ``columns`` that are NULL or NaN on a row, in the given order."""
    types = dict(df.dtypes)
    flagged = F.array(*[F.when(missing(c, types[c]), F.lit(c)) for c in columns])
    return F.filter(flagged, lambda x: x.isNotNull())
