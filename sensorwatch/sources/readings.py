"""Loaded SCADA readings: logger-time parsing, quarantine of bad times, duplicate times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.functions.timeparse import parse_logger_time

MEASURES = [K.WIND, K.POWER, K.THEORETICAL]


def with_timestamp(readings: DataFrame, text_col: str = "date_time", out_col: str = "timestamp") -> DataFrame:
    """Add the UTC timestamp parsed from the logger text (NULL when it does not parse)."""
    return readings.withColumn(out_col, parse_logger_time(text_col))


def parsed_timestamps(readings: DataFrame) -> DataFrame:
    """reading_id, the stored text and its parsed timestamp, for every reading."""
    return readings.select("reading_id", "date_time", parse_logger_time("date_time").alias("timestamp"))


def unparsed_timestamps(readings: DataFrame) -> DataFrame:
    """Readings whose logger time does not parse, for correction at the source."""
    return readings.filter(parse_logger_time("date_time").isNull()).select(
        "reading_id", "turbine_id", "source_file", "date_time"
    )


def series_rows(readings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Readings with a parseable time, narrowed to what the series features need."""
    return (
        readings.select("reading_id", "turbine_id", *extra, parse_logger_time("date_time").alias("timestamp"), *MEASURES)
        .filter(F.col("timestamp").isNotNull())
    )


def _differs(c: str) -> F.Column:
    """True when a group holds two different values of ``c``.

    NULL equals NULL and NaN equals NaN: values differ when the minimum and maximum
    differ (NaN sorts above every number and equals itself) or when NULLs are mixed
    with values.
    """
    x = F.col(c)
    mixed = (F.count(x) > 0) & (F.count(x) < F.count(F.lit(1)))
    return F.coalesce(F.min(x) != F.max(x), F.lit(False)) | mixed


def timestamp_ties(readings: DataFrame) -> DataFrame:
    """Turbine times held by two or more readings, and whether their measures disagree."""
    rows = series_rows(readings)
    conflicting = F.lit(False)
    for c in MEASURES:
        conflicting = conflicting | _differs(c)
    agg = rows.groupBy("turbine_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"), conflicting.alias("conflicting"))
    return agg.filter(F.col("n_rows") >= 2)


def quality_report(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Per turbine: unreadable times, missing measures, repeated times and holes in the ten-minute cadence.

    Turbines without readings get zeros. A turbine's slots are bounded by the calendar, not by its readings.
    """
    incomplete = F.lit(False)
    for c in MEASURES:
        incomplete = incomplete | F.col(c).isNull() | F.isnan(c)
    times = readings.groupBy("turbine_id", parse_logger_time("date_time").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(incomplete).alias("incomplete"))
    slots = times.groupBy("turbine_id", F.floor(F.unix_seconds("timestamp") / 600).alias("slot")).agg(
        F.sum("n").alias("n"), F.sum("incomplete").alias("incomplete"), F.count("timestamp").alias("times"))
    gap = F.col("slot") - F.lag("slot").over(Window.partitionBy("turbine_id").orderBy(F.asc_nulls_first("slot"))) - 1
    unparsed = F.when(F.col("slot").isNull(), F.col("n")).otherwise(0)
    report = slots.withColumn("gap", gap).groupBy("turbine_id").agg(
        F.sum("n").alias("n_readings"),
        F.sum(unparsed).alias("n_unparsed"),
        F.sum("incomplete").alias("n_incomplete"),
        (F.sum(F.col("n") - unparsed) - F.sum("times")).alias("n_repeated"),
        F.sum("gap").alias("n_missing_slots"),
        F.max("gap").alias("longest_gap_slots"),
    )
    return turbines.select("turbine_id").distinct().join(report, "turbine_id", "full").na.fill(0, report.columns[1:])
