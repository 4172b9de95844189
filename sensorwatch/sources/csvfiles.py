"""Readings in CSV files below a path, whatever their vendor's column order.

The folder is listed and each file opened only once, as both take longer than the reading where files are many and small:
all lines go to a table first, long files in pieces. Their headers then tell which files to load and where each
file has its columns. Failing files are reported with their reason and never loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.functions.csvtext import csv_fields, normalize_header, parse_measure
from sensorwatch.functions.timeparse import parse_logger_time
from sensorwatch.session import write_table

#: A number that names the folder of a file, alone or as turbine_id=number.
TURBINE_FOLDER = r"(?:^|/)(?:turbine_id=)?([0-9]+)/[^/]*$"


def write_lines(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the lines of every file at or below ``path`` to the table ``out``; return the files and that table.

    ``file`` is a file's URL, ``line`` rises within each piece of a file, and ``at_start`` marks the piece that a file
    starts with. Files whose names start with a dot or an underscore are not read.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    files = spark.createDataFrame([(f.replace(":///", ":/"),) for f in text.inputFiles()], "file string")  # Spark's scans leave out empty files
    lines = text.select(F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/")).alias("file"), F.monotonically_increasing_id().alias("line"),
                        (F.col("_metadata.file_block_start") == 0).alias("at_start"), "value")
    return files, write_table(lines, out)


def file_headers(files: DataFrame, lines: DataFrame, required: Sequence[str] = K.REQUIRED_EXPORT_COLUMNS) -> DataFrame:
    """Every file: path (as a URL), status ('ok' or 'rejected'), missing_columns, colliding_columns, ``places`` of the required ones and its first ``line``.

    An empty file misses every column.
    """
    first = lines.where("at_start").groupBy("file").agg(F.min_by("value", "line").alias("header"), F.min("line").alias("line"))
    names = F.transform(csv_fields(F.coalesce("header", F.lit(""))), normalize_header)
    found = files.join(first, "file", "left").select(F.col("file").alias("path"), "line", names.alias("names"))
    places = F.array(*(F.array_position("names", F.lit(c)).cast("int") - 1 for c in required))
    missing = F.array_sort(F.filter(F.array(*map(F.lit, required)), lambda c: ~F.array_contains("names", c)))
    colliding = F.array_sort(F.array_distinct(F.filter("names", lambda n: F.size(F.filter("names", lambda m: m == n)) > 1)))
    checked = found.select("path", missing.alias("missing_columns"), colliding.alias("colliding_columns"), places.alias("places"), "line")
    good = (F.size("missing_columns") == 0) & (F.size("colliding_columns") == 0)
    return checked.withColumn("status", F.when(good, "ok").otherwise("rejected"))


def read_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines of the files in ``headers``, which hold date_time and the three measures at their ``places``."""
    width = (headers.agg(F.max(F.array_max("places"))).first()[0] or 0) + 1
    # One short row for each file, of which Spark's listing already holds more.
    known = F.broadcast(headers.select(F.col("path").alias("file"), F.col("line").alias("header_line"), "places"))
    data = lines.join(known, "file").where((F.col("line") != F.col("header_line")) & F.col("value").rlike(r"[^\x00-\x20]"))
    cells = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
    data = data.select("file", "places", cells.alias("cells")).select("file", "places", F.array(*(f"cells.c{i}" for i in range(width))).alias("cells"))
    time, *measures = (F.get("cells", F.get("places", F.lit(i))) for i in range(4))
    return data.select(
        F.regexp_extract("file", TURBINE_FOLDER, 1).try_cast("long").alias("turbine_id"), F.nullif(time, F.lit("")).alias("date_time"), parse_logger_time(time).alias("timestamp"),
        *(parse_measure(m).alias(name) for m, name in zip(measures, (K.WIND, K.POWER, K.THEORETICAL))))


def load_csv_path(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load one CSV file or a folder of them, of any depth, into the table ``out/rows`` and return it.

    One row per data line: turbine_id (the number that names the file's folder, else null), date_time as written,
    timestamp, and the three measures, which are null when empty or not a number. Equal lines each give a row; blank
    lines give none. Files that miss a required column, or whose headers collide once normalised, go to ``out/quarantine``.
    """
    files, lines = write_lines(spark, path, f"{out}/lines")
    headers = write_table(file_headers(files, lines), f"{out}/headers")
    write_table(headers.where("status = 'rejected'").drop("places", "line"), f"{out}/quarantine")
    return write_table(read_rows(lines, headers.where("status = 'ok'")), f"{out}/rows")
