"""Raw SCADA CSV exports: one row per received file, its whole text in ``content``.

Vendors differ: headers may be in any order, upper case, padded, with units in
parentheses or a column repeated under two spellings. Files that miss a required
column or whose headers collide after normalisation are quarantined, never loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.functions.csvtext import csv_fields, inferred_type, normalize_header, parse_measure, text_lines
from sensorwatch.functions.timeparse import parse_logger_time


def with_structure(exports: DataFrame) -> DataFrame:
    """Add ``_lines`` (all lines), ``_header`` (raw header fields) and ``_names`` (normalised names).

    The header of an empty file is one empty field.
    """
    s = exports.withColumn("_lines", text_lines("content"))
    s = s.withColumn("_header", csv_fields(F.coalesce(F.try_element_at("_lines", F.lit(1)), F.lit(""))))
    return s.withColumn("_names", F.transform("_header", normalize_header))


def header_fields(exports: DataFrame) -> DataFrame:
    """One row per header field: file_id, position, header as written, column_name."""
    s = with_structure(exports)
    z = F.arrays_zip(F.col("_header").alias("header"), F.col("_names").alias("column_name"))
    return s.select("file_id", F.posexplode(z).alias("position", "f")).select(
        "file_id", F.col("position").cast("int").alias("position"), "f.header", "f.column_name")


def column_types(exports: DataFrame) -> DataFrame:
    """One row per header field with the type a headed CSV read would infer from its values."""
    s = with_structure(exports)
    rows = F.transform(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))), lambda l: csv_fields(l))
    s = s.withColumn("_rows", rows)
    per_column = F.transform(
        F.sequence(F.lit(1), F.size("_header")),
        lambda p: F.struct(
            (p - 1).alias("position"),
            F.element_at("_header", p).alias("header"),
            inferred_type(F.transform("_rows", lambda r: F.try_element_at(r, p))).alias("inferred_type"),
        ),
    )
    return s.select("file_id", F.explode(per_column).alias("c")).select(
        "file_id", F.col("c.position").cast("int").alias("position"), "c.header", "c.inferred_type")


def _sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def schema_check(exports: DataFrame, required: Sequence[str] = K.REQUIRED_EXPORT_COLUMNS) -> DataFrame:
    """One row per file: file_id, file_name, status, missing_columns, colliding_columns."""
    s = with_structure(exports)
    names = F.col("_names")
    missing = F.filter(F.array_sort(F.array(*[F.lit(r) for r in required])), lambda r: ~F.array_contains(names, r))
    colliding = _sorted_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1))
    status = F.when((F.size(missing) == 0) & (F.size(colliding) == 0), F.lit("ok")).otherwise(F.lit("rejected"))
    return s.select("file_id", "file_name", status.alias("status"), missing.alias("missing_columns"),
                    colliding.alias("colliding_columns"))


def _field(fields: Column, names: Column, name: str) -> Column:
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def typed_rows(exports: DataFrame, required: Sequence[str] = K.REQUIRED_EXPORT_COLUMNS, extra: Sequence[str] = ()) -> DataFrame:
    """One typed row per data line of every file that passes the schema check, with the file's ``extra`` columns."""
    s = with_structure(exports)
    names = F.col("_names")
    ok = F.lit(True)
    for r in required:
        ok = ok & F.array_contains(names, r)
    ok = ok & (F.size(F.array_distinct(names)) == F.size(names))
    data = F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    lines = s.filter(ok).select("file_id", "turbine_id", *extra, "_names", F.posexplode(data).alias("_i", "_line"))
    fields = csv_fields("_line")
    with_fields = lines.select("file_id", "turbine_id", *extra, (F.col("_i") + 1).cast("int").alias("line_no"),
                               F.col("_names"), fields.alias("_f"))
    dt = _field(F.col("_f"), names, "date_time")
    return with_fields.select(
        "file_id",
        "turbine_id",
        "line_no",
        dt.alias("date_time"),
        parse_logger_time(dt).alias("timestamp"),
        *[parse_measure(_field(F.col("_f"), names, m)).alias(m) for m in (K.WIND, K.POWER, K.THEORETICAL)],
        *extra,
    )


def curveless(exports: DataFrame) -> DataFrame:
    """Files that fail the schema check only because the theoretical power is missing."""
    check = schema_check(exports).where((F.size("colliding_columns") == 0) & (F.col("missing_columns") == F.array(F.lit(K.THEORETICAL))))
    return exports.join(check.select("file_id"), "file_id", "left_semi")
