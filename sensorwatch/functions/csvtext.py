"""CSV text held in a string column: lines, quote-aware fields and header names.

All built-in expressions, so a file's lines are parsed inside the task that reads the
file's row; no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the end of the line lies
# outside any quoted field.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_lines(content) -> Column:
    """Lines of a text (``\\n`` or ``\\r\\n`` endings); a final empty line is no line."""
    parts = F.split(_c(content), "\n", -1)
    parts = F.transform(parts, lambda l: F.regexp_replace(l, "\r$", ""))
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def unquote(field: Column) -> Column:
    """A CSV field without its surrounding quotes, with doubled quotes made single."""
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line) -> Column:
    """Fields of one CSV line; commas inside double-quoted fields do not split."""
    return F.transform(F.split(_c(line), _FIELD_SEPARATOR, -1), unquote)


def normalize_header(header) -> Column:
    """Standard column name: trimmed, lower-cased, space and / to _, then ( and ) deleted."""
    h = F.regexp_replace(_c(header), r"(?U)^\s+|\s+$", "")
    h = F.lower(h)
    h = F.translate(h, " /", "__")
    return F.regexp_replace(h, r"[()]", "")


INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A number or NaN between white space.
MEASURE_PATTERN = r"(?U)^\s*((?i:nan)|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_measure(text) -> Column:
    """A numeric cell as double: NaN for NaN, NULL when empty or not a number.

    One short expression, as the JVM does not compile methods that grow too long.
    """
    return F.regexp_extract(_c(text), MEASURE_PATTERN, 1).try_cast("double")


def inferred_type(values: Column) -> Column:
    """'int', 'double' or 'string' for an array of cell texts, ignoring empty cells."""
    present = F.filter(values, lambda v: v.isNotNull() & (v != F.lit("")))
    all_int = F.forall(present, lambda v: v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull())
    all_double = F.forall(present, lambda v: v.rlike(DECIMAL_PATTERN) | (v == F.lit("NaN")))
    return (
        F.when(F.size(present) == 0, F.lit("string"))
        .when(all_int, F.lit("int"))
        .when(all_double, F.lit("double"))
        .otherwise(F.lit("string"))
    )
