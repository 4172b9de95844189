"""Scoring requests: JSON bodies ``{"data": [record, ...]}`` parsed with Spark's variant type.

A body that is not valid JSON is ``malformed``; valid JSON that is not an object with
a ``data`` array is ``no_data``. A record is complete when all ten model features hold
JSON numbers (integers count); key order and extra keys do not matter and keys match
exactly. A feature that is missing, NULL or text reads as NULL. Where an object repeats a
key, its last value counts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch import constants as K
from sensorwatch.session import ship_package

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _json_path(key: str) -> str:
    return "$." + key


def is_json_number(element: Column, key: str) -> Column:
    """True when ``element`` (a variant) is an object whose ``key`` holds a JSON number."""
    v = F.try_variant_get(element, _json_path(key), "variant")
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def number_field(element: Column, key: str) -> Column:
    """The value of ``key`` as a double when it is a JSON number, else NULL."""
    return F.when(is_json_number(element, key), F.try_variant_get(element, _json_path(key), "double"))


def complete_record(element: Column, features: Sequence[str] = K.MODEL_FEATURES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & is_json_number(element, f)
    return cond


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def single_keys(bodies: pd.Series) -> pd.Series:
    """Valid JSON rewritten with the last value of each repeated key; null for anything else."""

    def rewrite(body: str | None) -> str | None:
        try:
            return None if body is None else json.dumps(json.loads(body, parse_constant=_no_constant))
        except (ValueError, RecursionError):
            return None

    return bodies.map(rewrite)


def with_parsed_body(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_json`` (the parsed body, NULL when malformed) and ``_data`` (the data array, NULL when absent)."""
    ship_package(requests.sparkSession)
    # The variant parser refuses repeated keys, so only the few bodies that it refuses are looked at again.
    parsed = requests.withColumn("_json", F.try_parse_json(F.col(body_col)))
    again = F.pandas_udf(single_keys, "string")(F.when(F.col("_json").isNull(), F.col(body_col)))
    parsed = parsed.withColumn("_json", F.coalesce("_json", F.try_parse_json(again)))
    return parsed.withColumn("_data", F.try_variant_get(F.col("_json"), "$.data", "array<variant>"))


def json_records(requests: DataFrame, features: Sequence[str] = K.MODEL_FEATURES) -> DataFrame:
    """One typed row per record of each body with a data array: request_id, position and the features."""
    parsed = with_parsed_body(requests).select("request_id", F.posexplode("_data").alias("position", "_e"))
    return parsed.select("request_id", F.col("position").cast("int").alias("position"),
                         *[number_field(F.col("_e"), f).alias(f) for f in features])


def request_status(requests: DataFrame, features: Sequence[str] = K.MODEL_FEATURES) -> DataFrame:
    """Every request with status (malformed, no_data, empty, incomplete, sound), n_records, n_incomplete."""
    parsed = with_parsed_body(requests)
    data = F.col("_data")
    n_records = F.coalesce(F.size(data), F.lit(0))
    n_incomplete = F.coalesce(F.size(F.filter(data, lambda e: ~complete_record(e, features))), F.lit(0))
    status = (
        F.when(F.col("_json").isNull(), F.lit("malformed"))
        .when(data.isNull(), F.lit("no_data"))
        .when(F.size(data) == 0, F.lit("empty"))
        .when(n_incomplete > 0, F.lit("incomplete"))
        .otherwise(F.lit("sound"))
    )
    return parsed.select("request_id", "client_id", status.alias("status"),
                         n_records.cast("int").alias("n_records"), n_incomplete.cast("int").alias("n_incomplete"))


def record_vectors(requests: DataFrame, features: Sequence[str] = K.MODEL_FEATURES) -> DataFrame:
    """request_id and ``records``: per record an array of the features, NULL for an incomplete record.

    ``records`` is NULL when the body has no data array.
    """
    parsed = with_parsed_body(requests)
    records = F.transform(
        F.col("_data"),
        lambda e: F.when(complete_record(e, features),
                         F.array(*[F.try_variant_get(e, _json_path(f), "double") for f in features])),
    )
    return parsed.select("request_id", records.alias("records"))
