"""Scoring the record arrays of requests in Arrow batches, keeping record order.

Each Arrow batch holds many requests; their records are flattened into one matrix,
scored by the forest kernel at once, and rebuilt into per-request arrays with the
original offsets. No shuffle and no regrouping is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorwatch.operators.forest import Forest
from sensorwatch.session import ship_package

RESPONSE_SCHEMA = "request_id bigint, anomalies array<int>, scores array<double>"


def _score_batch(batch: pa.RecordBatch, forest: Forest, means, scales, threshold: float, n_features: int) -> pa.RecordBatch:
    outer = batch.column(batch.schema.get_field_index("records"))
    ids = batch.column(batch.schema.get_field_index("request_id"))
    outer_valid = np.asarray(outer.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    lengths = outer.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    inner = outer.flatten()
    inner_valid = np.asarray(inner.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    values = inner.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = values.reshape(-1, n_features)
    score = np.full(len(inner), np.nan)
    if x.shape[0]:
        _, score[inner_valid] = forest.score((x - means) / scales)
    flag = (score > threshold).astype(np.int32)
    scores = pa.ListArray.from_arrays(pa.array(offsets), pa.array(score, mask=~inner_valid),
                                      mask=pa.array(~outer_valid))
    flags = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flag, mask=~inner_valid),
                                     mask=pa.array(~outer_valid))
    return pa.RecordBatch.from_arrays([ids, flags, scores], names=["request_id", "anomalies", "scores"])


def score_record_arrays(
    vectors: DataFrame, forest: Forest, means: Sequence[float], scales: Sequence[float], threshold: float
) -> DataFrame:
    """request_id, anomalies and scores for a frame of (request_id, records array<array<double>>)."""
    spark = vectors.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(
        (forest, np.asarray(means, dtype=np.float64), np.asarray(scales, dtype=np.float64), float(threshold))
    )
    n_features = len(means)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f, mu, sd, t = shared.value
        for b in batches:
            yield _score_batch(b, f, mu, sd, t, n_features)

    return vectors.select("request_id", "records").mapInArrow(run, RESPONSE_SCHEMA)
