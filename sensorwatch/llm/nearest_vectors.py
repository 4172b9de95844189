"""Nearest neighbours of many vectors by multi-index hashing.

Vectors become binary codes by learned rotations. A code is split into substrings of 16 bits, and every shard of the table
indexes its rows by each substring. Two codes within a Hamming radius differ by no more than the radius divided by the
number of substrings in at least one of them, so probing the substrings that close retrieves
every code within the radius. The vectors of those codes are then ranked by their exact inner product.

The radius is learned with the rotations: it holds most true neighbours within a bounded sample, whose neighbours lie further
away than those in the whole table. Queries meet all rows in blocks; only the best of each block leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.session import new_output_path, ship_package, write_table
from sensorwatch.sources.tables import read_table

NEAREST, BITS = 20, 128
#: Rows and bytes of vectors that rotations and radius are learned from, at most.
SAMPLE, SAMPLE_BYTES = 8192, 64 << 20
#: Share of the sample's true neighbours that the radius holds, and the queries it is measured with.
HELD, TRIALS = 0.97, 500
#: Rows and bytes of vectors in one shard of the index, at most; queries that meet it in one task.
SHARD, SHARD_BYTES, QUERIES = 10_000, 32 << 20, 5000
#: Queries probed at a time, and vectors ranked at a time.
PROBED, RANKED = 128, 50_000


def _lift(x: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Vectors of one length whose angles order as the inner products do: rows gain what they lack of the longest one."""
    x = x / longest
    length = np.linalg.norm(x, axis=1, keepdims=True)
    if query:
        return np.hstack((x / np.maximum(length, np.finfo(float).tiny), np.zeros_like(length)))
    return np.hstack((x, np.sqrt(np.maximum(0, 1 - length**2))))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int32)


@dataclass
class Codes:
    """Learned rotations and the radius to search within."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def of(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        return np.packbits((_lift(x, self.longest, query) - self.mean) @ self.rotation > 0, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, longest: float, k: int = NEAREST, bits: int = BITS) -> Codes:
    """Rotate the sample's main directions so that its vectors lie near the corners of a cube, as often as ``bits`` need."""
    x = _lift(sample, longest, False)
    mean = x.mean(axis=0)
    x = x - mean
    _, directions = np.linalg.eigh(x.T @ x)
    directions = directions[:, ::-1][:, :bits]
    x, rotations, random = x @ directions, [], np.random.default_rng(1)
    for _ in range(-(-bits // x.shape[1])):
        turn = np.linalg.qr(random.standard_normal((x.shape[1],) * 2))[0]
        for _ in range(25):
            left, _, right = np.linalg.svd(x.T @ np.where(x @ turn > 0, 1.0, -1.0))
            turn = left @ right
        rotations.append(directions @ turn)
    codes = Codes(longest, mean, np.hstack(rotations)[:, :bits])
    rows, trials = codes.of(sample), sample[:TRIALS]
    near = trials @ sample.T
    near[np.arange(len(trials)), np.arange(len(trials))] = -np.inf
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    far = _distance(codes.of(trials, True)[:, None], rows[best])
    codes.radius = int(np.quantile(far, HELD, method="higher")) if far.size else bits
    return codes


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Vectors stored as bytes, shorter ones padded with zeros."""
    return np.frombuffer(b"".join(x.ljust(8 * dims, b"\0") for x in column.to_pylist()), np.float64).reshape(-1, dims)


class Index:
    """Rows of one shard by each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(codes[:, s], return_inverse=True) for s in range(codes.shape[1])]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a query and a row whose codes differ in at most ``radius`` bits.

        If all substrings before the last r mod m + 1 differed by more than r // m and the others by r // m or more, the whole would exceed the radius.
        """
        share, more = divmod(radius, len(self.tables))
        found = np.zeros((len(queries), len(self.codes)), bool)
        for s, (values, rows) in enumerate(self.tables):
            most = share if s <= more else share - 1
            if most >= 0:
                found |= (np.bitwise_count(queries[:, s, None] ^ values) <= most)[:, rows]
        query, row = np.nonzero(found)
        near = _distance(queries[query], self.codes[row]) <= radius
        return query[near], row[near]


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, smaller ids first among equals."""
    order = np.lexsort((ids, -score, query))
    first = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def _search(queries: pa.Table, rows: pa.Table, codes: Codes, dims: int, k: int) -> pa.Table:
    """The ``k`` best rows of one shard for each query. Where the radius holds fewer, it grows until it holds enough or all."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and rows.num_rows:
        asked, ids = (t.column("vec_id").to_numpy() for t in (queries, rows))
        a, b = (_matrix(t.column("vector"), dims) for t in (queries, rows))
        index, wanted = Index(codes.of(b)), codes.of(a, True)
        for at in range(0, len(a), PROBED):
            left, radius = np.arange(at, min(at + PROBED, len(a))), codes.radius
            while len(left):
                query, row = index.within(wanted[left], radius)
                query = left[query]
                other = asked[query] != ids[row]
                query, row = query[other], row[other]
                enough = np.bincount(query, minlength=len(a))[left] >= k
                enough |= radius >= 16 * wanted.shape[1]
                done = np.isin(query, left[enough])
                query, row = query[done], row[done]
                score = np.concatenate([np.zeros(0), *((a[query[i : i + RANKED]] * b[row[i : i + RANKED]]).sum(axis=1) for i in range(0, len(query), RANKED))])
                top = _best(query, ids[row], score, k)
                found.append((asked[query[top]], ids[row[top]], score[top]))
                left, radius = left[~enough], radius + codes.rotation.shape[1] // 16
    query, row, score = map(np.concatenate, zip(*found))
    return pa.table({"query_id": query, "vec_id": row, "score": score})


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes with their length; those without a direction are left out."""
    for batch in batches:
        ids, vectors, lengths = [], [], []
        for i, x in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
            values = None if x.values is None else x.values.cast(pa.float64())
            if values is not None and not values.null_count:
                x = values.to_numpy()
                if np.isfinite(x).all() and x.any():
                    ids.append(i)
                    vectors.append(x.tobytes())
                    lengths.append(float(np.abs(x).max() * np.linalg.norm(x / np.abs(x).max())))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary()), pa.array(lengths, pa.float64())], names=["vec_id", "vector", "length"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST, bits: int = BITS) -> DataFrame:
    """The ``k`` other vectors with the largest inner product, in double precision, for each row where ``is_query`` holds.

    Takes ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``, and other columns are ignored. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, equal scores by id. All others are returned where there are fewer
    than ``k``. Vectors that are null, empty or zero or hold null or non-finite values, and rows without an id, take
    no part. Shorter vectors count as padded with zeros, and a repeated id stands for one vector, the greatest.
    The search is approximate: it can miss a neighbour whose code lies outside the radius.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    if bits % 16:
        raise ValueError("bits must be a multiple of 16")
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    rows = rows.mapInArrow(_vectors, "vec_id bigint, vector binary, length double").groupBy("vec_id").agg(F.max(F.struct("vector", "length")).alias("v"))
    rows = write_table(rows.select("vec_id", "v.*", F.coalesce(is_query, F.lit(False)).alias("asked")), new_output_path(spark, "vectors"))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asked").alias("asked"), F.max("length").alias("longest"), F.max(F.octet_length("vector")).alias("bytes")).first()
    if not size.asked:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dims = size.bytes // 8
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(max(2, min(SAMPLE, SAMPLE_BYTES // size.bytes))).select("vector").toArrow()
    codes = spark.sparkContext.broadcast(learn_codes(_matrix(sample.column("vector"), dims), size.longest, k, bits))

    shards, groups = size.n // max(1, min(SHARD, SHARD_BYTES // size.bytes)) + 1, size.asked // QUERIES + 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("vec_id", "vector", own(shards).alias("shard"), every(groups).alias("turn"))
    queries = rows.where("asked").select("vec_id", "vector", every(shards).alias("shard"), own(groups).alias("turn"))
    found = queries.groupBy("shard", "turn").cogroup(index.groupBy("shard", "turn")).applyInArrow(lambda a, b: _search(a, b, codes.value, dims, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
