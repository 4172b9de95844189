"""Near-duplicate embeddings by sorted projection passes.

Each pass orders all vectors by the signs of their projections on 64 random directions,
read as one number, and compares each vector with a window of the next ones. Verified pairs
are united over all passes. All other pairs are then compared in cells around pivots, but for
those that lie too far apart to be linked. Within the components found this way links are then counted
exactly: vectors close enough to one centre are all linked by the triangle inequality, and
only the others are compared, in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.components import components, forest
from sensorwatch.session import new_output_path, ship_package, write_table
from sensorwatch.sources.tables import read_table

SIMILARITY = 0.95
PASSES, WINDOW = 16, 60
#: Vectors compared with as many others in one task.
BLOCK = 1000
#: Vectors in a cell, on average, and in each side of a comparison of cells; the most pivots.
CELL, PIVOTS = 4000, 4096
_UNITS = "vec_id bigint, digest binary, unit binary"


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, dims)


def _units(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1; null where a vector has no direction."""
    for batch in batches:
        lists = batch.column("embedding").cast(pa.list_(pa.float64()))
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        full = np.zeros((len(sizes), dims))
        row = np.repeat(np.arange(len(sizes)), sizes)
        full[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
        good = np.isfinite(full).all(axis=1)
        full[~good] = 0
        full /= np.maximum(np.abs(full).max(axis=1, initial=0, keepdims=True), np.finfo(float).tiny)
        length = np.linalg.norm(full, axis=1)
        good &= length > 0
        full = full / np.where(good, length, 1)[:, None] + 0.0
        units = [x.tobytes() if g else None for x, g in zip(full, good.tolist())]
        digests = [x and hashlib.blake2b(x, digest_size=16).digest() for x in units]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(digests, pa.binary()), pa.array(units, pa.binary())], names=["vec_id", "digest", "unit"])


def _keys(batches: Iterator[pa.RecordBatch], dims: int, passes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit = _matrix(batch.column("unit"), dims)
        for p in range(passes):
            signs = unit @ np.random.default_rng(p).standard_normal((dims, 64)) > 0
            key = np.packbits(signs, axis=1).view(">u8")[:, 0].astype(np.uint64) ^ np.uint64(1 << 63)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(unit), p), pa.int32()), pa.array(key.view(np.int64)), batch.column("vec_id"), batch.column("unit")], names=["pass", "key", "vec_id", "unit"])


def _neighbours(batches: Iterator[pa.RecordBatch], dims: int, window: int, similarity: float) -> Iterator[pa.RecordBatch]:
    unit, ids, turn = np.zeros((0, dims)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            part = batch.slice(at, 5000)
            unit = np.concatenate((unit[-window:], _matrix(part.column("unit"), dims)))
            ids = np.concatenate((ids[-window:], part.column("vec_id").to_numpy()))
            turn = np.concatenate((turn[-window:], part.column("pass").to_numpy()))
            a, b = [], []
            for k in range(1, min(window, len(ids) - 1) + 1):
                near = np.flatnonzero((np.einsum("ij,ij->i", unit[k:], unit[:-k]) >= similarity) & (turn[k:] == turn[:-k]))
                a.append(ids[near])
                b.append(ids[near + k])
            if a:
                low, high = forest(np.concatenate(a), np.concatenate(b))
                yield pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], names=["a", "b"])


def _visits(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """Each vector in the cell of its nearest pivot and in each earlier cell that can hold a vector linked with it.

    A vector of another cell lies on the far side of the plane between both pivots, so a linked one
    lies no further from that plane than the longest link.
    """
    link = np.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-7
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T)) + 1e-7
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            near = _matrix(part.column("unit"), pivots.shape[1]) @ pivots.T
            home = near.argmax(axis=1)
            reach = near.max(axis=1)[:, None] - near <= link * apart[home]
            row, cell = np.nonzero(reach & (np.arange(len(pivots)) <= home[:, None]))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in part.columns), pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)], names=["first", "component", "unit", "cell", "home"])


def _join_cells(homes: pa.Table, visitors: pa.Table, dims: int, similarity: float) -> pa.Table:
    """Components that a link between the two blocks of vectors joins."""
    low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if homes.num_rows and visitors.num_rows:
        a, b = (_matrix(t.column("unit"), dims) for t in (homes, visitors))
        of_a, of_b = (t.column("component").to_numpy() for t in (homes, visitors))
        for at in range(0, len(a), 500):
            x, y = np.nonzero((a[at : at + 500] @ b.T >= similarity) & (of_a[at : at + 500, None] != of_b))
            for found, new in zip((low, high), forest(of_a[at + x], of_b[y])):
                found.append(new)
    return pa.table({"a": np.concatenate(low), "b": np.concatenate(high)})


def _complete(copies: DataFrame, groups: DataFrame, dims: int, similarity: float) -> DataFrame:
    """Links between components of ``groups``, or vectors outside them, from all pairs of ``copies`` that can be linked."""
    pivots = copies.orderBy(F.xxhash64("first")).limit(min(PIVOTS, copies.count() // CELL + 1)).select("unit").toArrow()
    pivots = _matrix(pivots.column("unit"), dims)
    vectors = copies.join(groups, "first", "left").select("first", F.coalesce("component", "first").alias("component"), "unit")
    visits = vectors.mapInArrow(lambda x: _visits(x, pivots, similarity), "first bigint, component bigint, unit binary, cell int, home boolean")
    visits = write_table(visits, new_output_path(copies.sparkSession, "cells"))
    sizes = visits.groupBy("cell").agg(F.count_if("home").alias("homes"), F.count("*").alias("all"))
    visits = visits.join(F.broadcast(sizes), "cell")
    blocks = lambda n: F.ceil(F.col(n) / CELL).cast("int")
    own = lambda n: F.pmod(F.xxhash64("first"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    homes = visits.where("home").select("cell", own("homes").alias("i"), every("all").alias("j"), "component", "unit")
    visitors = visits.where("homes > 0").select("cell", every("homes").alias("i"), own("all").alias("j"), "component", "unit")
    visitors = visitors.toDF(*visitors.columns)
    key = ("cell", "i", "j")
    return homes.groupBy(*key).cogroup(visitors.groupBy(*key)).applyInArrow(lambda a, b: _join_cells(a, b, dims, similarity), "a bigint, b bigint")


def _count_links(outer: pa.Table, members: pa.Table, dims: int, similarity: float) -> pa.Table:
    """Links between a block of outer vectors and a block of members, counted for both ends."""
    a, b = (_matrix(t.column("unit"), dims) for t in (outer, members))
    near = a @ b.T >= similarity if len(a) and len(b) else np.zeros((len(a), len(b)), bool)
    inner = np.array(members.column("inner").to_pylist(), bool)
    ids = [*outer.column("first").to_pylist(), *members.column("first").to_pylist()]
    n = np.concatenate((near @ np.array(members.column("copies").to_pylist(), np.int64), (np.array(outer.column("copies").to_pylist(), np.int64) @ near) * inner))
    return pa.table({"first": pa.array(ids, pa.int64()), "n": pa.array(n.astype(np.int64))})


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Links between vectors whose cosine, in double precision, is at least ``similarity`` (above 0).

    Takes ``vec_id`` and ``embedding`` and ignores other columns. Returns for each vector ``n_links``
    (others linked directly), ``component_id`` (the least id that links reach) and ``kept``
    (whether that is its own). Vectors that are null or zero or hold null or non-finite values
    link with nothing; shorter vectors count as padded with zeros. A repeated id stands for one
    vector; rows without an id come back one for one, without links or component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    save = lambda df, name: write_table(df, new_output_path(spark, name))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    dims = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 1)
    rows = save(rows.mapInArrow(lambda x: _units(x, dims), _UNITS), "vectors")
    one = rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max(F.struct("digest", "unit")).alias("v")).select("vec_id", "v.*")
    copies = save(one.where("digest IS NOT NULL").groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.max("unit").alias("unit")), "vectors")

    ordered = copies.select(F.col("first").alias("vec_id"), "unit").mapInArrow(lambda x: _keys(x, dims, passes), "pass int, key bigint, vec_id bigint, unit binary")
    ordered = ordered.repartitionByRange("pass", "key", "vec_id").sortWithinPartitions("pass", "key", "vec_id")
    groups = components(ordered.mapInArrow(lambda x: _neighbours(x, dims, window, similarity), "a bigint, b bigint"))
    more = save(_complete(copies, groups.withColumnRenamed("id", "first"), dims, similarity), "links")
    if not more.isEmpty():
        groups = components(groups.toDF("a", "b").union(more))
    groups = groups.withColumnRenamed("id", "first")

    members = copies.join(groups, "first")
    centres = members.where("first = component").select("component", F.col("unit").alias("centre"))
    half = float(np.cos(np.arccos(similarity) / 2)) + 1e-9

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.einsum("ij,ij->i", _matrix(batch.column("unit"), dims), _matrix(batch.column("centre"), dims)) >= half
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(near)], names=["first", "copies", "unit", "component", "inner"])

    members = save(members.join(centres, "component").select("first", "copies", "unit", "component", "centre").mapInArrow(inner, "first bigint, copies bigint, unit binary, component bigint, inner boolean"), "members")
    sizes = members.groupBy("component").agg(F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("together"), F.count_if(~F.col("inner")).alias("outer"), F.count("*").alias("all"))
    sided = members.join(sizes.where("outer > 0"), "component")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("first"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    outer = sided.where("NOT inner").select("component", "first", "copies", "unit", "inner", own("outer").alias("i"), every("all").alias("j"))
    others = sided.select("component", "first", "copies", "unit", "inner", every("outer").alias("i"), own("all").alias("j"))
    others = others.toDF(*others.columns)
    key = ("component", "i", "j")
    compared = outer.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(lambda a, b: _count_links(a, b, dims, similarity), "first bigint, n bigint")
    compared = compared.groupBy("first").agg(F.sum("n").alias("n"))
    linked = members.join(sizes, "component").join(compared, "first", "left")
    linked = linked.select("first", "component", (F.when(F.col("inner"), F.col("together")).otherwise(0) + F.coalesce("n", F.lit(0)) - 1).alias("links"))

    found = one.join(copies.select("digest", "first", "copies"), "digest", "left").join(linked, "first", "left")
    found = found.select("vec_id", F.coalesce("links", F.col("copies") - 1, F.lit(0)).alias("n_links"), F.coalesce("component", "first", "vec_id").alias("component_id"))
    nameless = rows.where("vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(nameless).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of the embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))
