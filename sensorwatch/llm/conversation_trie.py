"""Prefix trie of conversations that are rebuilt from parts of others, without building their texts.

A run of turns has a fingerprint: its length n and the sum of turn hashes times powers of a base. Runs
combine by (n, v) * (m, w) = (n + m, v + base^n w), so the fingerprint of every prefix of a rebuilt
conversation follows from the products of its parts. Each product is computed once, where the
turns lie. Conversations with equal fingerprints of their first d turns share a node.

Equality is then verified: different turns must differ in their hashes, by the texts themselves, and the
members of a node must agree in its last turn and in its parent. Should either fail, hashes are drawn anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.session import new_output_path, ship_package, write_table
from sensorwatch.sources.tables import read_table

#: Odd bases of the two fingerprints, and their inverses modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_INVERSES = tuple(pow(b, -1, 1 << 64) for b in BASES)
_TURNS = "part int, row bigint, conv_id bigint, pos bigint, v1 bigint, v2 bigint, t1 bigint, t2 bigint, size bigint"
_STEPS = "conv_id bigint, depth bigint, v1 bigint, v2 bigint, p1 bigint, p2 bigint, t1 bigint, t2 bigint, size bigint, source bigint, pos bigint"
_NODE = ["depth", "v1", "v2"]


def power(base: int, n: np.ndarray) -> np.ndarray:
    """``base`` to each of the powers ``n`` modulo 2^64."""
    out, square = np.ones(len(n), np.uint64), np.array([base], np.uint64)
    for bit in range(int(n.max(initial=0)).bit_length()):
        out = np.where(n >> bit & 1, out * square, out)
        square = square * square
    return out


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy().view(np.uint64 if n[0] in "vtgc" and n[1:] in ("1", "2") else np.int64) for n in names]


def _batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    named = [x.split() for x in schema.split(", ")]
    kinds = {"bigint": np.int64, "int": np.int32}
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(kinds[k])) for c, (_, k) in zip(columns, named)], names=[n for n, _ in named])


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and prefix fingerprint of each turn within the part of its conversation that this task holds."""
    part, row, last, n, sums = TaskContext.get().partitionId(), 0, None, 0, [np.uint64(0)] * 2
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, t1, t2, size = _columns(batch, "conv_id", "t1", "t2", "size")
        start = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
        group = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(conv))))
        goes_on = (group == 0) & (conv[0] == last)
        pos = np.arange(len(conv)) - start[group] + 1 + goes_on * n
        prefix = []
        for base, t, before in zip(BASES, (t1, t2), sums):
            total = np.cumsum(t * power(base, pos), dtype=np.uint64)
            prefix.append(total - np.append(np.uint64(0), total)[start][group] + goes_on * before)
        yield _batch(_TURNS, np.full(len(conv), part), np.arange(row, row + len(conv)), conv, pos, *prefix, t1, t2, size)
        row, last, n, sums = row + len(conv), conv[-1], pos[-1], [p[-1] for p in prefix]


def _before_parts(turns: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """What precedes each part of the table in the conversation that its first turn continues: id, turns and sums. One row for each part."""
    ends = turns.groupBy("part").agg(F.min_by("conv_id", "row").alias("first"), F.max_by(F.struct("conv_id", "pos", "v1", "v2"), "row").alias("last"))
    before, state = {}, None
    for part, first, last in sorted(ends.collect()):
        if state and state[0] == first:
            before[part] = state
            if last[0] == first:
                last = (first, state[1] + last[1], *((v + pow(b, state[1], 1 << 64) * w) % (1 << 64) for b, v, w in zip(BASES, state[2:], last[2:])))
        state = tuple(last[:2]) + tuple(v % (1 << 64) for v in last[2:])
    return before


def _joined(batches: Iterator[pa.RecordBatch], before: dict[int, tuple[int, int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Turns with the products of their whole conversation instead of those of one part."""
    for batch in batches:
        part, row, conv, pos, v1, v2, *rest = (c.to_numpy() for c in batch.columns)
        pos, prefix = pos.copy(), [v1.view(np.uint64).copy(), v2.view(np.uint64).copy()]
        for p in np.unique(part).tolist():
            if p in before:
                at = np.flatnonzero((part == p) & (conv == before[p][0]))
                pos[at] += before[p][1]
                for v, base, own in zip(prefix, BASES, before[p][2:]):
                    v[at] = np.uint64(own) + v[at] * np.uint64(pow(base, before[p][1], 1 << 64))
        yield _batch(_TURNS, part, row, conv, pos, *prefix, *rest)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint of the rebuilt conversation up to each turn: the head's product times that of its own turns after the cut."""
    for batch in batches:
        conv, source, pos, size, cut, head = _columns(batch, "conv_id", "source", "pos", "size", "cut", "head")
        depth, prefix, parent = pos - cut + head, [], []
        for k, (base, inverse) in enumerate(zip(BASES, _INVERSES), 1):
            own, before_cut, of_head, turn = _columns(batch, f"v{k}", f"c{k}", f"g{k}", f"t{k}")
            prefix.append(of_head + (own - before_cut) * power(inverse, cut - head))
            parent.append(prefix[-1] - turn * power(base, depth))
        yield _batch(_STEPS, conv, depth, *prefix, *parent, *_columns(batch, "t1", "t2"), size, source, pos)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the sorted ids that follow one another with the same node; only the digest's state is held."""
    node, digest = None, None
    schema = ["depth", "v1", "v2", "ends_sha256"]
    for batch in batches:
        done, keys = [], list(zip(*(batch.column(c).to_pylist() for c in _NODE)))
        cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
        ids = list(map(str, batch.column("conv_id").to_pylist()))
        for a, b in zip(cuts, cuts[1:]):
            text = ",".join(ids[a:b]).encode()
            if keys[a] == node:
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = keys[a], hashlib.sha256(text)
        yield pa.RecordBatch.from_pylist([dict(zip(schema, x)) for x in done], pa.schema([*((c, pa.int64()) for c in _NODE), ("ends_sha256", pa.string())]))
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(schema, (*node, digest.hexdigest())))])


def _members(conversations: DataFrame, plan: DataFrame, seed: int) -> DataFrame | None:
    """Each prefix of each rebuilt conversation by its fingerprint, or None if two different turns have the same hashes."""
    spark = conversations.sparkSession
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    hashed = conversations.withColumns({"t1": F.xxhash64(F.lit(2 * seed), "role", "text"), "t2": F.xxhash64(F.lit(2 * seed + 1), "text", "role")})
    if not hashed.select("role", "text", "t1", "t2").distinct().groupBy("t1", "t2").count().where("count > 1").isEmpty():
        return None
    ordered = hashed.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "t1", "t2", F.length("text").cast("long").alias("size"))
    turns = write_table(ordered.mapInArrow(_products, _TURNS), new_output_path(spark, "turns"))
    before = _before_parts(turns)
    turns = turns.mapInArrow(lambda x: _joined(x, before), _TURNS).drop("part", "row")

    heads = plan.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("pos <= n_head")
    ends = heads.groupBy("conv_id").agg(F.max("pos").alias("head"), F.max_by("v1", "pos").alias("g1"), F.max_by("v2", "pos").alias("g2"))
    cuts = plan.join(turns, "conv_id").where("pos = n_head").select("conv_id", F.col("v1").alias("c1"), F.col("v2").alias("c2"))
    zeros = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("head", "g1", "g2", "c1", "c2")}
    starts = plan.join(ends, "conv_id", "left").join(cuts, "conv_id", "left").withColumns(zeros).withColumnRenamed("n_head", "cut")
    tails = starts.join(turns, "conv_id").where("pos > cut").withColumn("source", F.col("conv_id"))
    columns = ["conv_id", "source", "pos", "v1", "v2", "t1", "t2", "size", "cut", "head", "g1", "g2", "c1", "c2"]
    heads = heads.withColumnRenamed("base_id", "source").withColumns({c: F.lit(0).cast("long") for c in columns[8:]})
    return heads.select(columns).union(tails.select(columns)).mapInArrow(_steps, _STEPS)


def conversation_trie(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """Nodes of the trie of conversations rebuilt by ``plan``.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``, ``role`` and ``text``; turns follow their number
    (null first), then role and text. A null role or text counts as empty, and rows without ``conv_id`` are left out.
    ``plan`` has a row for each conversation: ``conv_id``, ``base_id`` and ``n_head``. It starts with the first
    ``n_head`` turns of the base (all if it has fewer) and goes on with its own turns after its first ``n_head``.
    Other columns are ignored.

    A node stands for a distinct sequence of first turns; the root, of depth 0, for none. Its members are the
    conversations that start with the sequence. Returns for each node ``conv_id`` (its least member), ``depth``, ``parent_conv_id`` (the
    parent's least member; null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    in its subtree, itself included), ``saved_tokens`` (characters that need no second encoding when its subtree is
    stored once: members but one times the length of the last text, summed), ``ends_sha256`` (digest of the sorted
    ids of members that end here), and ``turn_conv_id`` and ``turn_pos``, which say where its last turn stands. Without
    conversations there are no nodes.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    plan = plan.select(*(F.col(c).cast("long") for c in ("conv_id", "base_id", "n_head")))
    checked = ("p1", "p2", "t1", "t2")
    for seed in count():
        steps = _members(turns, plan, seed)
        if steps is None:
            continue
        none = {x.split()[0]: F.lit(None).cast("long") for x in _STEPS.split(", ")} | {"conv_id": F.col("conv_id"), **{c: F.lit(0).cast("long") for c in (*_NODE, "size")}}
        steps = write_table(steps.union(plan.select(*(e.alias(c) for c, e in none.items()))), new_output_path(spark, "prefixes"))
        same = [f(c).alias(f"{name}_{c}") for c in checked for name, f in (("min", F.min), ("max", F.max))]
        nodes = steps.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size"), F.min("source").alias("turn_conv_id"), F.min_by("pos", "source").alias("turn_pos"), *same)
        nodes = write_table(nodes, new_output_path(spark, "nodes"))
        if nodes.where(" OR ".join(f"min_{c} <> max_{c}" for c in checked)).isEmpty():
            break

    nodes = nodes.select(*_NODE, "conv_id", "n_convs", "turn_conv_id", "turn_pos", F.col("min_p1").alias("p1"), F.col("min_p2").alias("p2"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("v1"), F.col("p2").alias("v2")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))

    # Nodes with the same least member form a path down to the end of that conversation. A subtree holds the rest of its
    # top's path and the whole paths of its other members.
    paths = nodes.groupBy("conv_id").agg(F.sum("saved").alias("path_saved"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    below = steps.join(paths.where("path_saved > 0 OR leaf > 0"), "conv_id").groupBy(*_NODE).agg(F.sum("path_saved").alias("below"), F.sum("leaf").alias("n_leaves"))
    higher = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    shared = nodes.where("n_convs > 1").withColumn("above", F.coalesce(F.sum("saved").over(higher), F.lit(0).cast("long")))
    nodes = shared.union(nodes.where("n_convs = 1").withColumn("above", F.lit(None).cast("long")))
    ends = steps.groupBy("conv_id").agg(F.max("depth").alias("depth"), *(F.max_by(c, "depth").alias(c) for c in ("v1", "v2")))
    digests = ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(_digests, "depth bigint, v1 bigint, v2 bigint, ends_sha256 string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("v1").alias("p1"), F.col("v2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(below, _NODE, "left").join(digests, _NODE, "left").join(parents, ["depth", "p1", "p2"], "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(0).cast("long")).alias("n_leaves"),
        F.coalesce(F.col("below") - F.col("above"), F.lit(0).cast("long")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"), "turn_conv_id", "turn_pos",
    )


def rebuilt_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, each put behind the first turns of the one that opens its hundred.

    How many turns it takes over, up to five, follows from the checksum of its id.
    """
    conversations = read_table(spark, root, "conversations")
    ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    heads = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    return conversation_trie(conversations, ids.select("conv_id", (F.col("conv_id") - F.pmod("conv_id", F.lit(100))).alias("base_id"), heads.alias("n_head")))
