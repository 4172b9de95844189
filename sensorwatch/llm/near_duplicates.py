"""Near-duplicate documents by order MinHash and banded alignment.

A sketch takes the ``KEPT`` least of a document's shingles (runs of five words, told
apart by occurrence) under one random order and keeps them in text order. Documents that share a
sketch therefore share words and their order. Candidates are verified by aligning their
shingles. Each document is first compared with one that opens a group of equal sketches. Only groups
that these links leave open are searched further: all pairs of small ones, and large ones block against block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.components import components
from sensorwatch.llm.words import NOT_ALPHANUMERIC, grams, mix, slices, whole, words_of
from sensorwatch.session import new_output_path, ship_package, write_table
from sensorwatch.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES, KEPT = 20, 2
#: Documents of one sketch whose pairs are listed; larger groups are compared in blocks.
SMALL = 8
#: Documents of one sketch that are compared with as many others in one task.
BLOCK = 1000
#: Classes in which shingles are counted, to bound what two documents can share.
CLASSES = 256
_SKETCHED = "doc_id bigint, content binary, n int, sketches array<bigint>"


def _sketch(batches: Iterator[pa.RecordBatch], sketches: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            words = words_of(pc.utf8_lower(part.column("text")), NOT_ALPHANUMERIC)
            content = [hashlib.blake2b(words.hash[a:b].tobytes(), digest_size=16).digest() for a, b in zip(words.first, words.first[1:])]
            inside = np.flatnonzero(whole(words.first, SHINGLE))
            shingle, text = grams(words.hash, SHINGLE)[inside], words.text_of()[inside]
            n = np.bincount(text, minlength=part.num_rows)
            order = np.lexsort((shingle, text))
            new = np.flatnonzero(np.concatenate(([True], (np.diff(shingle[order]) != 0) | (np.diff(text[order]) != 0)))) if len(order) else order
            copy = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
            shingle[order] += mix(copy.astype(np.uint64)) * (copy > 0)
            rows = np.flatnonzero(n >= KEPT)
            long = n[text] >= KEPT
            shingle, text = shingle[long], text[long]
            starts = np.cumsum(n[rows]) - n[rows]
            out = np.zeros((len(rows), sketches), np.int64)
            for s in range(sketches if len(rows) else 0):
                rank = mix(shingle ^ mix(np.array([s + 1], np.uint64)))
                places = []
                for _ in range(KEPT):
                    least = np.repeat(np.minimum.reduceat(rank, starts), n[rows])
                    hit = np.flatnonzero(rank == least)
                    _, one = np.unique(text[hit], return_index=True)
                    places.append(hit[one])
                    rank[hit[one]] = np.uint64(2**64 - 1)
                value = np.full(len(rows), s + 1, np.uint64)
                for place in np.sort(np.array(places), axis=0):
                    value = mix(value * np.uint64(31) + shingle[place])
                out[:, s] = value.view(np.int64)
            lists = [None] * part.num_rows
            for i, x in zip(rows.tolist(), out):
                lists[i] = x
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(content, pa.binary()), pa.array(n, pa.int32()), pa.array(lists, pa.list_(pa.int64()))], names=["doc_id", "content", "n", "sketches"])


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> int:
    """Elements in the longest common subsequence of ``a`` and ``b``, within the band that ``similarity`` leaves.

    Documents that reach the similarity leave at most ``band`` elements unmatched, so no match of
    theirs lies further off the diagonal. Rows of the alignment are bits of one integer.
    """
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    head = n if same.all() else int(np.argmin(same))
    n -= head
    same = a[len(a) - n :][::-1] == b[len(b) - n :][::-1]
    tail = n if same.all() else int(np.argmin(same))
    band = int((len(a) + len(b)) * (1 - similarity) / (1 + similarity)) + 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not len(a) or not len(b):
        return head + tail
    at: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        at[x] = at.get(x, 0) | 1 << i
    free, every, width = (1 << len(a)) - 1, (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    for j, y in enumerate(b.tolist()):
        if hits := at.get(y):
            hits &= width << j - band if j >= band else width >> band - j
            hits &= free
            free = (free + hits | free - hits) & every
    return head + tail + len(a) - free.bit_count()


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether aligned shingles are at least this share of all shingles of both."""
    need = similarity / (1 + similarity) * (len(a) + len(b)) - 1e-9
    if min(len(a), len(b)) < need:
        return False
    return aligned(a, b, similarity) >= need


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text as 16-bit codes, a third of the text's size. A shingle holds five of them."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            words = words_of(pc.utf8_lower(part.column("text")), NOT_ALPHANUMERIC)
            codes = words.hash.astype(np.uint16)
            lists = [codes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lists, pa.binary())], names=["doc_id", "codes"])


def _shingles(codes: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (grams(np.frombuffer(x.as_buffer(), np.uint16).astype(np.uint64), SHINGLE) for x in codes)


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [similar(x, y, similarity) for x, y in zip(_shingles(batch.column("left")), _shingles(batch.column("right")))]
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _grouped(sketched: DataFrame) -> DataFrame:
    """Documents that share a sketch with others, once for each such sketch, with the first document of its group."""
    rows = sketched.select("doc_id", "n", F.explode("sketches").alias("sketch"))
    firsts = rows.groupBy("sketch").agg(F.count("*").alias("size"), F.min(F.struct("doc_id", "n")).alias("first")).where("size > 1")
    return rows.join(firsts, "sketch").select("doc_id", "n", "first")


def _first_meetings(grouped: DataFrame, similarity: float) -> DataFrame:
    """For each document ``b`` one other, ``a``: of the first documents of its groups, the one it meets most often."""
    met = grouped.where("doc_id <> first.doc_id").where(F.least("n", "first.n") >= similarity * F.greatest("n", "first.n"))
    met = met.groupBy(F.col("doc_id").alias("b"), F.col("first.doc_id").alias("a")).agg(F.count("*").alias("shared"))
    return met.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a")).select("a", "b")


def _open_groups(sketched: DataFrame, joined: DataFrame) -> DataFrame:
    """Documents of each sketch's group that links do not join into one, with the group's size."""
    rows = sketched.select("doc_id", "n", "sketches").join(joined.toDF("doc_id", "component"), "doc_id", "left")
    rows = rows.select("doc_id", "n", F.coalesce("component", "doc_id").alias("component"), F.explode("sketches").alias("sketch"))
    groups = rows.groupBy("sketch").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return rows.join(groups.select("sketch", "size"), "sketch")


def _small_groups(opened: DataFrame, tried: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a`` < ``b`` of different components that meet in a small group and have not been tried."""
    rows = opened.where(F.col("size") <= SMALL)
    pairs = rows.alias("x").join(rows.alias("y"), "sketch").where("x.doc_id < y.doc_id AND x.component <> y.component")
    pairs = pairs.where(F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n")).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    return pairs.join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")


def _large_groups(opened: DataFrame, joined: DataFrame) -> DataFrame:
    """Documents of each large group that is still open, once for each pair of blocks they belong to."""
    rows = opened.where(F.col("size") > SMALL).select("sketch", "size", "doc_id").join(joined.toDF("doc_id", "component"), "doc_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "doc_id"))
    still = rows.groupBy("sketch").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("sketch")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = rows.join(still, "sketch").withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.select("sketch", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id", "component")


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """Links that join the components of two blocks of documents, or of one block with itself.

    Counts of shingles by class differ by no more than the shingles themselves, so pairs whose
    counts differ by more than the similarity allows are never aligned.
    """
    ids, component, own = (group.column(c).to_numpy().copy() for c in ("doc_id", "component", "own"))
    shingles = list(_shingles(group.column("codes")))
    n = np.array([len(x) for x in shingles])
    counts = np.array([np.minimum(np.bincount((x % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES), 1 << 14) for x in shingles], np.int16)
    alone = group.column("i")[0] == group.column("j")[0]
    found = []
    for x in range(len(ids)):
        near = (component[x + 1 :] != component[x]) & (np.minimum(n[x + 1 :], n[x]) >= similarity * np.maximum(n[x + 1 :], n[x]))
        if not alone:
            near &= own[x + 1 :] != own[x]
        others = np.flatnonzero(near) + x + 1
        apart = np.abs(counts[others] - counts[x]).sum(axis=1, dtype=np.int64)
        for y in others[apart <= (n[others] + n[x]) * (1 - similarity) / (1 + similarity) + 1e-6].tolist():
            need = similarity / (1 + similarity) * (n[x] + n[y]) - 1e-9
            if component[x] != component[y] and np.isin(shingles[x], shingles[y]).sum() >= need and similar(shingles[x], shingles[y], similarity):
                found.append((ids[x], ids[y]))
                component[component == component[y]] = component[x]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, sketches: int = SKETCHES) -> DataFrame:
    """Group documents that are linked by a similarity of at least ``similarity``.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``group_id`` (the least id
    of its group) and its number of shingles for each row. Similarity is the share of five-word shingles that
    an alignment matches; words are runs of letters and digits in lower case. Texts with equal words
    are one group whatever their length; null and empty texts and rows without an id
    stay alone (a null id has a null group).

    Different words count as equal once in 65,536 times, which can matter only to a pair at the very limit.
    Pairs that earlier links already join are not compared again.
    """
    spark = docs.sparkSession
    ship_package(spark)
    save = lambda df, name: write_table(df, new_output_path(spark, name))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = save(texts.mapInArrow(lambda x: _sketch(x, sketches), _SKETCHED), "sketches")
    words = rows.where("doc_id IS NOT NULL AND content <> unhex('%s')" % hashlib.blake2b(b"", digest_size=16).hexdigest())
    copies = words.groupBy("content").agg(F.min("doc_id").alias("first"))
    firsts = words.join(copies, "content").where("doc_id = first").dropDuplicates(["doc_id"])
    sketched = firsts.where("sketches IS NOT NULL")
    grouped = save(_grouped(sketched), "groups")
    coded = texts.where("doc_id IS NOT NULL").mapInArrow(_codes, "doc_id bigint, codes binary")
    codes = save(coded.join(grouped.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "codes")

    def verified(pairs: DataFrame) -> DataFrame:
        texts = pairs.join(codes.toDF("a", "left"), "a").join(codes.toDF("b", "right"), "b").select("a", "b", "left", "right")
        return save(texts.mapInArrow(lambda x: _verify(x, similarity), "a bigint, b bigint"), "links")

    links = words.join(copies, "content").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    tried = save(_first_meetings(grouped, similarity), "candidates")
    links = links.union(verified(tried))
    joined = components(links)
    opened = save(_open_groups(sketched, joined), "open-groups")
    pairs = save(_small_groups(opened, tried, similarity), "candidates")
    if not pairs.isEmpty():
        links = links.union(verified(pairs))
        joined = components(links)
    large = save(_large_groups(opened, joined), "large-groups")
    if not large.isEmpty():
        found = large.join(codes, "doc_id").groupBy("sketch", "i", "j").applyInArrow(lambda x: _compare(x, similarity), "a bigint, b bigint")
        joined = components(links.union(save(found, "links")))
    groups = rows.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return groups.select("doc_id", F.coalesce("component", "doc_id").alias("group_id"), F.col("n").alias("n_shingles"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates (see ``near_duplicates``), with all its columns.

    The one with the least id stays. Rows that share an id but differ in text are documents of their own, and any one
    of a group with such a row may stay. Of rows equal in id and text any one stays. Rows without an id stay.
    """
    own = [f"`{c}`" for c in docs.columns]
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        extra = near_duplicates(docs, similarity).where("doc_id <> group_id").select("doc_id")
        return docs.join(extra, "doc_id", "left_anti").select(*own)
    rows = docs.select("doc_id", "text", F.struct(*own).alias("row")).join(repeated.withColumn("again", F.lit(True)), "doc_id", "left")
    rows = rows.withColumn("doc_id", F.when(F.col("again"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")))
    extra = near_duplicates(rows, similarity).where("doc_id <> group_id").select("doc_id").distinct()
    kept = rows.join(extra, "doc_id", "left_anti")
    return kept.where("again IS NULL").union(kept.where("again").dropDuplicates(["doc_id"])).select("row.*")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(read_table(spark, root, "documents"))
