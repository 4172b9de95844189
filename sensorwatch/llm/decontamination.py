"""Detection of benchmark items in documents by greedy string tiling.

Runs of ``seed`` words that an item shares with a document are joined into matches; the
longest are marked as tiles, again and again, until no unmarked match is left. An item
counts as leaked if its tiles cover enough of it, in whatever order they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.words import NOT_ALPHANUMERIC, Words, grams, slices, whole, words_of
from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

SEED = 5
COVERAGE = 0.5
#: Bytes of benchmark text searched at a time; a larger benchmark takes several passes.
SLICE_BYTES = 16 << 20
_LEAKS = "doc_id bigint, item_id bigint, coverage double, n_tiles int"


def tiles(item: np.ndarray, document: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the item, place in the document, words) for places where runs of ``seed`` words agree."""
    found = []
    while len(item):
        order = np.lexsort((item, document - item))
        item, document = item[order], document[order]
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(item) != 1) | (np.diff(document) != 1))))
        runs = np.diff(np.append(starts, len(item)))
        k = starts[np.argmax(runs)]
        i, d, n = int(item[k]), int(document[k]), int(runs.max()) + seed - 1
        found.append((i, d, n))
        free = ((item + seed <= i) | (item >= i + n)) & ((document + seed <= d) | (document >= d + n))
        item, document = item[free], document[free]
    return found


class Benchmark:
    """Items of a benchmark with an index of their runs of ``seed`` words."""

    def __init__(self, ids: list, texts: list[str | None], seed: int):
        words = _normalised(pa.array(texts, pa.string()))
        at = np.flatnonzero(whole(words.first, seed))
        hashes = grams(words.hash, seed)[at]
        order = np.argsort(hashes, kind="stable")
        self.ids, self.size, self.seed = ids, np.diff(words.first), seed
        self.hash, self.item = hashes[order], words.text_of()[at][order]
        self.place = (at - words.first[words.text_of()[at]])[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hash & np.uint64(len(self.seen) - 1)] = True

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """Row, item, coverage and number of tiles of each item found in the texts."""
        words = _normalised(texts)
        hashes = grams(words.hash, self.seed)
        at = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)] & whole(words.first, self.seed))
        low, high = (np.searchsorted(self.hash, hashes[at], side) for side in ("left", "right"))
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        rows = np.searchsorted(words.first, at, "right") - 1
        edges = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            # A seed that a text repeats is looked up once; its places are paired with those of one item at a time.
            seeds, one, which = np.unique(low[a:b], return_index=True, return_inverse=True)
            place, first = at[a:b][np.argsort(which, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(which))))
            seed, hits = _ranges(seeds, n[a:b][one])
            order = np.argsort(self.item[hits], kind="stable")
            seed, hits = seed[order], hits[order]
            cuts = np.flatnonzero(np.diff(self.item[hits], prepend=-1, append=-1))
            for c, d in zip(cuts, cuts[1:]):
                item = int(self.item[hits[c]])
                covered = np.zeros(self.size[item], bool)
                for j in range(self.seed):
                    covered[self.place[hits[c:d]] + j] = True
                if covered.sum() < coverage * self.size[item]:
                    continue
                hit, there = _ranges(first[seed[c:d]], np.diff(first)[seed[c:d]])
                hit, there = hits[c:d][hit], place[there]
                order = np.lexsort((hit, there))
                found = tiles(self.place[hit[order]], there[order], self.seed)
                share = sum(x for _, _, x in found) / self.size[item]
                if share >= coverage:
                    yield int(rows[a]), item, float(share), len(found)


def _ranges(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges ``start`` to ``start + n``, each with the index of its range."""
    return np.repeat(np.arange(len(n)), n), np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _normalised(texts: pa.Array) -> Words:
    return words_of(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _indexes(benchmark: DataFrame, seed: int, slice_bytes: int) -> list:
    """The benchmark in broadcast slices of a bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // slice_bytes + 1
    out = []
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        out.append(items.sparkSession.sparkContext.broadcast(Benchmark([r[0] for r in rows], [r[1] for r in rows], seed)))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Each benchmark item that a document holds: ``doc_id``, ``item_id``, ``coverage`` and ``n_tiles``.

    Takes ``doc_id`` and ``text``, ``item_id`` and ``text``; other columns are ignored. Words
    are runs of letters and digits in lower case. Items below ``seed`` words and null texts
    match nothing; repeated rows are reported each.
    """
    ship_package(docs.sparkSession)

    def leaks(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", 2 << 20):
                    found = list(index.value.leaks(part.column("text"), coverage))
                    ids = part.column("doc_id")
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array([r for r, *_ in found], pa.int64())), pa.array([index.value.ids[i] for _, i, *_ in found], pa.int64()),
                        pa.array([c for *_, c, _ in found], pa.float64()), pa.array([t for *_, t in found], pa.int32()),
                    ], names=["doc_id", "item_id", "coverage", "n_tiles"])

        return run

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = [texts.mapInArrow(leaks(index), _LEAKS) for index in _indexes(benchmark, seed, slice_bytes)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text holds no benchmark item (see ``find_leaks``)."""
    ship_package(docs.sparkSession)

    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", 2 << 20):
                    keep = np.ones(part.num_rows, bool)
                    keep[[r for r, *_ in index.value.leaks(part.column("text"), coverage)]] = False
                    yield part.filter(pa.array(keep))

        return run

    for index in _indexes(benchmark, seed, slice_bytes):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
