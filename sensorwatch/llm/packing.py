"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.tokenizer import Tokenizer, default_vocabulary
from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
#: Documents packed together; more would hardly fill sequences better.
CHUNK = 50_000
_PLACES = "doc_id bigint, piece int, start bigint, n_tokens int, sequence_id bigint, sequence_length int, offset int"


def training_cost(length: int) -> float:
    """Relative cost of one sequence: a part in proportion to its length and an attention part that grows with its square."""
    return length * (1 + length / 32_768)


def pack(sizes: np.ndarray, lengths: Sequence[int], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place each size (1 to the greatest length) into a sequence: its number, its offset there, and each sequence's length.

    Sizes go, largest first, into the open sequence that they fill best. If none has room,
    a new one is opened. Each permitted length is tried as the one to open with; a size
    above it opens the least-cost length that holds it. In the end each sequence shrinks
    to the least-cost length that holds its contents, and the cheapest packing wins.
    """
    lengths = sorted(set(lengths))
    fits = np.zeros(lengths[-1] + 1, np.int64)
    for low, high in zip([0, *lengths], lengths):
        fits[low + 1 : high + 1] = min((x for x in lengths if x >= high), key=cost)
    fits[0] = fits[1]
    costs = {x: cost(x) for x in lengths}
    order = np.argsort(-sizes, kind="stable")
    descending, best = sizes[order].tolist(), None
    for opened in lengths:
        room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
        rooms, used, at, offsets = 0, [], [], []
        for size in descending:
            if wide := rooms >> size:
                left = size + (wide & -wide).bit_length() - 1
                sequence = room[left].pop()
                if not room[left]:
                    rooms ^= 1 << left
            else:
                sequence, left = len(used), max(opened, int(fits[size]))
                used.append(0)
            at.append(sequence)
            offsets.append(used[sequence])
            used[sequence] += size
            if left := left - size:
                if not room[left]:
                    rooms |= 1 << left
                room[left].append(sequence)
        final = fits[np.array(used, np.int64)]
        total = sum(costs[x] * n for x, n in zip(*(a.tolist() for a in np.unique(final, return_counts=True))))
        if best is None or total < best[0]:
            best = total, at, offsets, final
    places, starts = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    places[order], starts[order] = best[1], best[2]
    return places, starts, best[3]


def _pack_stream(batches: Iterator[pa.RecordBatch], lengths: Sequence[int], cost, chunk: int) -> Iterator[pa.RecordBatch]:
    most, made = max(lengths), TaskContext.get().partitionId() << 40

    def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        nonlocal made
        table = pa.Table.from_batches(rows)
        tokens = table.column("n_tokens").to_numpy()
        pieces = np.maximum(1, -(-tokens // most))
        row = np.repeat(np.arange(len(tokens)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(tokens[row] - piece * most, most)
        sequence, offset, final = (np.full(len(row), -1), np.zeros(len(row), np.int64), np.zeros(0, np.int64))
        full = size > 0
        if full.any():
            sequence[full], offset[full], final = pack(size[full], lengths, cost)
        out = pa.RecordBatch.from_arrays([
            table.column("doc_id").combine_chunks().take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * most, pa.int64()), pa.array(size, pa.int32()),
            pa.array(sequence + made, pa.int64(), mask=~full), pa.array(np.append(final, 0)[sequence], pa.int32(), mask=~full), pa.array(offset, pa.int32(), mask=~full),
        ], names=["doc_id", "piece", "start", "n_tokens", "sequence_id", "sequence_length", "offset"])
        made += len(final)
        return out

    held, n = [], 0
    for batch in batches:
        while n + batch.num_rows >= chunk:
            yield packed([*held, batch.slice(0, chunk - n)])
            batch, held, n = batch.slice(chunk - n), [], 0
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
    if held:
        yield packed(held)


def pack_documents(sizes: DataFrame, lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = training_cost, chunk: int = CHUNK) -> DataFrame:
    """Pack documents of known size into sequences of the permitted ``lengths``.

    Takes ``doc_id`` and ``n_tokens``; other columns are ignored. Returns a row for each
    piece of a document: its first token (``start``), its size, and the sequence, sequence
    length and offset where it lies. Only a document longer than the greatest length is
    cut, every greatest length. A document of no or unknown size gets one row without a
    sequence. Repeated rows are packed as often as they occur. Documents are dealt at random
    and packed ``chunk`` at a time, so neither memory nor tasks grow with the table.
    """
    ship_package(sizes.sparkSession)
    dealt = sizes.select("doc_id", F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"))
    dealt = dealt.withColumn("deal", F.xxhash64("doc_id", "n_tokens"))
    dealt = dealt.repartition("deal").sortWithinPartitions("deal", "doc_id", "n_tokens").drop("deal")
    return dealt.mapInArrow(lambda batches: _pack_stream(batches, lengths, cost, chunk), _PLACES)


def document_sizes(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each row; a null text has no tokens."""
    ship_package(docs.sparkSession)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [tokenizer.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sizes, "doc_id bigint, n_tokens bigint")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return pack_documents(document_sizes(read_table(spark, root, "documents"), Tokenizer(default_vocabulary())))
