"""Removal of passages that already stand in an earlier document.

Recurring passages are confirmed first, by the earliest document of every run of
``window`` words. They are then compiled into Aho-Corasick automata, one set for each
shard of documents, and all documents stream through the automata of their shard,
which locate every occurrence.

Only fixed-size hashes cross the network while passages are confirmed: each window is
filed in the bucket of its anchor, the least hash among its runs of ``ANCHOR`` words, so equal
windows always meet and neighbouring windows mostly share one record. Within its bucket a
window is identified by its own 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.words import grams, mix, slices, whole, words_of
from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

WINDOW = 13
ANCHOR = 5
#: Bytes of text whose windows meet in one group, and which share one set of automata.
BUCKET_BYTES, SHARD_BYTES = 12 << 20, 2 << 20
#: Characters of the passages compiled into one automaton.
AUTOMATON_CHARS = 1 << 20
#: Windows in one pattern and characters of one of its words, which bound an automaton's depth.
PATTERN_WINDOWS, WORD_CHARS = 52, 64
#: Stands for a missing id: later than every document.
NO_ID = np.iinfo(np.int64).max

_WINDOWS = "bucket int, shard array<int>, row array<bigint>, doc array<bigint>, of array<int>, word array<int>, length array<int>, window binary"
_REPEATS = "shard int, row array<bigint>, word array<int>, owner array<bigint>"
_RESULT = "doc_id bigint, text string, n_words bigint, n_removed bigint"


def _windows(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """File the windows of each text under their anchors; one row for each bucket and few megabytes of text."""
    spread = window - ANCHOR + 1
    for batch in batches:
        for part in slices(batch, "text", 8 << 20):
            words = words_of(part.column("text"))
            n = len(words.hash) - window + 1
            if n <= 0:
                continue
            anchors = grams(words.hash, ANCHOR)
            least = anchors[:n].copy()
            for j in range(1, spread):
                np.minimum(least, anchors[j : j + n], out=least)
            at = np.flatnonzero(whole(words.first, window))
            least, full = least[at], grams(words.hash, window)[at]
            text, word = words.text_of()[at], at - words.first[words.text_of()[at]]
            bucket = (mix(least) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            shard, row, doc = (part.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "row", "doc"))
            rows = []
            for b in np.flatnonzero(np.diff(edges)):
                own = order[edges[b] : edges[b + 1]]
                texts, of = np.unique(text[own], return_inverse=True)
                new = np.ones(len(own), bool)
                new[1:] = (np.diff(text[own]) != 0) | (np.diff(word[own]) != 1)
                starts = np.flatnonzero(new)
                rows.append((int(b), shard[texts], row[texts], doc[texts], of[starts].astype(np.int32), word[own][starts].astype(np.int32), np.diff(np.append(starts, len(own))).astype(np.int32), full[own].tobytes()))
            names = ("bucket", "shard", "row", "doc", "of", "word", "length", "window")
            kinds = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def _repeats(group: pa.Table) -> pa.Table:
    """Of one bucket's windows, those that start in an earlier document, with the earliest one."""
    group = group.combine_chunks()
    flat = lambda c: group.column(c).combine_chunks().flatten().to_numpy() if group.num_rows else np.zeros(0, int)
    shard, row, doc = flat("shard"), flat("row"), flat("doc")
    sizes = np.array([len(x) for x in group.column("doc")])
    runs = np.array([len(x) for x in group.column("of")])
    of = flat("of") + np.repeat(np.cumsum(sizes) - sizes, runs)
    window = np.frombuffer(b"".join(group.column("window").to_pylist()), np.uint64)
    length = flat("length").astype(np.int64)
    of = np.repeat(of, length)
    word = np.repeat(flat("word") - (np.cumsum(length) - length), length) + np.arange(len(window))
    order = np.lexsort((doc[of], window))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(window[order]) != 0
    owner = doc[of][order][new][np.cumsum(new) - 1]
    later = owner < doc[of][order]
    of, word, owner = of[order][later], word[order][later], owner[later]
    order = np.lexsort((word, of, shard[of]))
    of, word, owner = of[order], word[order], owner[order]
    edges = [0, *(np.flatnonzero(np.diff(shard[of])) + 1), len(of)] if len(of) else [0]
    cut = lambda x: [x[a:b] for a, b in zip(edges, edges[1:])]
    return pa.table({
        "shard": pa.array([x[0] for x in cut(shard[of])], pa.int32()), "row": pa.array(cut(row[of]), pa.list_(pa.int64())),
        "word": pa.array(cut(word), pa.list_(pa.int32())), "owner": pa.array(cut(owner), pa.list_(pa.int64())),
    })


def _passages(words: list[list[str]], place: dict[int, int], repeats: pa.Table, window: int) -> dict[str, int]:
    """Texts of the repeated passages of a shard, each with the earliest document that holds it."""
    found: dict[str, int] = {}
    flat = lambda c: repeats.column(c).combine_chunks().flatten().to_numpy()
    row, word, owner = flat("row"), flat("word"), flat("owner")
    order = np.lexsort((word, row))
    row, word, owner = row[order], word[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(word) != 1) | (np.diff(owner) != 0))))
    last = np.append(first[1:], len(row)) - 1
    for r, a, b, o in zip(row[first].tolist(), word[first].tolist(), word[last].tolist(), owner[first].tolist()):
        for c in range(a, b + 1, PATTERN_WINDOWS):
            passage = " ".join(words[place[r]][c : min(c + PATTERN_WINDOWS - 1, b) + window])
            found[passage] = min(o, found.get(passage, NO_ID))
    return found


def _remove(documents: pa.Table, repeats: pa.Table, window: int) -> pa.Table:
    """Stream a shard's documents through the automata of its passages and drop the words they cover."""
    documents = documents.combine_chunks()
    ids = documents.column("doc").to_pylist()
    words = [_split(t) for t in documents.column("text").to_pylist()]
    gone: list[np.ndarray | None] = [None] * len(ids)
    if repeats.num_rows:
        place = {r: i for i, r in enumerate(documents.column("row").to_pylist())}
        short = [[_short(x) for x in w] for w in words]
        passages = list(_passages(short, place, repeats.combine_chunks(), window).items())
        lines = [f" {' '.join(w)} " if len(w) >= window else "" for w in short]
        while passages:
            automaton, chars = ahocorasick.Automaton(), 0
            while passages and chars < AUTOMATON_CHARS:
                passage, owner = passages.pop()
                automaton.add_word(f" {passage} ", (owner, len(passage)))
                chars += len(passage)
            automaton.make_automaton()
            for i, line in enumerate(lines):
                for end, (owner, length) in automaton.iter(line):
                    if owner < ids[i]:
                        if gone[i] is None:
                            gone[i] = np.zeros(len(line) + 1, np.int32)
                        gone[i][end - length] += 1
                        gone[i][end] -= 1
    kept, removed = [], []
    for i, w in enumerate(words):
        if gone[i] is None:
            kept.append(" ".join(w))
            removed.append(0)
            continue
        starts = np.cumsum([1, *(len(x) + 1 for x in short[i][:-1])])
        drop = np.cumsum(gone[i])[starts] > 0
        kept.append(" ".join(x for x, d in zip(w, drop.tolist()) if not d))
        removed.append(int(drop.sum()))
    doc = pa.array([None if i == NO_ID else i for i in ids], pa.int64())
    return pa.table({"doc_id": doc, "text": pa.array(kept, pa.string()), "n_words": pa.array(map(len, words), pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def _split(text: str | None) -> list[str]:
    """Words between ASCII white space; other white space belongs to its word."""
    return [w for w in (text or "").translate(_SPACES).split(" ") if w]


def _short(word: str) -> str:
    """The word itself, or the digest of a very long one."""
    return word if len(word) <= WORD_CHARS else hashlib.blake2b(word.encode(), digest_size=24).hexdigest()


_SPACES = dict.fromkeys(range(0x09, 0x0E), " ")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by ``window`` consecutive words that also start in a document with a smaller id.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns a row for each row of
    ``docs``: ``doc_id``, the kept ``text`` (words joined by one space), ``n_words`` and
    ``n_removed``. A null text has no words. A null id counts as later than every other,
    and rows with the same id never remove each other's words. Whole copies lose all their
    words; texts shorter than the window stay as they are.
    """
    if window < ANCHOR:
        raise ValueError(f"a window needs at least {ANCHOR} words")
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, shards = size // BUCKET_BYTES + 1, size // SHARD_BYTES + 1
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc"), "text", F.xxhash64("doc_id", "text").alias("row")
    ).withColumn("shard", F.pmod("row", F.lit(shards)).cast("int"))
    windows = rows.mapInArrow(lambda batches: _windows(batches, window, buckets), _WINDOWS)
    repeats = windows.groupBy("bucket").applyInArrow(_repeats, _REPEATS)
    return rows.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInArrow(lambda a, b: _remove(a, b, window), _RESULT)


def kept_digest(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what remains."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
