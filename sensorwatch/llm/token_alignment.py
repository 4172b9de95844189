"""Alignment of the tokens that two tokenizers make of the same text.

Both token streams cover the same bytes, so they are merged by where their tokens end. One state
vector holds a pair of pointers for every document of a batch; each step advances all pairs at once,
records a link and a cut wherever both tokens end together, and drops the pairs that have finished.
Long documents take several pairs, each for its own stretch of bytes, so that the number of steps
does not grow with the longest text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.tokenizer import PATTERN
from sensorwatch.llm.words import slices
from sensorwatch.session import new_output_path, ship_package, write_table
from sensorwatch.sources.tables import read_table

#: Bytes of text encoded and merged at a time, and bytes that one pair of pointers covers.
SLICE, STRETCH = 2 << 20, 1024
_ALIGNED = "doc_id bigint, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
_SUMMARY = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _characters() -> dict[str, int]:
    """Bytes by the characters that stand for them in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizers`` JSON file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        special = {x["content"] for x in file.get("added_tokens", ())}
        vocabulary, of = file["model"]["vocab"], _characters()
        self.bytes = {i: bytes(of[c] for c in token) for token, i in vocabulary.items() if token not in special}
        merged = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        self._encoding = None

    def __getstate__(self):
        return {"bytes": self.bytes, "_encoding": None}

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text's tokens, which always cover it without loss; special tokens are plain text."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens={})
        return self._encoding.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int32)


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before the text by itself."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.model = f.read()
        self._open()

    def _open(self):
        self._pieces = p = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.bytes = {i: bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.get_piece_size())}

    def __getstate__(self):
        return {"model": self.model}

    def __setstate__(self, state):
        self.model = state["model"]
        self._open()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._pieces.encode(text, num_threads=1), np.int32)


def _table(values: dict[int, bytes]) -> np.ndarray:
    table = np.full(max(values) + 1, b"", object)
    table[list(values)] = list(values.values())
    return table


def merge(a_ends: np.ndarray, b_ends: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both arrays of the ends they share.

    The ends of each tokenizer's tokens grow throughout. One pair of pointers starts at each of the
    ``begins`` (growing, from 0) and stops at the next.
    """
    stops = np.append(begins[1:], np.iinfo(np.int64).max)
    i, j = (np.searchsorted(x, begins, "right") for x in (a_ends, b_ends))
    i_stop, j_stop = (np.searchsorted(x, stops, "right") for x in (a_ends, b_ends))
    state = np.array((i, j, i_stop, j_stop))
    links = [np.zeros((2, 0), np.int64)]
    state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
    while state.shape[1]:
        x, y = a_ends[state[0]], b_ends[state[1]]
        links.append(state[:2, x == y])
        state[0] += x <= y
        state[1] += y <= x
        open_ = (state[0] < state[2]) & (state[1] < state[3])
        if not open_.all():
            state = state[:, open_]
    found = np.concatenate(links, axis=1)
    return np.sort(found[0]), np.sort(found[1])


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))


def _align(batches: Iterator[pa.RecordBatch], a: ByteTokenizer, b: PieceTokenizer) -> Iterator[pa.RecordBatch]:
    bytes_of = _table(b.bytes)
    lengths = [np.array([len(x) for x in _table(t.bytes)]) for t in (a, b)]
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            texts = [x or "" for x in part.column("text").to_pylist()]
            tokens: tuple[list, list] = ([], [])
            for text in texts:
                whole = f" {text}"
                own = b.encode(text) if text else np.zeros(0, np.int32)
                same = len(own) > 0 and b"".join(bytes_of[own].tolist()) == whole.encode()
                tokens[0].append(a.encode(whole) if same else np.zeros(0, np.int32))
                tokens[1].append(own if same else np.zeros(0, np.int32))
            ids = [np.concatenate(x) for x in tokens]
            first = [np.cumsum([0, *map(len, x)]) for x in tokens]
            ends = [np.cumsum(n[x]) for n, x in zip(lengths, ids)]
            last = np.append(0, ends[0])[first[0]]
            begins = np.unique(np.concatenate((last[:-1], np.arange(0, last[-1], STRETCH))))
            links = merge(*ends, begins)
            cuts = np.searchsorted(links[0], first[0])
            sizes = [np.diff(x, prepend=-1) for x in links]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(_lists, ids, first), *(_lists(x, cuts) for x in sizes)], names=["doc_id", "a", "b", "a_sizes", "b_sizes"])


def align_tokens(docs: DataFrame, a: ByteTokenizer, b: PieceTokenizer) -> DataFrame:
    """Tokens of each whole text by both tokenizers, and the groups into which their common ends cut them.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns a row for each row: token ids ``a`` and ``b``
    of the text with a space before it, and how many of them each group takes (``a_sizes``, ``b_sizes``). The last
    tokens of a group end together and so are linked. A text that is null or empty, or that ``b``
    does not give back byte for byte, has no tokens. Repeated rows are aligned each.
    """
    ship_package(docs.sparkSession)
    both = docs.sparkSession.sparkContext.broadcast((a, b))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda x: _align(x, *both.value), _ALIGNED)


def linkable(a: ByteTokenizer, b: PieceTokenizer) -> np.ndarray:
    """All pairs of tokens that can end together, as growing numbers a * 2^32 + b.

    Of two such tokens one ends with the other's bytes. There are therefore no more pairs than bytes
    in both vocabularies' tokens (some hundred thousand), however large the corpus.
    """
    by_bytes: list[dict[bytes, list[int]]] = [defaultdict(list), defaultdict(list)]
    for own, t in zip(by_bytes, (a, b)):
        for i, token in t.bytes.items():
            own[token].append(i)
    pairs = {x << 32 | y for token, own in by_bytes[1].items() for k in range(len(token)) for x in by_bytes[0].get(token[k:], ()) for y in own}
    pairs |= {x << 32 | y for token, own in by_bytes[0].items() for k in range(1, len(token)) for y in by_bytes[1].get(token[k:], ()) for x in own}
    return np.array(sorted(pairs), np.int64)


def _groups(batch: pa.RecordBatch, sizes: list[np.ndarray], names: list[np.ndarray]) -> Iterator[bytes]:
    """Groups of each row as text: ids of a, a bar, ids of b; a semicolon between groups."""
    total = sizes[0] + sizes[1]
    end = np.cumsum(total)
    text = np.empty(end[-1] if len(end) else 0, object)
    for side, (n, start, mark) in enumerate(((sizes[0], end - total, 1), (sizes[1], end - sizes[1], 2))):
        ids = batch.column("ab"[side]).flatten().to_numpy()
        text[np.repeat(start - (np.cumsum(n) - n), n) + np.arange(len(ids))] = names[0][ids]
        text[start + n - 1] = names[mark][ids[np.cumsum(n) - 1]]
    rows = np.append(0, end)[batch.column("a_sizes").offsets.to_numpy()]
    for x, y in zip(rows.tolist(), rows[1:].tolist()):
        yield b"".join(text[x:y].tolist())[:-1]


def _digest(aligned: Iterator[pa.RecordBatch], pairs: np.ndarray, names: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in aligned:
        sizes = [batch.column(f"{x}_sizes").flatten().to_numpy().astype(np.int64) for x in "ab"]
        a, b = (batch.column(x).flatten().to_numpy()[np.cumsum(n) - 1].astype(np.int64) for x, n in zip("ab", sizes))
        links = _lists(np.searchsorted(pairs, a << 32 | b), batch.column("a_sizes").offsets.to_numpy())
        digests = [hashlib.sha256(x).hexdigest() if x else "" for x in _groups(batch, sizes, names)]
        counts = [pc.list_value_length(batch.column(x)).cast(pa.int64()) for x in ("a", "b", "a_sizes")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(digests, pa.string()), links], names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def _count(batches: Iterator[pa.RecordBatch], n_pairs: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_pairs, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("links").flatten().to_numpy(), minlength=n_pairs)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])], names=["pair", "n"])


def summarise_alignment(docs: DataFrame, a: ByteTokenizer, b: PieceTokenizer) -> DataFrame:
    """Counts of tokens, groups and links of each document, how common its links are, and a digest of its groups.

    Documents are aligned as by ``align_tokens``. ``count_sum`` adds up how often the corpus holds each linked
    pair of ids; ``n_best`` are the links whose pair is the most common one of its ``b`` token.
    ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2,b3``; it is '' without tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pairs = linkable(a, b)
    names = [np.array([b"%d%s" % (i, end) for i in range(max(*a.bytes, *b.bytes) + 1)], object) for end in (b",", b"|", b";")]
    shared = spark.sparkContext.broadcast((a, b, pairs, names))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, pairs, names = shared.value
        return _digest(_align(batches, a, b), pairs, names)

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>"
    linked = write_table(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema), new_output_path(spark, "linked-tokens"))
    size = len(pairs)
    counted = linked.select("links").mapInArrow(lambda x: _count(x, size), "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    n, most, of = np.zeros(size, np.int64), np.zeros(max(b.bytes) + 1, np.int64), pairs & 0xFFFFFFFF
    n[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
    np.maximum.at(most, of, n)
    common = spark.sparkContext.broadcast((n, n == most[of]))

    def commonness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, best = common.value
        for batch in batches:
            links, first = batch.column("links").flatten().to_numpy(), np.append(0, np.cumsum(batch.column("n_groups").to_numpy()))
            best_sum, total = (np.diff(np.append(0, np.cumsum(x[links]))[first]) for x in (best, n))
            counts = [batch.column("n_groups"), pa.array(best_sum, pa.int64()), pa.array(total, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *counts, batch.column("groups_sha256")], names=[x.split()[0] for x in _SUMMARY.split(", ")])

    return linked.mapInArrow(commonness, _SUMMARY)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = ByteTokenizer(os.path.join(folder, "byte_bpe_50k.json")), PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model"))
    return summarise_alignment(read_table(spark, root, "documents"), a, b)
