"""Language of documents and of the spans of mixed-language text.

Each word is scored for each language by its letter runs. The script of a word narrows the
languages that it may belong to. A Viterbi path through the words, which pays a penalty for each change
of language, then labels spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.words import slices
from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents of each language that scores are learned from, on average.
SAMPLE = 1500
SWITCH = 12.0
#: Features of letter runs, and the greatest difference that one word can make.
FEATURES, MOST = 1 << 17, 8.0
#: Words whose scores a worker remembers.
REMEMBERED = 100_000
#: Bytes of text labelled at a time.
SLICE = 1 << 20

#: First code point of ranges of letters, and their scripts.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B80, "Tamil"), (0x0C00, "Telugu"),
    (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1800, "Other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"),
    (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
]
_STARTS = [a for a, _ in SCRIPTS]
_NAMES = sorted({n for _, n in SCRIPTS})
_WORD = re.compile(r"[^\W\d_]+")


def script(word: str) -> int:
    """Number of the script of a word's first letter."""
    return _NAMES.index(SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1])


def letter_runs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of 1 to 4 UTF-8 bytes of each word with a space at its ends: features, their words, and each word's first run."""
    data = np.frombuffer(f" {' '.join(words)} ".encode(), np.uint8)
    space = data == 32
    word = np.cumsum(space) - 1
    run = np.zeros(len(data), np.uint32)
    for k in range(1, 5):
        n = len(data) - k + 1
        run = run[:n] * np.uint32(256) + data[k - 1 :]
        inside = word[:n] < len(words)
        if k == 1:
            inside &= ~space
        for j in range(1, k - 1):
            inside &= ~space[j : j + n]
        at = np.flatnonzero(inside)
        mixed = (run[at] + np.uint32(k)) * np.uint32(0x9E3779B1)
        yield (mixed >> np.uint32(15)).astype(np.int64), word[at], np.searchsorted(word[at], np.arange(len(words)))


class Languages:
    """Word scores by language, learned from counts of features and scripts."""

    def __init__(self, names: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.names = names
        self.weights = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * FEATURES)).astype(np.float32)
        self.written = scripts >= 0.01 * scripts.sum(axis=0)
        self._forget()

    def _forget(self):
        self._at: dict[str, int] = {}
        self._scores = np.zeros((1024, len(self.names)), np.float32)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()

    def score(self, words: list[str]) -> np.ndarray:
        """At most 0 for each language, 0 for the likeliest; all 1 if no language has the word's script."""
        own = np.zeros((len(words), len(self.names)), np.float32)
        for runs, _, first in letter_runs(words):
            long = np.flatnonzero(np.diff(first, append=len(runs)))  # a word of one letter holds no run of 4 bytes
            own[long] += np.add.reduceat(self.weights[runs], first[long])
        own /= 4
        written = self.written[[script(w) for w in words]]
        own = np.where(written, own, -1e9)
        own = np.maximum(own - own.max(axis=1, keepdims=True), -MOST)
        return np.where(written.any(axis=1, keepdims=True), own, 1)

    def scores(self, words: list[str]) -> np.ndarray:
        if len(self._at) > REMEMBERED:
            self._forget()
        at = self._at
        new = list(set(words).difference(at))
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            while len(at) + len(part) > len(self._scores):
                self._scores = np.concatenate((self._scores, np.zeros_like(self._scores)))
            self._scores[len(at) : len(at) + len(part)] = self.score(part)
            at.update(zip(part, range(len(at), len(at) + len(part))))
        return self._scores[np.fromiter(map(at.__getitem__, words), np.int64, len(words))]


def viterbi(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """Best label of each row; rows ``first[i]:first[i + 1]`` are one path, and all paths advance together."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    from_ = np.empty(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    total = np.zeros((len(size), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1])
    for t, n in enumerate(active.tolist()):
        now = total[:n]
        best = now.argmax(axis=1)
        top = now[np.arange(n), best][:, None]
        from_[start[:n] + t] = np.where(now >= top - switch, stay, best[:, None])
        total[:n] = np.maximum(now - top, -switch) + scores[start[:n] + t]
    label = total.argmax(axis=1)
    out = np.empty(len(scores), np.int64)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        out[at] = label[:n]
        label[:n] = from_[at, label[:n]]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of features (from 0) and scripts (below 0) by language."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words[lang].update(_WORD.findall(text.lower()))
        for lang, own in words.items():
            if not own:
                continue
            times = np.fromiter(own.values(), np.int64, len(own))
            n = sum(np.bincount(runs, times[word], FEATURES) for runs, word, _ in letter_runs(list(own)))
            found = np.flatnonzero(n)
            scripts = np.bincount([script(w) for w in own], times)
            written = np.flatnonzero(scripts)
            features, counts = np.concatenate((found, -1 - written)), np.concatenate((n[found], scripts[written]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(features)), pa.array(features, pa.int32()), pa.array(counts.astype(np.int64))], names=["lang", "feature", "n"])


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> Languages:
    """Learn from about ``sample`` rows of each ``lang``; rows without ``text`` or ``lang`` are left out.

    The table of counts has a fixed number of features for each language, however long the texts.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND lang <> ''")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    share = F.lit(0)
    for name in names:
        share = F.when(F.col("lang") == name, min(10**6, 10**6 * sample // sizes[name] + 1)).otherwise(share)
    rows = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < share).where("text IS NOT NULL").select("lang", "text")
    counts, scripts = np.zeros((FEATURES, len(names))), np.zeros((len(_NAMES), len(names)))
    for r in rows.mapInArrow(_count, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toLocalIterator():
        to, at = (counts, r.feature) if r.feature >= 0 else (scripts, -1 - r.feature)
        to[at, names.index(r.lang)] = r.n
    return Languages(names, counts, scripts)


def _label(batches: Iterator[pa.RecordBatch], languages: Languages, switch: float, spans: bool, learned: bool = False) -> Iterator[pa.RecordBatch]:
    names = [*languages.names, UNKNOWN]
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            found = [_WORD.findall((t.as_py() or "").lower()) for t in part.column("text")]
            first = np.cumsum([0, *map(len, found)])
            words = [w for x in found for w in x]
            size = np.fromiter(map(len, words), np.int64, len(words))
            label = np.zeros(len(words), np.int64)
            if languages.names:
                scores = languages.scores(words)
                label = np.where(scores[:, 0] > 0, len(names) - 1, viterbi(scores, first, switch))
            row = np.repeat(np.arange(part.num_rows), np.diff(first))
            letters = np.bincount(row * len(names) + label, size, part.num_rows * len(names)).reshape(part.num_rows, -1)
            total = letters.sum(axis=1)
            if learned and languages.names:
                letters = letters[:, :-1]
            best = np.where(total > 0, letters.argmax(axis=1), len(names) - 1)
            share = letters.max(axis=1) / np.maximum(total, 1)
            columns = [pa.array([names[i] for i in best], pa.string()), pa.array(share, pa.float64())]
            if spans:
                cuts = np.flatnonzero(np.diff(row * len(names) + label, prepend=-1)) if len(row) else row
                offsets = np.searchsorted(cuts, first)
                values = pa.StructArray.from_arrays([
                    pa.array([names[i] for i in label[cuts]], pa.string()), pa.array(cuts - first[row[cuts]], pa.int32()), pa.array(np.diff(np.append(cuts, len(row))), pa.int32()),
                ], names=["lang", "first_word", "n_words"])
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in part.schema.names if c != "text"), *columns], names=[*(c for c in part.schema.names if c != "text"), "lang_pred", "score", "spans"][: part.num_columns - 1 + len(columns)])


def label_languages(docs: DataFrame, languages: Languages, switch: float = SWITCH, learned: bool = False) -> DataFrame:
    """Language of each whole text: ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    The language is that of most letters, and the score their share; ``und`` and 0 if a text is null or
    has no letters. Words in a script that no learned language uses are ``und`` too; with ``learned`` they never decide, so that every
    text with letters gets a learned language, at a score of 0 if none of its words belongs to one. Spans name a language, their first word and their number of words. Rows with
    equal ids are labelled each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(languages)
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda x: _label(x, model.value, switch, True, learned), schema)


def drop_unknown_language(docs: DataFrame, languages: Languages) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text has a language; if none was learned, those with letters."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(languages)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.select(["text"])
            found = [x for part in _label(iter([texts]), model.value, SWITCH, False) for x in zip(part.column("lang_pred").to_pylist(), part.column("score").to_pylist())]
            yield batch.filter(pa.array([x != UNKNOWN or (not model.value.names and score > 0) for x, score in found], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def held_out() -> Column:
    """Whether a document is kept out of learning: a fixed third by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    labelled = label_languages(docs, learn_languages(docs.where(~held_out())), learned=True)
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
