"""Toxicity of documents by a chain of linear classifiers.

Categories are predicted one after another. Each later model also sees the probabilities of the
earlier categories; while it is trained, these come from models that did not see the document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

#: Labelled documents that models are fitted on, on average, for each combination of labels.
SAMPLE = 3000
FOLDS = 5
#: Features with the clearest difference for each category.
CHOSEN = 300
REMEMBERED = 400_000
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")


def features(token: str) -> list[int]:
    """A whole word and its beginnings, which inflected forms share, as hashed features."""
    return [zlib.crc32(x.encode()) for x in {f"{token[:60]} ", *(token[:k] for k in range(4, min(9, len(token) + 1)))}]


def variety(tokens: int, different: int) -> int:
    """Feature that stands for the share of different words, in tenths."""
    return zlib.crc32(b"variety %d" % (10 * different // max(tokens, 1)))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with a constant as its last column, by Newton steps."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = probability(x @ w)
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge), x.T @ (weight * (y - p)) - ridge * w)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Chain:
    """Fitted models of the ``categories`` in order."""

    def __init__(self, categories: Sequence[str], documents: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, fold: np.ndarray):
        self.categories = list(categories)
        row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        names, column = np.unique(np.concatenate(documents) if documents else np.zeros(0, np.uint32), return_inverse=True)
        seen, chosen = np.bincount(column, minlength=len(names)), set()
        for y in labels.T:
            with_ = np.bincount(column, y[row], len(names))
            share = seen / max(len(documents), 1)
            clear = np.abs(with_ - share * y.sum()) / np.sqrt(share * (1 - share) * y.sum() * (1 - y.mean()) + 1) * (seen >= 5) if len(y) else seen
            chosen.update(np.argsort(-clear, kind="stable")[:CHOSEN].tolist())
        chosen = np.array(sorted(chosen), np.int64)
        place = np.full(len(names), -1)
        place[chosen] = np.arange(len(chosen))
        x = np.zeros((len(documents), len(chosen)))
        kept = place[column] >= 0
        x[row[kept], place[column[kept]]] = 1
        self.place = {int(names[c]): i for i, c in enumerate(chosen)}
        self.models = []
        for y in labels.T:
            self.models.append(fit(x, y, weight))
            apart = np.zeros(len(x))
            for k in range(FOLDS):
                out = fold == k
                apart[out] = probability(np.column_stack((x[out], np.ones(out.sum()))) @ fit(x[~out], y[~out], weight[~out]))
            x = np.column_stack((x, apart))
        self._known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probability of each category for each text."""
        x, known, place = np.zeros((len(texts), len(self.place))), self._known, self.place
        for i, text in enumerate(texts):
            tokens = _TOKEN.findall(text.lower())
            different = set(tokens)
            for token in different:
                at = known.get(token)
                if at is None:
                    if len(known) > REMEMBERED:
                        known.clear()
                    at = known[token] = tuple(place[f] for f in features(token) if f in place)
                if at:
                    x[i, at] = 1
            if (f := variety(len(tokens), len(different))) in place:
                x[i, place[f]] = 1
        for model in self.models:
            x = np.column_stack((x, probability(x @ model[:-1] + model[-1])))
        return x[:, len(self.place) :]


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE) -> Chain:
    """Fit a chain on the texts of ``docs`` and a 0/1 column of ``labels`` for each category, joined by ``doc_id``.

    About ``sample`` labels of each combination are drawn before texts are read, and weighted by how many
    they stand for, so that memory has a fixed bound. Null texts and labels are left out.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("long"), *(F.col(c).cast("int") for c in categories)).dropna()
    sizes = {tuple(r[:-1]): r[-1] for r in known.groupBy(*categories).count().collect()}
    share = F.lit(0)
    for values, n in sizes.items():
        same = F.lit(True)
        for c, v in zip(categories, values):
            same = same & (F.col(c) == v)
        share = F.when(same, min(10**6, 10**6 * sample // n + 1)).otherwise(share)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for text in batch.column("text").to_pylist():
                tokens = _TOKEN.findall(text.lower())
                different = set(tokens)
                lists.append(sorted({variety(len(tokens), len(different)), *(f for t in different for f in features(t))}))
            found = pa.array([np.array(x, np.uint32).tobytes() for x in lists], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), found], names=[*names, "found"])

    names = ["doc_id", *categories]
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < share)
    chosen = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    schema = ", ".join(["doc_id bigint", *(f"`{c}` int" for c in categories), "found binary"])
    rows = sorted(chosen.mapInArrow(read, schema).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.found))
    labels = np.array([r[1:-1] for r in rows], float).reshape(len(rows), len(categories))
    combined = [tuple(r[1:-1]) for r in rows]
    taken = Counter(combined)
    weight = np.array([sizes[v] / taken[v] for v in combined])
    weight *= len(weight) / max(weight.sum(), 1)
    fold = np.array([zlib.crc32(str(r.doc_id).encode()) % FOLDS for r in rows], int)
    return Chain(categories, [np.frombuffer(r.found, np.uint32) for r in rows], labels, weight, fold)


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability of each category for each whole text; null for a null text.

    Rows with equal ids are scored each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                null = part.column("text").is_null().to_numpy(zero_copy_only=False)
                found = model.value.predict([t.as_py() or "" for t in part.column("text")])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(p, pa.float64(), mask=null) for p in found.T)], names=["doc_id", *model.value.categories])

    schema = ", ".join(["doc_id bigint", *(f"`{c}` double" for c in chain.categories)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of low quality and that it is toxic, and whether it counts as toxic."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = learn_toxicity(docs, labels, ["low_quality", "toxic"])
    scored = score_toxicity(docs, chain).withColumnRenamed("toxic", "toxicity")
    return scored.withColumn("toxic", F.coalesce(F.col("toxicity") >= 0.5, F.lit(False)))
