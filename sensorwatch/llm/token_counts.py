"""Token counts of the sections of a document, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.tokenizer import Tokenizer, default_vocabulary
from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

_COUNTS = "doc_id bigint, field string, line int, n_bytes bigint, n_tokens bigint"
RULES = ("first", "last", "most")


def attribute(ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given where tokens and sections end.

    A token over several sections goes to the one with its ``first`` byte, its ``last``
    byte, or the ``most`` of its bytes (the earliest of equals).
    """
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    a, b = np.searchsorted(sections, starts, "right"), np.searchsorted(sections, ends - 1, "right")
    to = b if rule == "last" else a
    if rule == "most":
        to = a.copy()
        for i in np.flatnonzero(a != b):
            cuts = np.clip(sections[a[i] : b[i] + 1], starts[i], ends[i])
            to[i] = a[i] + int(np.argmax(np.diff(cuts, prepend=starts[i])))
    return np.bincount(to, minlength=len(sections))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, fields: Sequence[str] = ("text",), rule: str = "first") -> DataFrame:
    """Tokens of each line of each of the ``fields`` of a document, encoded once as a whole.

    A document is its fields in order with a line feed after each but the last; a line feed
    belongs to the line that it ends. Returns a row for each line (numbered from 0 in
    its field): its UTF-8 bytes and its tokens by ``rule`` (see ``attribute``), which add up to the
    tokens of the document. A null field counts as one empty line. Rows with the same id
    are counted apart; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ship_package(docs.sparkSession)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i + 1) for i in range(len(fields))]
            for a in range(0, batch.num_rows, 500):
                ids, names, lines, sizes, tokens = [], [], [], [], []
                for i in range(a, min(a + 500, batch.num_rows)):
                    texts = [c[i].as_py() or "" for c in columns]
                    whole = "\n".join(texts)
                    ends = np.cumsum([len(x) + 1 for x in whole.encode().split(b"\n")])
                    ends[-1] -= 1
                    of = [(f, k) for f, t in zip(fields, texts) for k in range(t.count("\n") + 1)]
                    ids += [batch.column(0)[i].as_py()] * len(of)
                    names += [f for f, _ in of]
                    lines += [k for _, k in of]
                    sizes.append(np.diff(ends, prepend=0))
                    tokens.append(attribute(tokenizer.ends(whole), ends, rule))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(lines, pa.int32()),
                    pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(tokens), pa.int64()),
                ], names=["doc_id", "field", "line", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("id"), *(F.col(f).cast("string").alias(f"f{i}") for i, f in enumerate(fields))).mapInArrow(counts, _COUNTS)


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each line of each document."""
    return count_tokens(read_table(spark, root, "documents"), Tokenizer(default_vocabulary()))
