"""Personal data in text: fixed patterns, and further spans learned by weak supervision.

Well-formed e-mail and IP addresses, card and phone numbers are always reported. Looser candidates
are judged by labelers - regular expressions, a gazetteer of prefixes and the words before the span -
that vote for, against or not at all. Expectation-maximisation estimates how reliable
each labeler is from all candidates of the corpus, and a span classifier is trained on
the resulting probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.toxicity import fit, probability
from sensorwatch.session import ship_package
from sensorwatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Least probability of a learned span.
CERTAIN = 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits cannot match from within if it does not from its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Looser forms of each kind, of bounded length.
_LOOSE = {
    "email": re.compile(r"(?<![^\s<(\[,;:])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,24}){1,4}"),
    "ip": re.compile(r"(?<![\w.:])(?:[0-9A-Fa-f]{1,4}:){5,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ ./-]\(?[0-9]{2,5}\)?){1,4}(?![\w.-])"),
}
#: First digits of cards and of phone numbers written without a plus sign.
_PREFIXES = {"card": ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "36"), "phone": ("0", "(0", "1-", "1 ")}
_ENDINGS = (".com", ".org", ".net", ".edu", ".gov", ".de", ".fr", ".es", ".uk", ".eu", ".io")
#: Words before a span that speak for a kind, and words that speak against any.
_FOR = {
    "email": re.compile(r"mail|contact|write to|correo|courriel|kontakt"), "ip": re.compile(r"\bip\b|address|host|server|client"),
    "card": re.compile(r"card|visa|master|amex|credit|tarjeta|carte|karte"), "phone": re.compile(r"phone|tel|call|mobile|fax|t[ée]l[ée]|llam|anruf"),
}
_AGAINST = re.compile(r"version|isbn|doi|order|token|hash|serial|invoice|page|\bid\b|no\. ?$|#$|=")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    span: Span
    votes: tuple[int, ...]
    shape: tuple[int, ...]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int("0246813579"[int(d)]) for d in even)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Well-formed spans, leftmost and not overlapping within a kind, in order of start and kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        done = at + 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append(Span("email", start, m.end()))
            done = m.end()
        at = text.find("@", done)
    if _DIGIT.search(text):
        found += (Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span("card", *m.span()))
        if "+" in text:
            found += (Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15)
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def candidates(text: str, fixed: list[Span]) -> list[Candidate]:
    """Looser spans that overlap no fixed one, with the votes of the labelers and their shape."""
    out, taken = [], list(fixed)
    digits = bool(_DIGIT.search(text))
    for kind, pattern in _LOOSE.items():
        if not digits and (kind != "email" or "@" not in text and "at)" not in text and "at]" not in text):
            continue
        if kind == "email" and "@" not in text and "at)" not in text and "at]" not in text or kind == "ip" and ":" not in text:
            continue
        own = []
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(start < s.end and s.start < end for s in taken):
                continue
            said, before = m[0], text[max(0, start - 30) : start].lower()
            numbers = "".join(filter(str.isdigit, said))
            formed = {"email": "@" in said and " " not in said, "ip": "::" not in said, "card": luhn(numbers or "1"), "phone": 9 <= len(numbers) <= 12}[kind]
            listed = said.lower().endswith(_ENDINGS) if kind == "email" else said.startswith(_PREFIXES.get(kind, ("fe80", "2001")))
            context = 1 if _FOR[kind].search(before) else -1 if _AGAINST.search(before) else 0
            grouped = len({len(g) for g in re.split(r"\D+", said) if g}) if kind != "email" else 0
            votes = (1 if formed else -1, 1 if listed else 0, context, -1 if len(set(numbers)) <= 2 and kind != "email" else 0)
            own.append(Candidate(Span(kind, start, end), votes, (min(len(said), 24) // 4, min(grouped, 3), int(" " in said))))
        taken += [c.span for c in own]
        out += own
    return out


def reliabilities(votes: np.ndarray, n: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that each pattern of ``votes`` (1 for, -1 against, 0 none), seen ``n`` times, is right.

    Expectation-maximisation over a class and, given it, independent votes. It starts from
    the majority and keeps a weak belief that labelers are better than chance.
    """
    p = probability(votes.sum(axis=1) * 1.0)
    belief = np.array([4.0, 2.0, 1.0])
    for _ in range(steps):
        share = (p @ n + 1) / (n.sum() + 2)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for column in votes.T:
            cast = np.stack([column == 1, column == 0, column == -1]).astype(float)
            right, wrong = cast @ (n * p) + belief, cast @ (n * (1 - p)) + belief[::-1]
            odds += np.log(right / right.sum() * wrong.sum() / wrong) @ cast
        p = probability(odds)
    return p


class Finder:
    """Finds fixed spans, and those candidates that a trained classifier accepts."""

    def __init__(self, patterns: dict[tuple, int]):
        self.accepted: set[tuple] = set()
        for kind in KINDS:
            own = sorted((k, n) for k, n in patterns.items() if k[0] == kind)
            if not own:
                continue
            n = np.array([n for _, n in own], float)
            votes = np.array([k[1] for k, _ in own])
            shown = np.array([[*(v == x for v in k[1] for x in (1, -1)), *k[2]] for k, _ in own], float)
            weights = fit(shown, reliabilities(votes, n), n)
            sure = probability(shown @ weights[:-1] + weights[-1]) >= CERTAIN
            self.accepted.update(k for (k, _), s in zip(own, sure) if s)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Fixed spans, and all spans."""
        fixed = fixed_spans(text)
        more = [c.span for c in candidates(text, fixed) if (c.span.kind, c.votes, c.shape) in self.accepted]
        return fixed, sorted(fixed + more, key=_order)


def learn_finder(docs: DataFrame) -> Finder:
    """Estimate labelers and train the classifier on the candidates of every ``text``.

    Only counts of distinct patterns of votes and shape are gathered, of which there are a few thousand at most.
    """
    ship_package(docs.sparkSession)

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c for t in batch.column("text") if (x := t.as_py()) for c in candidates(x, fixed_spans(x))]
            yield pa.RecordBatch.from_arrays([pa.array([c.span.kind for c in found], pa.string()), pa.array([c.votes for c in found], pa.list_(pa.int32())), pa.array([c.shape for c in found], pa.list_(pa.int32()))], names=["kind", "votes", "shape"])

    counts = docs.select("text").mapInArrow(patterns, "kind string, votes array<int>, shape array<int>").groupBy("kind", "votes", "shape").count()
    return Finder({(r[0], tuple(r[1]), tuple(r[2])): r[3] for r in counts.collect()})


def find_personal_data(docs: DataFrame, finder: Finder) -> DataFrame:
    """``doc_id``, ``base`` (fixed spans) and ``spans`` (all) of each whole text; none for a null text.

    Spans are structs of ``kind``, ``start`` and ``end`` (code points, end exclusive), by start and
    kind. Rows with equal ids are searched each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder.spans(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([[s._asdict() for s in f[i]] for f in found], span) for i in (0, 1))], names=["doc_id", "base", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id bigint, base {kind}, spans {kind}")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for s in spans:
        if s.start >= at:
            parts += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, finder: Finder) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` replaced by its kind."""
    ship_package(docs.sparkSession)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if (x := t.as_py()) is None else mask(x, finder.spans(x)[1]) for t in batch.column("text")]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the fixed spans, and all spans."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, learn_finder(docs))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
