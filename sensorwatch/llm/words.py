"""Word hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, so that memory does not grow with the length of a text.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII white space, the separators of plain words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits, the separators of normalised words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or len(_TABLES["up"]) < n:
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    return _TABLES["up"], _TABLES["down"]


@dataclass
class Words:
    """Words of several texts in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are
    their places in ``data``, the UTF-8 bytes of all texts.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts (null counts as empty) at the given byte values and hash each word to 64 bits."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), none, none, np.zeros(0, np.uint64))
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[bounds] = inside[bounds]
    closes = inside[:-1] & (opens[1:] | ~inside[1:])
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(start), np.uint64)
    table = np.where(separators, np.uint64(0), _BYTES)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        low, high = start[i], end[j - 1]
        up, down = _tables(max(BLOCK, int(high - low)))
        at = start[i:j] - low
        hashes[i:j] = np.add.reduceat(table[data[low:high]] * up[: high - low], at) * down[at]
        i = j
    return Words(data, np.searchsorted(start, bounds), start, end, mix(hashes))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive values (runs may cross texts; mask them with ``whole``)."""
    n = max(0, len(hashes) - k + 1)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + hashes[j : j + n]
    return mix(total)


def whole(first: np.ndarray, k: int) -> np.ndarray:
    """Which runs of ``k`` words lie within one text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(0, len(text) - k + 1)
    return text[:n] == text[len(text) - n :]


def slices(batch: pa.RecordBatch, column: str, most: int):
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
