"""Byte-level BPE over a public vocabulary file of ranks."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most words whose token counts a worker remembers.
REMEMBERED = 100_000
_WHOLE = -(10**15)


def default_vocabulary() -> str:
    """The rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Encodes text; made from a rank file on the driver and rebuilt on each worker."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = f.read()
        self._encoding = None

    def __getstate__(self):
        return {"ranks": self.ranks, "_encoding": None}

    @property
    def encoding(self) -> tiktoken.Encoding:
        if self._encoding is None:
            ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in self.ranks.splitlines())}
            self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._bytes[list(ranks.values())] = [len(x) for x in ranks]
            self._counts: dict[str, int] = {}
        return self._encoding

    def ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in UTF-8 bytes."""
        tokens = self.encoding.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
        return np.cumsum(self._bytes[tokens])

    def count(self, text: str) -> int:
        """Number of tokens.

        No token joins a word to the space that follows it, so words cut at single spaces
        are counted apart and remembered. A space beside other white space may share its
        token; such a text is encoded as a whole.
        """
        encode = self.encoding.encode_ordinary
        first, *words = text.split(" ")
        counts = self._counts
        total = len(encode(first))
        if first[-1:].isspace():
            return len(encode(text))
        for word in words:
            n = counts.get(word)
            if n is None:
                n = _WHOLE if not word or word[0].isspace() or word[-1].isspace() else len(encode(" " + word))
                if len(counts) < REMEMBERED and len(word) < 100:
                    counts[word] = n
            total += n
        return total if total >= 0 else len(encode(text))
