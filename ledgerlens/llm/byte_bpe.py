"""Byte-level BPE of texts of any length, white space of any length included."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space too long for the splitter, which remembers every character it may have to give back.
LONG_GAP = 100_000
GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a tiktoken rank file (tens of thousands of entries)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteEncoder:
    """Encodes texts without special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_GAP:
            return self.split.encode_to_numpy(text, disallowed_special=())
        if self.whole is None:
            self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})
        parts, at = [], 0
        for gap in GAP.finditer(text):
            # The last space of a gap belongs to what follows it; the rest is one piece.
            end = gap.end() if gap.end() == len(text) else gap.end() - 1
            parts += [(self.split, text[at : gap.start()]), (self.whole, text[gap.start() : end])]
            at = end
        parts.append((self.split, text[at:]))
        return np.concatenate([way.encode_to_numpy(part, disallowed_special=()) for way, part in parts])
