"""Token ids of a public byte-level BPE vocabulary, given as a rank file.

The file holds one base64 token and its id a line.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: White space so long that the split pattern, which looks ahead at its end, would run out of stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class RankTokenizer:
    """Encodes texts to ids packed as little-endian numbers of ``dtype`` (2 or 4 bytes)."""

    def __init__(self, rank_file: str, special: dict[str, int] | None = None) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = special or {}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.dtype = np.dtype("<u2" if max([*ranks.values(), *special.values()]) < 1 << 16 else "<u4")

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; null is empty."""
        text, done, parts = text or "", 0, []
        for space in _LONG_SPACE.finditer(text):
            # The pattern splits off all of it but the last character, which may belong to the next word.
            end = space.end() - (space.end() < len(text))
            parts += [self._ids(text[done:space.start()]), np.array(self._encoding._encode_single_piece(text[space.start():end]))]
            done = end
        return np.concatenate([*parts, self._ids(text[done:])]).astype(self.dtype).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")
