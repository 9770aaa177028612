"""Byte-level BPE ids at the speed of ``tiktoken``, for texts of any kind."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

#: How texts are cut into words before merging.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """A byte-level BPE vocabulary in the format of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids several times faster, but stops at a million blanks in a row;
    ``tokenizers`` then encodes the text.  With ``special``, names of special tokens in a text become those tokens.
    """

    def __init__(self, path: str, special: bool):
        import tiktoken

        self.path, self.special = path, special
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        names = {t["content"]: t["id"] for t in described["added_tokens"]}
        # A byte is written as the character of its own number if that is visible, else as one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        self.ranks = {bytes(letters[c] for c in token): k for token, k in described["model"]["vocab"].items() if token not in names}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=PIECE, mergeable_ranks=self.ranks, special_tokens=names if special else {})

    @cached_property
    def exact(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # too much to look back at
            return self.exact.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=4)
def byte_level(path: str, special: bool = False) -> ByteLevel:
    """The vocabulary at ``path``, loaded once per Python worker."""
    return ByteLevel(path, special)
