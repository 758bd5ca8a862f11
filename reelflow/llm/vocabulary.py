"""Vocabulary files of public tokenizers.

Files are read once by the driver and travel to the tasks with the function
that uses them, so executors need no access to the folder.
"""

from __future__ import annotations

import base64
import os
import re

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts with so much white space in a row are split here (see ``TextEncoder``).
_LONG_SPACE = 100_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their merge ranks from a rank file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class TextEncoder:
    """Encodes texts of any kind as the tokenizer library does, special tokens
    read as ordinary text.

    The library's own splitting fails on about a million white-space characters
    in a row.  Texts with very long runs are split before they reach it.
    """

    def __init__(self, content: bytes):
        import regex
        import tiktoken
        ranks = parse_ranks(content)
        library = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._texts, self._pieces = library("texts", SPLIT_PATTERN), library("pieces", "(?s:.+)")
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._long_space = re.compile(r"\s{%d}" % _LONG_SPACE).search

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern."""
        return self._pieces.encode_ordinary(piece)

    def encode(self, text: str) -> list[int]:
        if len(text) >= _LONG_SPACE and self._long_space(text):
            return [i for piece in self._split(text) for i in self.encode_piece(piece)]
        return self._texts.encode_ordinary(text)
