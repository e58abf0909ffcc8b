"""Token ids by way of distinct pre-tokens.

A byte-pair tokenizer never merges across the start of a run of white space, so a text can
be cut there and every distinct chunk encoded once. ``PieceTable`` keeps the ids of the
chunks it has met; a text's ids are the concatenation of its chunks' ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

# Unicode's White_Space property, which the tokenizers use for \s (Python's \s has more).
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

MAX_CHUNKS = 300_000  # entries kept per worker process, about 70 MB
GROUP_CHARS = 1_000_000  # characters whose unseen chunks are encoded together


class PieceTable:
    """Ids of every chunk met so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, max_chunks: int = MAX_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.max_chunks = max_chunks

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        for chunks in self._chunked(texts):
            known = self.known
            yield b"".join([known[c] for c in chunks])

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """The number of ids of each text: its chunks' frequencies times their sizes."""
        for chunks in self._chunked(texts):
            known = self.known
            yield sum(len(known[c]) * n for c, n in Counter(chunks).items()) // 4

    def _chunked(self, texts: Iterable[str | None]) -> Iterator[list[str]]:
        """Each text's chunks; all of them are in ``known`` when they are handed out."""
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(CHUNK.findall(text or ""))
            chars += len(text or "")
            if chars >= GROUP_CHARS:
                self._learn(group)
                yield from group
                group, chars = [], 0
        self._learn(group)
        yield from group

    def _learn(self, group: list[list[str]]) -> None:
        if len(self.known) > self.max_chunks:
            self.known.clear()
        new = list({c for chunks in group for c in chunks if c not in self.known})
        encodings = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((c, array("I", e.ids).tobytes()) for c, e in zip(new, encodings, strict=True))


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read where the job is planned and shipped with its tasks."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def piece_table(tokenizer_json: str, max_chunks: int = MAX_CHUNKS) -> PieceTable:
    """This process's table for a tokenizer; it lives on from task to task."""
    return PieceTable(tokenizer_json, max_chunks)
