"""Byte-pair encoding of documents into token ids, and back into text.

Texts are split into words, every distinct word is encoded once, and the words' ids are put
back by position. This happens within each task, which keeps the words it has met, so no text
and no word is shuffled. Ids become text again by looking up the bytes of each id's piece.

A null text counts as empty; empty texts have no ids. Texts of any length are encoded whole. Strings
of special tokens inside a text become these tokens, as the tokenizer does by default. Repeated
rows are encoded each, a null ``doc_id`` is kept, an empty table gives an empty result, and
further columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.llm.pieces import piece_table

IDS_PER_BATCH = 2_000_000  # before a batch is handed on


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids`` for every document; ``ids`` holds little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer_json)
        for batch in batches:
            done, held = [], 0
            for at, ids in enumerate(table.encode(s.as_py() for s in batch["text"]), 1):
                done.append(ids)
                held += len(ids) // 4
                if held >= IDS_PER_BATCH or at == len(batch):
                    rows = batch["doc_id"][at - len(done) : at]
                    yield pa.RecordBatch.from_arrays([rows, pa.array(done, pa.binary())], ["doc_id", "ids"])
                    done, held = [], 0

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ids' ``text``, special tokens included. Bytes that
    are no valid UTF-8 become U+FFFD; null ids have a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(tokenizer_json)
        for batch in batches:
            texts = [None if ids is None else decode_ids(ids, pieces) for ids in (i.as_py() for i in batch["ids"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def decode_ids(ids: bytes, pieces: pa.Array) -> str:
    """The text of ids, by way of their pieces' bytes."""
    numbers = pa.Array.from_buffers(pa.uint32(), len(ids) // 4, [None, pa.py_buffer(ids)])
    joined = pieces.take(numbers)
    ends = memoryview(joined.buffers()[1]).cast("q")
    data = joined.buffers()[2]
    return bytes(data)[ends[0] : ends[-1]].decode("utf-8", "replace") if data else ""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the pieces of a byte-level
    vocabulary: the byte's own where it is printable, the others from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def piece_bytes(tokenizer_json: str) -> pa.Array:
    """The bytes of every id's piece; an id that the vocabulary lacks has none."""
    definition = json.loads(tokenizer_json)
    pieces = {i: piece for piece, i in definition["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"] for token in definition["added_tokens"]}
    alphabet = byte_alphabet()

    def as_bytes(piece: str) -> bytes:
        known = all(c in alphabet for c in piece)
        return bytes(alphabet[c] for c in piece) if known else piece.encode()

    return pa.array([as_bytes(pieces.get(i, "")) for i in range(max(pieces) + 1)], pa.large_binary())
