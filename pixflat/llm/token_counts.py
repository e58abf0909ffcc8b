"""Token counts of documents, without their ids.

A document's count is the sum, over its distinct pre-tokens, of the pre-token's frequency
times its number of pieces. Each worker encodes a pre-token once and keeps its size, so the
tokenizer runs over the vocabulary of the corpus instead of its running text, and nothing is
shuffled.

Null and empty texts have 0 bytes and 0 tokens; a null ``doc_id`` is kept; repeated rows are
counted each; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.llm.pieces import piece_table

COUNTS = "doc_id long, n_bytes long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document; ``over_limit`` tells
    whether it has more than ``limit`` tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer_json)
        for batch in batches:
            counts = pa.array(table.count(s.as_py() for s in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), F.col("text").cast("string"))
    return rows.mapInArrow(count, COUNTS).withColumn("over_limit", F.col("n_tokens") > limit)
