"""Packing of tokenized documents into training sequences of a fixed size.

Documents are encoded and cut into pieces of at most one sequence. The pieces are packed by
their length histogram alone: lengths are placed longest first, each into the sequences that
are shortest so far, many equal pieces at a time. A placement puts a run of ranks of one
length at one offset of a run of sequences; pieces find theirs by their rank among the
pieces of their length. The histogram has at most one row per possible length, whatever the
size of the corpus.

Null and empty texts are packed as their end token alone. Repeated rows are packed each. An
empty table gives no pieces. Further columns are ignored by ``cut_documents`` and carried by
``pack``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixflat.llm.pieces import piece_table
from pixflat.llm.staging import shuffle_partitions

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
CHUNKS = 700_000  # kept per worker process, about 160 MB: fewer are encoded again
SLOTS = "length long, first_rank long, n long, first_sequence long, offset long"


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int) -> DataFrame:
    """Pieces of at most ``size`` ids of each document with ``end_id`` behind it: ``doc_id,
    start, length, ids, doc_tokens``. ``ids`` holds little-endian unsigned 32-bit integers."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer_json, CHUNKS)
        names = [part.split()[0] for part in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), table.encode(s.as_py() for s in batch["text"]), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    rows.append((doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4))
            columns = zip(*rows) if rows else [()] * len(names)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, PIECES)


def place_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Placements ``(length, first_rank, n, first_sequence, offset)``: the ``n`` pieces of
    this length from ``first_rank`` on lie at ``offset`` in the ``n`` sequences from
    ``first_sequence`` on."""
    slots = []
    open_packs: list[tuple[int, int, int]] = []  # (filled so far, first sequence, sequences)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while left := histogram[length] - rank:
            if open_packs and open_packs[0][0] + length <= size:
                filled, first, packs = heapq.heappop(open_packs)
                n = min(left, packs)
                if n < packs:
                    heapq.heappush(open_packs, (filled, first + n, packs - n))
            else:
                filled, first, n = 0, sequences, left
                sequences += left
            slots.append((length, rank, n, first, filled))
            if filled + length < size:
                heapq.heappush(open_packs, (filled + length, first, n))
            rank += n
    return slots


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added.

    ``pieces`` is read three times, so pass a written table. It needs a ``length`` from 1 to
    ``size``; its other columns order the pieces of one length, in runs of hashed buckets so
    that a very common length is ranked by many tasks.
    """
    spark = pieces.sparkSession
    carried = [c for c in pieces.columns if c != "length"]
    bucket = F.pmod(F.xxhash64(*carried), F.lit(shuffle_partitions(pieces)))
    p = pieces.withColumn("_bucket", bucket)
    counts = p.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*carried)
    ranked = p.withColumn("_row", F.row_number().over(within) - 1).join(first, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_row"))

    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = F.broadcast(spark.createDataFrame(place_lengths(histogram, size), SLOTS).withColumnRenamed("length", "_length"))
    inside = (
        (F.col("length") == F.col("_length"))
        & (F.col("_rank") >= F.col("first_rank"))
        & (F.col("_rank") < F.col("first_rank") + F.col("n"))
    )
    sequence = F.col("first_sequence") + F.col("_rank") - F.col("first_rank")
    return ranked.join(slots, inside).select(*pieces.columns, sequence.alias("sequence_id"), F.col("offset"))
