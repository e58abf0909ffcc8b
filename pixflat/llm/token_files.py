"""Tokenized corpora as compressed, searchable shards.

A corpus is encoded in ascending ``doc_id`` order and stored as shards of about a million
ids. Each shard is a wavelet matrix: one bit-plane per bit of an id, where every plane lists
the ids in the order in which the planes above have sorted them (zeros before ones). With a
directory of ones per block of bits, a shard gives the id at a position, counts an id up to
a position and finds its k-th occurrence without being unpacked. Shards are rows of Parquet
files, so any file system that Spark writes to can hold them and a lost task writes its file
again.

Null and empty texts have the end id alone. Rows with equal ``doc_id`` follow each other in
the order of their texts; null ids come first. An empty table gives an empty file set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixflat.llm.pieces import piece_table

SHARD_IDS = 1 << 20
BLOCK_BYTES = 64  # of a plane, for each entry of its directory
SHARD = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),  # ids before the shard in its part
        ("n_ids", pa.int64()),
        ("planes", pa.list_(pa.binary())),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
    ]
)
SHARD_DDL = "part int, first long, n_ids long, planes array<binary>, doc_ids array<long>, lengths array<long>"


class WaveletMatrix:
    """A sequence of token ids as bit-planes, highest bit first."""

    def __init__(self, planes: list[bytes], n: int):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = []  # ones before each block
        for plane in self.planes:
            padded = np.pad(np.bitwise_count(plane), (0, -len(plane) % BLOCK_BYTES))
            per_block = padded.reshape(-1, BLOCK_BYTES).sum(1, dtype=np.int64)
            self.ones.append(np.concatenate([[0], np.cumsum(per_block)]))
        self.zeros = [n - int(ones[-1]) for ones in self.ones]

    @staticmethod
    def planes_of(ids: np.ndarray) -> list[bytes]:
        """The bit-planes of unsigned ``ids``."""
        planes = []
        for bit in reversed(range(int(ids.max(initial=0)).bit_length())):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])
        return planes

    def _ones_before(self, level: int, i: int) -> int:
        plane, block = self.planes[level], i // (8 * BLOCK_BYTES)
        whole = np.bitwise_count(plane[block * BLOCK_BYTES : i // 8]).sum(dtype=np.int64)
        rest = int(plane[i // 8]) >> (8 - i % 8) if i % 8 else 0
        return int(self.ones[level][block] + whole) + rest.bit_count()

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            ones = self._ones_before(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _run(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (by default: at all)."""
        if token >> len(self.planes):
            return 0
        start, stop = self._run(token, self.n if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``; IndexError if there is none."""
        if not 0 <= k < self.rank(token):
            raise IndexError(k)
        i = self._run(token, self.n)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            k = i - self.zeros[level] if bit else i
            low, high = 0, self.n - 1  # the k-th such bit of this plane, by halving
            while low < high:
                middle = (low + high) // 2
                ones = self._ones_before(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > k else (middle + 1, high)
            i = low
        return i

    def ids(self) -> np.ndarray:
        """The whole sequence, as unsigned 32-bit integers."""
        below = np.zeros(self.n, np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(below)
            above[np.flatnonzero(~ones)] = below[:zeros]
            above[np.flatnonzero(ones)] = below[zeros:] | np.uint32(1 << bit)
            below = above
        return below


def write_shards(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every text, with ``end_id`` behind it, and write the shards below ``path``."""
    end = end_id.to_bytes(4, "little")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, first = piece_table(tokenizer_json), TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            small = ids.astype(np.uint16) if ids.max() < 1 << 16 else ids
            lengths = [len(h) // 4 for h in held]
            values = {"part": part, "first": first, "n_ids": size, "planes": WaveletMatrix.planes_of(small)}
            return pa.RecordBatch.from_pylist([values | {"doc_ids": doc_ids, "lengths": lengths}], SHARD)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), table.encode(s.as_py() for s in batch["text"]), strict=True):
                held.append(ids + end)
                doc_ids.append(doc_id)
                size += len(ids) // 4 + 1
                if size >= SHARD_IDS:
                    yield row()
                    first += size
                    held, doc_ids, size = [], [], 0
        if held:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shard, SHARD_DDL).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document below ``path``: ``start`` counts the ids of
    all documents before it, ``ids`` holds little-endian unsigned 32-bit integers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix(row["planes"], row["n_ids"]).ids().astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    shards = spark.read.schema(SHARD_DDL).parquet(path)
    # one row for each part: a short list, whatever the size of the corpus
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    located = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first"))
    return located.select("start", "n_ids", "planes", "doc_ids", "lengths").mapInArrow(unpack, "doc_id long, start long, ids binary")
