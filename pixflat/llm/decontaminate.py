"""Passages of benchmark items in training documents, found by SimHash.

A benchmark item and a window of a document of the item's size are compared by fingerprints
of 128 bits, made from their word shingles. Similar texts have close fingerprints. Two
fingerprints that differ in at most RADIUS bits differ in at most BLOCK_RADIUS bits of one of
BLOCKS blocks. Items are therefore indexed under every value that near to each of their blocks,
and a look-up of a window's blocks gives every item within the radius, but few others. Each of
those is verified by the exact similarity of the shingles, weighted by how often they occur.

Only windows that hold at least one shingle of some item are fingerprinted: any other has
similarity 0 to all of them. The items are taken in blocks of bounded size, each of which
meets all documents where they lie; nothing is shuffled.

Words are runs of letters and digits in lower case. Items with fewer words than a shingle are
found wherever their words follow each other; a benchmark shouldn't hold single common words.
Null items and items without words match nothing, nor do null and empty texts. Long texts are
searched whole. Repeated documents are reported each. Empty tables give empty results.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.llm.near_dedup import WordHashes, mixed

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BITS = 128
RADIUS = 31  # texts of similarity 0.8 differ in 19 bits on average, with a deviation of 4
BLOCKS = 8  # of a fingerprint, 16 bits each
BLOCK_RADIUS = RADIUS // BLOCKS
BLOCK_ITEMS = 5_000
SLICE = 8192  # shingles of a document that are fingerprinted at a time
WORD = re.compile(r"\w+")
PASSAGES = "item_id long, similarity double, first_word long, n_words long"


def _tokens(text: str | None, hashes: WordHashes) -> np.ndarray:
    words = WORD.findall((text or "").lower())
    return np.fromiter((hashes[w.encode()] for w in words), np.uint64, len(words))


def _shingles(tokens: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in order."""
    runs = np.full(max(len(tokens) - size + 1, 0), size, np.uint64)
    for i in range(size):
        runs = mixed(runs + tokens[i : i + len(runs)])
    return runs


def _votes(shingles: np.ndarray) -> np.ndarray:
    """For each shingle, +1 or -1 for each bit of a fingerprint."""
    halves = np.stack([shingles, mixed(shingles + np.uint64(1))], 1)
    return np.unpackbits(halves.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def _nearby_values() -> np.ndarray:
    """What to combine (by exclusive or) with a 16-bit value to get all within BLOCK_RADIUS bits."""
    values = np.arange(1 << BITS // BLOCKS, dtype=np.uint16)
    return values[np.bitwise_count(values) <= BLOCK_RADIUS]


def _numbered_blocks(prints: np.ndarray) -> np.ndarray:
    """The blocks of each fingerprint, each with its number in the higher bits."""
    return prints.view(np.uint16).astype(np.uint32) | np.arange(BLOCKS, dtype=np.uint32) << np.uint32(16)


class BlockIndex:
    """Fingerprints by the values near their blocks."""

    def __init__(self, prints: np.ndarray):
        nearby = _nearby_values()
        values = (_numbered_blocks(prints)[:, :, None] ^ nearby).ravel()
        order = np.argsort(values, kind="stable")
        self.prints, self.values, self.owners = prints, values[order], order // (BLOCKS * len(nearby))

    def meeting(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``some`` and of the indexed fingerprints, once for each block in which they are near."""
        wanted = _numbered_blocks(some).ravel()
        first = np.searchsorted(self.values, wanted)
        n = np.searchsorted(self.values, wanted, "right") - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.repeat(np.arange(len(wanted)) // BLOCKS, n), self.owners[at]

    def within_radius(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a row of ``prints`` and an indexed one that differ in at most RADIUS bits."""
        for first in range(0, len(prints), 1024):
            some = prints[first : first + 1024]
            rows, items = self.meeting(some)
            close = np.bitwise_count(some[rows] ^ self.prints[items]).sum(1) <= RADIUS
            yield from sorted(set(zip((rows[close] + first).tolist(), items[close].tolist(), strict=True)))


class Benchmark:
    """Items by size, with their fingerprints indexed by blocks of bits."""

    def __init__(self, items: list[tuple[int, str]], hashes: WordHashes):
        self.items: dict[int, list[tuple[int, Counter]]] = defaultdict(list)
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        prints = defaultdict(list)
        for item_id, text in items:
            tokens = _tokens(text, hashes)
            if len(tokens) >= SHINGLE_WORDS:
                shingles = _shingles(tokens)
                self.items[len(shingles)].append((item_id, Counter(shingles.tolist())))
                prints[len(shingles)].append(np.packbits(_votes(shingles).sum(0) > 0))
            elif len(tokens):
                self.short[len(tokens)][int(_shingles(tokens, len(tokens))[0])].append(item_id)
        self.index = {size: BlockIndex(np.array(p)) for size, p in prints.items()}
        known = [s for group in self.items.values() for _, c in group for s in c]
        self.known = np.unique(np.array(known or [0], np.uint64))

    def passages(self, text: str | None, hashes: WordHashes) -> list[tuple[int, float, int, int]]:
        """``(item_id, similarity, first word, words)`` of the best window for each item."""
        tokens = _tokens(text, hashes)
        found = {item_id: (1.0, at, size) for size in self.short for item_id, at in self._short_items(tokens, size)}
        found |= self._windows(_shingles(tokens))
        return [(item_id, *place) for item_id, place in sorted(found.items())]

    def _short_items(self, tokens: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Items of ``size`` words, fewer than a shingle has, and where they first occur."""
        runs, wanted = _shingles(tokens, size), self.short[size]
        present, first = np.unique(runs, return_index=True)
        for i in np.flatnonzero(np.isin(present, np.array(list(wanted), np.uint64))):
            yield from ((item_id, int(first[i])) for item_id in wanted[int(present[i])])

    def _windows(self, shingles: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The best window for each item that is found among a text's shingles."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        anchors = self.known[at] == shingles
        best: dict[int, tuple[float, int, int]] = {}
        if not self.items or not anchors.any():
            return best
        longest = max(self.items)
        for begin in range(0, len(shingles), SLICE):
            part = shingles[begin : begin + SLICE + longest]
            held = np.concatenate([[0], np.cumsum(anchors[begin : begin + SLICE + longest])])
            if not held[-1]:
                continue
            votes = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(_votes(part), 0, dtype=np.int32)])
            starts = np.arange(min(SLICE, len(shingles) - begin))
            for size, group in self.items.items():
                ends = np.minimum(starts + size, len(part))
                near = np.flatnonzero(held[ends] > held[starts])
                if not len(near):
                    continue
                prints = np.packbits(votes[ends[near]] - votes[starts[near]] > 0, axis=1)
                for window, item in self.index[size].within_radius(prints):
                    start, end = int(starts[near[window]]), int(ends[near[window]])
                    similarity = _weighted_similarity(Counter(part[start:end].tolist()), group[item][1])
                    item_id = group[item][0]
                    if similarity >= MIN_SIMILARITY and similarity > best.get(item_id, (0,))[0]:
                        best[item_id] = (similarity, begin + start, end - start + SHINGLE_WORDS - 1)
        return best


def _weighted_similarity(a: Counter, b: Counter) -> float:
    """Common occurrences of shingles as a share of all."""
    return (a & b).total() / (a | b).total()


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about BLOCK_ITEMS, so that none outgrows a task."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    blocks = items.count() // BLOCK_ITEMS + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def _each_batch(items: list[tuple[int, str]], handle: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        benchmark = Benchmark(items, hashes)
        for batch in batches:
            yield handle(batch, [benchmark.passages(s.as_py(), hashes) for s in batch["text"]])

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words`` for every benchmark item that a
    document holds."""

    def rows(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        flat = [(doc_id, *p) for doc_id, passages in zip(batch["doc_id"].to_pylist(), found, strict=True) for p in passages]
        types = {"doc_id": pa.int64(), "item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64(), "n_words": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in flat], t) for i, t in enumerate(types.values())], list(types))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    result = None
    for items in _item_blocks(benchmark):
        part = texts.mapInArrow(_each_batch(items, rows), f"doc_id long, {PASSAGES}")
        result = part if result is None else result.union(part)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""

    def clean(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        return batch.filter(pa.array([not passages for passages in found], pa.bool_()))

    for items in _item_blocks(benchmark):
        docs = docs.mapInArrow(_each_batch(items, clean), docs.schema)
    return docs
