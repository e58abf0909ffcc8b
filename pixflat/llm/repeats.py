"""Removal of repeated passages: every byte covered by a string of LENGTH bytes that also
starts earlier in the corpus.

Each string of LENGTH bytes is represented by its anchor, the GRAM-byte run in it with the
smallest hash. Equal strings have equal anchors, so copies meet by the anchor's hash, and only
about one position in forty is an anchor. Around each anchor lies its context, which holds
every string that the anchor stands for:

1. Contexts that equal an earlier context of the same anchor are repeats as a whole.
2. Where one anchor has several contexts, the first of each are put together in order and
   their suffixes sorted by their first LENGTH bytes. A suffix has a previous factor of LENGTH bytes if a smaller
   position stands before it among the suffixes that agree that far.

Equal contexts are settled within each batch before anything is shuffled, so a passage that
a third of all documents share costs a few rows for each batch. An anchor with more than
GROUP_CONTEXTS contexts is not gathered at all: its strings are compared by their hashes, in
an aggregation.

Strings never cross documents. Null texts are empty; texts under LENGTH bytes keep all they
have. Rows with equal id and text count as one document, rows with equal id and different
texts follow each other in a fixed order, and null ids come first. An empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixflat.llm.near_dedup import mixed
from pixflat.llm.staging import materialize

LENGTH = 100
GRAM = 24
REACH = LENGTH - GRAM  # bytes between the start of a string and its anchor at most
SLICE = 1 << 20  # bytes of a text whose anchors are sought at a time
GROUP_CONTEXTS = 20_000
TASK_CONTEXTS = 20_000

CONTEXT = "doc_id long, row long, start long, stop long"


def _words(raw: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number."""
    x = raw.astype(np.uint64)
    for size in (1, 2, 4):
        x = x[:-size] | x[size:] << np.uint64(8 * size)
    return x


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text's strings of LENGTH bytes."""
    raw, places, hashes = np.frombuffer(text, np.uint8), [], []
    for begin in range(0, max(len(raw) - LENGTH + 1, 0), SLICE):
        words = _words(raw[begin : begin + SLICE + LENGTH - 1])
        grams = mixed(words[: len(words) - GRAM + 8])
        for at in range(8, GRAM, 8):
            grams = mixed(grams + words[at : len(words) - GRAM + 8 + at])
        lowest = _extreme(grams, REACH + 1, np.minimum)
        # a gram is an anchor if it is the smallest of some string that holds it
        around = np.pad(lowest, REACH)
        found = np.flatnonzero(_extreme(around, REACH + 1, np.maximum) == grams)
        places.append(found + begin)
        hashes.append(grams[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _contexts(docs: DataFrame) -> DataFrame:
    """``anchor, context`` (hashes) and the context's place. All but the first of each in a
    batch are ``settled``: they are repeats already, and have a hash of their place as
    ``anchor``, so that they don't crowd one task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            parts = []
            for i, text in enumerate(batch["text"]):
                raw = text.as_py()
                place, hashes = anchors(raw)
                start, stop = np.maximum(place - REACH, 0), np.minimum(place + LENGTH, len(raw))
                contexts = [digest(raw[a:b]) for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                parts.append((np.full(len(place), i), hashes, np.array(contexts, np.uint64), start, stop))
            if not parts:
                continue
            doc, anchor, context, start, stop = (np.concatenate(p) for p in zip(*parts, strict=True))
            ids, rows = batch["doc_id"], batch["row"].to_numpy()
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            order = np.lexsort([rows, ids.fill_null(0).to_numpy(), known])
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            by = np.lexsort([start, rank[doc], context, anchor])
            new = np.ones(len(by), bool)
            new[1:] = (anchor[by[1:]] != anchor[by[:-1]]) | (context[by[1:]] != context[by[:-1]])
            first = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
            # the same place of a repeated row is the first one itself
            repeat = np.zeros(len(by), bool)
            repeat[by] = (rows[doc[by]] != rows[doc[first]]) | (start[by] != start[first])
            anchor = np.where(repeat, mixed((rows[doc] + start).view(np.uint64)), anchor)
            columns = [
                pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), pa.array(repeat),
                ids.take(pa.array(doc)), pa.array(rows[doc]), pa.array(start), pa.array(stop),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "context", "settled", "doc_id", "row", "start", "stop"])

    return docs.mapInArrow(find, f"anchor long, context long, settled boolean, {CONTEXT}")


def _with_bytes(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``contexts`` (CONTEXT and a ``task``) with the bytes they cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["task", "doc_id", "row", "start", "stop", "bytes"]
        for batch in batches:
            rows = []
            for r in range(batch.num_rows):
                text, doc_id, row = (batch[c][r].as_py() for c in ("text", "doc_id", "row"))
                rows += [(p["task"], doc_id, row, p["start"], p["stop"], text[p["start"] : p["stop"]]) for p in batch["places"][r].as_py()]
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    places = contexts.groupBy("row").agg(F.collect_list(F.struct("task", "start", "stop")).alias("places"))
    return docs.join(places, "row").select("doc_id", "row", "text", "places").mapInArrow(cut, f"task long, {CONTEXT}, bytes binary")


def earlier_factors(buffer: np.ndarray, valid: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the positions ``valid`` of ``buffer`` begin a string of LENGTH bytes that also
    begins at a position with a smaller ``place``.

    Suffixes are sorted by a hash of their first LENGTH bytes, made from those of two parts
    at a time. This order isn't alphabetical, but suffixes that agree so far stand together,
    and of these the smallest position stands first.
    """
    rank = _words(np.concatenate([buffer, np.zeros(LENGTH, np.uint8)]))
    for shift in (8, 16, 32, LENGTH - 64):
        rank = mixed(mixed(rank[:-shift]) + rank[shift:])
    rank = rank[valid]
    order = np.lexsort([place, rank])
    new = np.concatenate([[True], rank[order[1:]] != rank[order[:-1]]])
    first = place[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.zeros(len(valid), bool)
    found[order] = place[order] > first
    return found


def _spans(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of sorted string starts whose strings touch."""
    breaks = np.flatnonzero(np.diff(start) > LENGTH)
    return start[np.concatenate([[0], breaks + 1])], start[np.concatenate([breaks, [len(start) - 1]])]


def _compare_contexts(rows: pd.DataFrame) -> pd.DataFrame:
    """Removed spans of the contexts of whole anchors: ``row, start, stop``."""
    rows = rows.sort_values(["doc_id", "row", "start"], na_position="first").reset_index(drop=True)
    sizes = rows["bytes"].str.len().to_numpy()
    begins = np.cumsum(sizes) - sizes
    buffer = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    strings = sizes - LENGTH + 1  # contexts have LENGTH bytes at least
    context = np.repeat(np.arange(len(rows)), strings)
    offset = np.arange(len(context)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = rows["start"].to_numpy()[context] + offset
    # neighbouring contexts of a document overlap: equal places are one string, not a repeat
    doc = (rows["row"] != rows["row"].shift()).cumsum().to_numpy()[context]
    found = earlier_factors(buffer, begins[context] + offset, doc.astype(np.int64) << 40 | start)
    out = pd.DataFrame({"row": rows["row"].to_numpy()[context[found]], "start": start[found]}).drop_duplicates().sort_values(["row", "start"])
    spans = []
    for row, group in out.groupby("row", sort=False):
        first, last = _spans(group["start"].to_numpy())
        spans.append(pd.DataFrame({"row": row, "start": first, "stop": last + LENGTH}))
    return pd.concat(spans) if spans else pd.DataFrame({"row": [], "start": [], "stop": []}, dtype="int64")


def _compare_hashes(contexts: DataFrame) -> DataFrame:
    """The same for anchors with too many contexts to gather: each string is a row."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for doc_id, row, start, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "start", "bytes")), strict=True):
                rows += [(xxhash.xxh3_64_intdigest(text[i : i + LENGTH]) - (1 << 63), doc_id, row, start + i) for i in range(len(text) - LENGTH + 1)]
            names = ["string", "doc_id", "row", "start"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names)

    rows = contexts.mapInArrow(strings, "string long, doc_id long, row long, start long")
    place = F.struct("doc_id", "row", "start")
    first = rows.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = rows.join(first, "string").where(place != F.col("first"))
    return later.select("row", "start", (F.col("start") + LENGTH).alias("stop"))


def remove_repeats(docs: DataFrame, group_contexts: int = GROUP_CONTEXTS) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every document: the removed spans (``start,
    stop`` in bytes, apart from each other) and the remaining bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.xxhash64(F.col("doc_id").cast("long"), text)
    docs = docs.select(F.col("doc_id").cast("long"), row.alias("row"), text.cast("binary").alias("text"))

    # most anchors occur once; only the contexts of the others are ever written
    alike = F.count_if(~F.col("settled")).over(Window.partitionBy("anchor"))
    shared = _contexts(docs).withColumn("n", alike).where("settled or n > 1").drop("n")
    found = materialize(shared, "contexts")
    settled = found.where("settled").select("row", "start", "stop")
    repeated = found.where("not settled")

    place = F.struct("doc_id", "row", "start")
    first = repeated.groupBy("anchor", "context").agg(F.min(place).alias("first"), F.min_by("stop", place).alias("stop"))
    first = materialize(first, "first-contexts")
    equal = repeated.join(first.select("anchor", "context", "first"), ["anchor", "context"]).where(place != F.col("first"))
    equal = equal.select("row", "start", "stop")

    several = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    compared = first.join(several, "anchor").select("anchor", "n", "first.*", "stop")
    total = several.agg(F.sum("n")).first()[0] or 0
    task = F.when(F.col("n") <= group_contexts, F.pmod(F.xxhash64("anchor"), F.lit(total // TASK_CONTEXTS + 1)))
    contexts = materialize(_with_bytes(docs, compared.withColumn("task", task)), "context-bytes")
    gathered = contexts.where("task is not null").groupBy("task").applyInPandas(_compare_contexts, "row long, start long, stop long")
    spans = settled.union(equal).union(gathered).union(_compare_hashes(contexts.where("task is null")))
    return _cut(docs, spans)


def _cut(docs: DataFrame, spans: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            merged, kept = [], []
            for r in range(batch.num_rows):
                text, joined, at, rest = batch["text"][r].as_py(), [], 0, []
                for s in sorted((s["start"], s["stop"]) for s in batch["spans"][r].as_py() or ()):
                    if joined and s[0] <= joined[-1][1]:
                        joined[-1] = (joined[-1][0], max(joined[-1][1], s[1]))
                    else:
                        joined.append(s)
                for start, stop in joined:
                    rest.append(text[at:start])
                    at = stop
                kept.append(b"".join([*rest, text[at:]]))
                merged.append([{"start": a, "stop": b} for a, b in joined])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(merged, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    listed = spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    rows = docs.join(listed, "row", "left").select("doc_id", F.length("text").cast("long").alias("n_bytes"), "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")
