"""Near-duplicate documents by min-max hashing.

A text is a set of word shingles. Each of a number of permutations of the shingle hashes
gives two signature values, the smallest and the largest image; either agrees between two
sets with a probability equal to their Jaccard similarity, so half the hashing gives a whole
signature. Documents whose signatures agree in a band of values become candidates, and every
link is confirmed on the full sets.

Equal sets are one node from the start. Candidate links only tie nodes into clusters: each
bucket sends one link per member, to its smallest node. Inside a cluster all sets are
compared, a large cluster as pairs of blocks, and a comparison returns no more links than
are needed to connect what it found similar. So no group of copies is ever expanded into
pairs, and none has to fit into one task.

With 30 bands of 5 values a link of similarity 0.85 is missed with probability 3e-8, one of
0.8 with 7e-6. Null texts and texts without words have no shingles and are linked with
nothing. Repeated rows are equal documents; a null ``doc_id`` can be a member of a group but
never its name. An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixflat.llm.staging import materialize
from pixflat.operators.graph import connected_components

BANDS = 30
BAND_VALUES = 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
MIN_AGREEMENT = 0.4  # of two signatures; far below every threshold in use, see _candidate_links
BLOCK_SHINGLES = 1_000_000  # compared with as many others in one task
MAX_FLAGS = 1 << 26  # 64 MB
MAX_WORDS = 200_000  # whose hashes a worker keeps

_RANDOM = np.random.default_rng(20240501)
FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 / golden ratio


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number with its bits spread over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """Hashes of words, made when first asked for and forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, in lower case (A-Z); a shorter
    text is one run. Words are separated by ASCII white space."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    tokens = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
    size = min(words, len(tokens))
    runs = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + tokens[i : len(tokens) - size + 1 + i])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest image of the set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 4096):
        images = shingles[start : start + 4096] * FACTORS[:, None] + SHIFTS[:, None]
        np.minimum(low, images.min(1), out=low)
        np.maximum(high, images.max(1), out=high)
    return np.concatenate([low, high])


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, row, n_shingles, node, bands, marks``: ``node`` names the shingle set, ``marks``
    holds a byte of each signature value. Texts without shingles have null there."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes = WordHashes()
        # the values of a band come from different permutations
        order = np.random.default_rng(7).permutation(2 * PERMUTATIONS).reshape(BANDS, BAND_VALUES)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words, hashes)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                values = signature(shingles)
                bands = np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_VALUES):
                    bands = mixed(bands + values[order[:, i]])
                node = xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)
                rows.append((len(shingles), node, bands.view(np.int64), (values >> np.uint64(56)).astype(np.uint8).view(np.int8)))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int8())]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            names = ["doc_id", "row", "n_shingles", "node", "bands", "marks"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], *columns], names)

    rows = docs.select(F.col("doc_id").cast("long"), _row_key().alias("row"), F.col("text").cast("string"))
    schema = "doc_id long, row long, n_shingles long, node long, bands array<long>, marks array<tinyint>"
    return rows.mapInArrow(describe, schema)


def _candidate_links(nodes: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: each member of a bucket with the bucket's smallest node.

    Links whose signatures hardly agree come from shared boilerplate and would tie unrelated
    texts into large clusters. They are left out, but two similar members may have an unrelated
    leader in every bucket. Similar texts agree about equally with any third one. So members that
    don't agree with their leader by a safe margin also meet by every two such buckets that they
    share, and there all are tied. Texts of similarity 0.85 that share one bucket at most have a
    probability of 7e-7.
    """
    members = nodes.select("node", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    placed = members.join(leaders, "band").where("node != leader")
    links = placed.groupBy("node", "leader").agg(F.collect_list("band").alias("bands"))
    marks = nodes.select("node", "marks")
    far = nodes.select(F.col("node").alias("leader"), F.col("marks").alias("leader_marks"))
    same = F.size(F.filter(F.zip_with("marks", "leader_marks", lambda a, b: a == b), lambda same: same))
    both = links.join(marks, "node").join(far, "leader")
    met = materialize(both.select("node", "leader", "bands", (same / (2 * PERMUTATIONS)).alias("agreement")), "near-met")
    led = met.where(F.col("agreement") >= MIN_AGREEMENT).select(F.col("node").alias("src"), F.col("leader").alias("dst"))

    # two signatures as similar as asked agree in this share of their values at least
    share = percent / 100
    least = share - 4 * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5
    loose = met.where(F.col("agreement") < MIN_AGREEMENT + 1 - least).groupBy("node")
    shared = loose.agg(F.array_sort(F.flatten(F.collect_list("bands"))).alias("bands")).where(F.size("bands") > 1)
    pairs = F.transform("bands", lambda a, i: F.transform(F.slice("bands", i + 2, F.size("bands")), lambda b: F.xxhash64(a, b)))
    meeting = shared.select("node", F.explode(F.flatten(pairs)).alias("pair"))
    first = meeting.groupBy("pair").agg(F.min("node").alias("dst"), F.count("*").alias("n")).where("n > 1")
    tied = meeting.join(first, "pair").where("node != dst").select(F.col("node").alias("src"), "dst")
    return led.union(tied.distinct())


def _spanning_links(left: list, right: list | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links ``(row, row)`` that connect the sets with enough in common, without cycles;
    between ``left`` and ``right`` (whose rows are numbered on), or within ``left``."""
    sets = left + (right or [])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group = np.arange(len(sets))
    marked = np.zeros(codes.max(initial=0) + 1, np.int64)
    for i in range(len(left)):
        first = i + 1 if right is None else len(left)
        if first >= len(sets):
            break
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[starts[first] :]], starts[first:] - starts[first])
        marked[own] = 0
        similar = 100 * common >= percent * (sizes[i] + sizes[first:] - common)
        for j in np.flatnonzero(similar) + first:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield i, int(j)


def _confirmed_links(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """``src, dst`` over the nodes of ``clusters`` (``node, component``) whose full sets have
    at least ``percent`` hundredths in common, as many as connect them."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch["row"].to_numpy() % len(wanted)]))
            sets = [shingle_set(s.as_py(), words, hashes).view(np.int64) for s in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sets, pa.list_(pa.int64()))], ["row", "shingles"])

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        found = []
        for _, cluster in rows.groupby("component"):
            ordered = cluster.sort_values("block")
            sets, named = list(ordered["shingles"]), ordered["node"].to_numpy()
            cut = int((ordered["block"] == i).sum())
            if i == j:
                links = _spanning_links(sets, None, percent)
            elif 0 < cut < len(sets):
                links = _spanning_links(sets[:cut], sets[cut:], percent)
            else:
                continue
            found += [(named[a], named[b]) for a, b in links]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    members = clusters.join(nodes.select("node", "n_shingles", "row"), "node")
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    members = materialize(members.join(totals, "component").withColumn("blocks", blocks), "near-members")
    size = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*")).first()
    batches = size[0] // BLOCK_SHINGLES + 1

    # texts are read again instead of storing the set of every document
    wanted = _bitmap(members, "row", size[1])
    texts = docs.select(_row_key().alias("row"), F.col("text").cast("string"))
    sets = texts.mapInArrow(shingles, "row long, shingles array<long>").join(members.select("row"), "row", "left_semi").dropDuplicates(["row"])

    # small clusters share a task; each block of a large one meets every other block once
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(batches)))
    placed = placed.select("node", "row", "component", "block", task.alias("task"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return placed.join(sets, "row").groupBy("task", "i", "j").applyInPandas(compare, "src long, dst long")


def _bitmap(rows: DataFrame, column: str, n: int) -> np.ndarray:
    """Flags by remainder of the ``n`` values of ``column``: a filter that lets few others
    pass. It has 16 flags for each value, MAX_FLAGS at most; beyond that more pass."""
    flags = min(MAX_FLAGS, max(1 << 15, 1 << (16 * n).bit_length()))
    flag = F.pmod(F.col(column), F.lit(flags))
    place = F.bitmap_bucket_number(flag + 1)  # buckets of 32,768 positions, from 1
    found = rows.groupBy(place.alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(flag + 1)).alias("bits"))
    whole = np.zeros(flags, bool)
    for bucket, bits in found.collect():
        start = (bucket - 1) * (1 << 15)
        whole[start : start + (1 << 15)] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return whole


def _row_key() -> Column:
    """Equal only for rows with the same id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, row, n_shingles, component, first_id``: ``component`` names the group and
    ``first_id`` is its smallest ``doc_id``; both are null for texts without shingles."""
    described = materialize(_describe(docs, words), "near-described")
    nodes = described.where(F.col("node").isNotNull())
    first = nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"))
    nodes = materialize(nodes.drop("doc_id").join(first, ["node", "row"]).dropDuplicates(["node"]), "near-nodes")

    clusters = connected_components(_candidate_links(nodes, percent))
    groups = connected_components(_confirmed_links(docs, nodes, clusters, words, percent))
    named = nodes.select("node", "first_id").join(groups, "node", "left")
    named = named.select("node", "first_id", F.coalesce("component", "node").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("first_id"))
    members = named.select("node", "component").join(names, "component")
    return described.select("doc_id", "row", "n_shingles", "node").join(members, "node", "left").drop("node")


def near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their sets of ``words``-word shingles have at least ``percent``
    hundredths of their union in common. ``component_id`` is the smallest ``doc_id`` that
    links lead to, ``kept`` marks the document of that id.
    """
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    kept = F.coalesce(F.col("doc_id") == component, F.lit(False))
    return _groups(docs, words, percent).select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest ``doc_id`` (null ids last),
    and every text without shingles."""
    groups = _groups(docs, words, percent)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    chosen = groups.where("component is not null").groupBy("component").agg(F.min(place)["row"].alias("row"))
    alone = groups.where("component is null").select("row").distinct()
    rows = chosen.select("row", F.lit(False).alias("alone")).union(alone.select("row", F.lit(True)))
    # equal rows share a key: one of them stays, but texts without shingles repeat nothing
    own = F.when(F.col("alone"), F.monotonically_increasing_id())
    packed = docs.select(_row_key().alias("row"), F.struct("*").alias("doc"))
    return packed.join(rows, "row").withColumn("own", own).dropDuplicates(["row", "own"]).select("doc.*")
