"""Document fingerprints that tell how much of a document has changed, and what.

A text is cut into paragraphs, and each paragraph's digest is added (by exclusive or) to one
cell of each of three tables. Adding the tables of two versions cancels whatever they have in
common. A cell that then holds a single digest gives it away, because a digest carries its
own checksum; taking it out of its other cells uncovers more. If this ends with empty cells,
the differing digests are all known. If not, there were too many for the stored tables, and the
versions are compared again with more and larger ones.

Everything is built-in SQL expressions. A null text is empty. Empty texts have no paragraphs
and are alike with each other. Equal texts have equal fingerprints. Rows with equal
``doc_id`` follow each other in the order of their texts, null ids come first, and a single
row is its own successor. An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixflat.llm.staging import materialize, shuffle_partitions

TABLES = 3
CELLS = 16  # of each table of a stored fingerprint
PART_DIGESTS = 4  # of two versions that are compared by one sketch each, on average at most
PART_CELLS = 4  # of each table of such a sketch
RETRIES = 5  # with larger sketches
ROUNDS = 6  # of uncovering digests; tables that need more are too full
CHECK_BITS = 24  # of a digest, computed from its other 40
# Line breaks, and letters that aren't too common in several scripts.
PARAGRAPH_ENDS = r"\nkqvwxyzKQVWXYZкзбКЗБκπχ\u4e00-\u4fff\u306e\u306f"


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs. A paragraph ends at the first line break or
    PARAGRAPH_ENDS letter after 150 characters, or after 300 if there is none. Its end depends on
    the characters around it, so two versions are cut alike again soon after any change."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,150}}[^{PARAGRAPH_ENDS}]{{0,149}}[{PARAGRAPH_ENDS}]?"), F.lit(0))

    def digest(piece: Column) -> Column:
        high = F.shiftleft(F.shiftright(F.xxhash64(piece), CHECK_BITS), CHECK_BITS)
        return high.bitwiseOR(_check(high))

    return F.when(F.length(text) > 0, F.array_distinct(F.transform(pieces, digest))).otherwise(F.array().cast("array<bigint>"))


def _check(digest: Column) -> Column:
    high = F.shiftleft(F.shiftright(digest, CHECK_BITS), CHECK_BITS)
    return F.xxhash64(high).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def _slot(digest: Column, table: int, cells: int | Column) -> Column:
    """The digest's cell in a table: 13 bits of it for each table."""
    return F.shiftright(digest, CHECK_BITS + 13 * table).bitwiseAND(F.lit(cells) - 1)


def _add(tables: list[Column], digests: Column, cells: int | Column) -> list[Column]:
    """The tables with the digests added to (or, the same, taken out of) their cells."""

    def with_digests(table: int) -> Column:
        def cell(value: Column, i: Column) -> Column:
            return F.aggregate(digests, value, lambda a, d: F.when(_slot(d, table, cells) == i, a.bitwiseXOR(d)).otherwise(a))

        return F.transform(tables[table], cell)

    return [with_digests(t) for t in range(TABLES)]


def sketch(digests: Column, cells: int | Column) -> Column:
    """The tables of a set of digests, one after the other."""
    empty = F.array_repeat(F.lit(0).cast("bigint"), F.lit(cells))
    return F.concat(*_add([empty] * TABLES, digests, cells))


def differing_digests(a: Column, b: Column, cells: int | Column) -> Column:
    """The digests that only one of two sketches holds, or null if they can't be recovered."""
    both = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    none = F.array().cast("array<bigint>")

    def uncover(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (c != 0) & (c.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)) == _check(c)))
        tables = [F.slice(state["cells"], F.lit(t) * cells + 1, F.lit(cells)) for t in range(TABLES)]

        def take_out(s: Column) -> Column:
            rest = F.struct(F.concat(*_add(tables, s, cells)).alias("cells"), F.concat(state["found"], s).alias("found"))
            return F.when(F.size(s) == 0, state).otherwise(rest)

        # the list of single digests is bound once, as the only element of an array
        return F.get(F.transform(F.array(F.array_distinct(single)), take_out), F.lit(0))

    start = F.struct(both.alias("cells"), none.alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, uncover)
    result = F.transform(F.array(end), lambda e: F.when(~F.exists(e["cells"], lambda c: c != 0), e["found"]))
    return F.get(result, F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of digests in both lists among all, from what their sketches recover.

    Long lists are dealt over many small sketches by a hash, so that the work grows with the
    number of digests. A sketch that can't be resolved is made again four times as large.
    Digests that share a cell of every table even in the largest are compared directly.
    """
    total = F.size(a) + F.size(b)
    levels = F.ceil(F.log2(F.greatest(total / PART_DIGESTS, F.lit(1)))).cast("int")

    def deal(parts: Column, level: Column) -> Column:
        """Each part cut in two, by one more bit of the digests' hashes."""

        def half(digests: Column, bit: bool) -> Column:
            return F.filter(digests, lambda d: F.getbit(F.xxhash64(d), level) == int(bit))

        def cut(p: Column) -> Column:
            return F.array(*[F.struct(half(p["a"], bit).alias("a"), half(p["b"], bit).alias("b")) for bit in (False, True)])

        return F.flatten(F.transform(parts, cut))

    def differing(p: Column) -> Column:
        def attempt(found: Column, cells: Column) -> Column:
            recovered = differing_digests(sketch(p["a"], cells), sketch(p["b"], cells), cells)
            return F.coalesce(found, F.array_size(recovered))

        sizes = F.array(*[F.lit(PART_CELLS * 4**i) for i in range(RETRIES + 1)])
        direct = F.size(F.array_except(p["a"], p["b"])) + F.size(F.array_except(p["b"], p["a"]))
        return F.coalesce(F.aggregate(sizes, F.lit(None).cast("int"), attempt), direct)

    every_level = F.array(*[F.lit(i) for i in range(32)])
    dealt = F.aggregate(F.slice(every_level, F.lit(1), levels), F.array(F.struct(a.alias("a"), b.alias("b"))), deal)
    changed = F.aggregate(dealt, F.lit(0), lambda n, p: n + differing(p))
    return _share(total, changed)


def _share(total: Column, changed: Column) -> Column:
    """The share of common digests among all, from the two lists' sizes and the number of
    digests that only one has."""
    # bound once, as the only element of an array
    shares = F.transform(F.array(changed), lambda n: (total - n) / (total + n))
    return F.when(total == 0, 1.0).otherwise(F.get(shares, F.lit(0)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text`` where the next document is the one with the next larger
    ``doc_id``, and the first one after the last.

    The ids are cut into many ranges at ids that occur. Each range also gets a copy of the
    document that begins the following one, so every range finds its successors alone.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = 4 * shuffle_partitions(docs)
    place = F.col("doc_id").cast("double")
    cuts = texts.select(place.alias("p")).approxQuantile("p", [i / ranges for i in range(ranges)], 1 / (4 * ranges))
    edges = sorted(set(cuts)) or [0.0]
    placed = texts.withColumn("_place", F.coalesce(place, F.lit(-math.inf)))
    if len(edges) > 1:
        bucketizer = Bucketizer(splits=[-math.inf, *edges[1:], math.inf], inputCol="_place", outputCol="_range")
        placed = bucketizer.transform(placed).withColumn("_range", F.col("_range").cast("int"))
    else:
        placed = placed.withColumn("_range", F.lit(0))
    begins = F.col("_place").isin(edges) | F.col("doc_id").isNull()
    copies = placed.where(begins).withColumn("_range", F.pmod(F.col("_range") - 1, F.lit(len(edges))))
    rows = placed.withColumn("_copy", F.lit(False)).union(copies.withColumn("_copy", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_copy", "doc_id", "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).where(~F.col("_copy")).select("doc_id", "text", "next_text")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited version, whose last half is replaced by
    the beginning of the next document: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A fingerprint is the number of digests and the
    cells of their sketch."""
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.col("text").substr(F.lit(1), F.length("text") - half)
    edited = F.concat(kept, F.col("next_text").substr(F.lit(1), half))
    versions = with_next_text(docs).withColumn("edited", edited)
    described = versions.select(
        F.col("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"),
        paragraph_digests(F.col("edited")).alias("changed"),
        paragraph_digests(F.col("next_text")).alias("next"),
    )

    versions = ("own", "changed", "next")
    sketches = [sketch(F.col(v), CELLS).alias(f"{v}_sketch") for v in versions]
    sketched = materialize(described, "versions").select("*", *sketches)

    def printed(version: str) -> Column:
        cells = F.transform(f"{version}_sketch", lambda c: F.lower(F.hex(c)))
        return F.concat(F.size(version).cast("string"), F.lit(":"), F.array_join(cells, "."))

    def near(version: str) -> Column:
        """From the stored sketches; where those are too small, from others of the same digests."""
        changed = F.array_size(differing_digests(F.col("own_sketch"), F.col(f"{version}_sketch"), CELLS))
        return F.coalesce(_share(F.size("own") + F.size(version), changed), likeness(F.col("own"), F.col(version)))

    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        printed("own").alias("fingerprint"),
        printed("changed").alias("edited_fingerprint"),
        near("changed").alias("near_edited"),
        near("next").alias("near_next"),
    )
