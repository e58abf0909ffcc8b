"""Removal of lines that repeat earlier lines, exactly or but for a few characters.

Every line that equals an earlier line of the corpus, or differs from one by at most one edit
for each ``EDIT_CHARS`` characters of the longer of the two, is removed; earlier means a
smaller ``doc_id`` or a line further up. The first of its kind always stays, so no content is
lost altogether.

k edits cut a line into k+1 segments at most that the other line has too, so the longest of
them has a known least size. Each distinct line is indexed by short runs of characters that
begin at places which the characters before them determine: after white space, and in a long
word everywhere but at its beginning. They are dense enough for every segment of that size to
hold one, wherever it lies. Lines meet only within bands of similar length, and what meets
there is verified by a banded edit distance.

Everything is built-in SQL expressions. Lines without a letter or digit always stay: blank lines,
rulers and brackets give a text its form. Lines under NEAR_CHARS characters are only compared
exactly. Long texts are treated whole. Null texts stay null. Rows with equal id and text are
one document. A null ``doc_id`` comes first. Empty tables and further columns pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixflat.llm.staging import materialize

EDIT_CHARS = 20  # for each edit that two lines may be apart
WORDLESS = r"^[^\p{L}\p{N}]*$"
NEAR_CHARS = 20
BAND = 1.5  # the longest lines of a band by its shortest
LINE = ["h", "check"]  # two hashes name a line: 96 bits, which no two of 10^12 lines share
LETTERS = "etanirso"  # counted in each line: an edit changes two of the counts by one at most


def _allowed(length: Column, edits: int | None) -> Column:
    """The edits that a line of this length may be away from a shorter one."""
    return F.floor(length / EDIT_CHARS).cast("int") if edits is None else F.lit(edits)


def _band(length: Column) -> Column:
    return F.floor(F.log(length / NEAR_CHARS) / math.log(BAND)).cast("int")


def _runs(line: Column, band: Column, edits: int | None) -> Column:
    """Runs of characters of which two lines within the allowed edits have one in common, if
    the longer one belongs to the band."""
    shortest = F.floor(NEAR_CHARS * F.pow(F.lit(BAND), band))
    most = _allowed(shortest, edits)
    # the common segment is smallest where the length has just allowed another edit
    length = most * EDIT_CHARS if edits is None else shortest
    segment = F.ceil((length - most) / (most + 1)).cast("int")
    before = F.floor(segment / 2).cast("int")
    pattern = F.format_string(r"(?s)(?:(?<=\s)|(?<=\S{%d}))(?=(.{%d}))", before, segment - before)
    return F.array_distinct(F.regexp_extract_all(line, pattern, F.lit(1)))


def _near_repeats(lines: DataFrame, first: DataFrame, edits: int | None) -> DataFrame:
    """``h, check`` of the lines that have an earlier line within the allowed edits. ``lines`` holds
    every occurrence (``h, check, line, place``), ``first`` the first place of each line."""
    places = first.withColumnRenamed("place", "first")
    texts = lines.where(F.length("line") >= NEAR_CHARS).join(places, LINE).where(F.col("place") == F.col("first"))
    texts = materialize(texts.select(*LINE, "line", "place"), "line-texts")

    ascii_bytes = [F.octet_length("line") - F.octet_length(F.replace("line", F.lit(c), F.lit(""))) for c in LETTERS]
    counts = [F.shiftleft(F.least(n, F.lit(127)).cast("long"), 7 * i) for i, n in enumerate(ascii_bytes)]
    size = F.length("line")
    longest = size + edits if edits is not None else F.floor(size * EDIT_CHARS / (EDIT_CHARS - 1))
    bands = F.explode(F.sequence(_band(size), _band(longest))).alias("band")
    banded = texts.select("h", "line", size.alias("size"), sum(counts, F.lit(0).cast("long")).alias("letters"), bands)
    runs = banded.select("h", "size", "letters", "band", F.explode(_runs(F.col("line"), F.col("band"), edits)).alias("run"))
    # 48 bits of the hash take less room in a shuffle; chance meetings are verified like others
    entries = runs.select(F.shiftrightunsigned(F.xxhash64("band", "run"), 16).alias("key"), "h", "size", "letters")

    def count(packed: str, i: int) -> Column:
        return F.shiftright(packed, 7 * i).bitwiseAND(F.lit(127))

    most = _allowed(F.greatest("x.size", "y.size"), edits)
    moved = sum((F.abs(count("x.letters", i) - count("y.letters", i)) for i in range(len(LETTERS))), F.lit(0))
    alike = (F.col("x.h") < F.col("y.h")) & (F.abs(F.col("x.size") - F.col("y.size")) <= most) & (moved <= 2 * most)
    # both sides have the same columns under the same names, so they are shuffled once
    meeting = entries.alias("x").join(entries.alias("y"), (F.col("x.key") == F.col("y.key")) & alike)
    pairs = materialize(meeting.select("x.h", F.col("y.h").alias("h2")).distinct(), "line-pairs")

    left = texts.select(*[F.col(c).alias(c + "1") for c in texts.columns])
    right = texts.select(*[F.col(c).alias(c + "2") for c in texts.columns])
    both = pairs.join(left, F.col("h") == F.col("h1")).drop("h").join(right, "h2")
    most = _allowed(F.greatest(F.length("line1"), F.length("line2")), edits)
    near = both.where(F.call_function("levenshtein", F.col("line1"), F.col("line2"), most) >= 0)  # -1: more than that
    first_earlier = F.col("place1") < F.col("place2")
    return near.select(*[F.when(first_earlier, F.col(f"{c}2")).otherwise(F.col(f"{c}1")).alias(c) for c in LINE]).distinct()


def dedup_lines(docs: DataFrame, edits: int | None = None, counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``. ``edits`` sets one number of
    allowed edits for lines of every length. ``counts`` names two columns to add: each
    document's lines, and those removed."""
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    exploded = docs.select(F.col("doc_id"), row.alias("row"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = exploded.where(~F.col("line").rlike(WORDLESS))
    named = [F.xxhash64("line").alias("h"), F.hash("line").alias("check")]
    lines = lines.select("row", "pos", "line", *named, F.struct("doc_id", "row", "pos").alias("place"))
    first = materialize(lines.groupBy(*LINE).agg(F.min("place").alias("place")), "lines")
    known = first.join(_near_repeats(lines, first, edits).withColumn("near", F.lit(True)), LINE, "left")

    found = lines.select("row", "pos", *LINE, F.col("place").alias("own")).join(known, LINE)
    repeated = found.where(F.col("near").isNotNull() | (F.col("own") != F.col("place")))
    removed = repeated.groupBy("row").agg(F.collect_set("pos").alias("removed"))
    marked = docs.select(row.alias("row"), F.struct("*").alias("doc")).join(removed, "row", "left")
    parts = F.split("doc.text", "\n")
    rest = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(rest)
    columns = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    if counts:
        columns.append(F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(parts)).alias(counts[0]))
        columns.append(F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias(counts[1]))
    return marked.select(*columns)
