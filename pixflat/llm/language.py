"""Language identification by compression.

For each language a dictionary of sample words is learned. A text is compressed once with
every dictionary; the language whose dictionary leaves the fewest bytes explains it best.
Texts are reduced to their distinct lower-case words first, so that markup, capitals and
repetition say nothing about the language. If the two best sizes lie close together, the text is
in none of the languages and is rejected. This rule is the same for texts of every length.

A null text, or one without any letter, gets the language ``und`` and score 0. Ties go to the
language that sorts first. Repeated rows are judged each; an empty table gives an empty
result, and with no labelled text at all every language is ``und``. Columns of the documents
besides ``doc_id`` and ``text`` never influence a prediction.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 128  # at most, for each language
BLOCK_BYTES = 1 << 16  # compressed at a time, so a long text never becomes its own dictionary
SHORT_BYTES = 128  # shorter texts are repeated, because a few bytes never shrink
# Of the second smallest size. Of documents in a learned language about 1 in 150 has less; of
# texts of random letters, some 19 in 20.
MIN_MARGIN = 0.04
WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str) -> bytes:
    """The text's distinct lower-case words in their order of appearance. A word has a letter;
    fractions, raised digits and the like are none."""
    words = dict.fromkeys(WORD.findall(text.lower()))
    return " ".join(w for w in words if w.isalpha() or any(map(str.isalpha, w))).encode("utf-8", "replace")


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (``text``, ``lang``).

    Of each language one text from each of SAMPLE_DOCUMENTS hash buckets is taken (the one
    with the smallest hash), so the sample is spread over the whole table, bounded and the
    same in every run. Sampled texts are learned whole; only their distinct words are collected.
    """
    mixed = F.xxhash64("text")
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", mixed.alias("h"), F.pmod(mixed, F.lit(SAMPLE_DOCUMENTS)).alias("bucket"))
    picked = rows.groupBy("lang", "bucket").agg(F.min("h").alias("h"))
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    sample = rows.join(F.broadcast(picked), ["lang", "bucket", "h"]).select("lang", "h", F.array_join(found, " ").alias("words")).distinct()
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "h").collect():
        texts.setdefault(row["lang"], []).append(row["words"])
    return {lang: distinct_words(" ".join(words)) for lang, words in texts.items()}


class LanguageSizes:
    """Compresses texts with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard

        parameters = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=16, chain_log=17, search_log=4, min_match=4, target_length=16,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0,
        )
        self.compressors = {}
        for lang in sorted(dictionaries):
            words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=parameters)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=words, compression_params=parameters)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1 and whether the decision is accepted."""
        words = distinct_words(text or "")
        if not words or not self.compressors:
            return UNDETERMINED, 0.0, False
        words = b" " + words + b" "  # short words match with the spaces around them
        if len(words) < SHORT_BYTES:
            words *= -(-SHORT_BYTES // len(words))
        blocks = [words[i : i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.compressors.items()}
        best = min(sizes, key=sizes.get)
        others = sorted(sizes.values())
        margin = 1 - others[0] / others[1] if len(others) > 1 else 1.0
        score = 1 / sum(math.exp((others[0] - size) / 3) for size in others)  # 3 bytes: one e-fold
        return best, score, margin >= MIN_MARGIN


def classify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every document."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = LanguageSizes(dictionaries)
        for batch in batches:
            found = [sizes.classify(s.as_py()) for s in batch["text"]]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(classify, "doc_id long, lang_pred string, score double, accepted boolean")


def drop_rejected(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` without the documents whose language can't be told."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = LanguageSizes(dictionaries)
        for batch in batches:
            yield batch.filter(pa.array([sizes.classify(s.as_py())[2] for s in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
