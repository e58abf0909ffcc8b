"""The operators with their standard parameters over a folder of tables.

Every function takes the session and a folder that holds ``documents.parquet`` (and, where
it says so, ``labels.parquet`` or ``benchmark.parquet``) and works on whole tables and texts.
Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixflat.llm import decontaminate, fingerprints, language, line_dedup, near_dedup, packing, quality, repeats, token_counts, token_files, token_ids, whitening
from pixflat.llm.pieces import read_tokenizer
from pixflat.llm.staging import materialize
from pixflat.session import scratch_path

SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _remainder(divisor: int) -> Column:
    """A fixed fold of the documents: the checksum of the id's text modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: 85 % of their 3-word shingles agree."""
    return near_dedup.near_duplicates(_documents(spark, folder), words=3, percent=85)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    dictionaries = language.learn_dictionaries(docs.where(_remainder(5) != 0))
    found = language.classify_languages(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of ``labels``."""
    statistics = materialize(quality.add_statistics(_documents(spark, folder)), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_remainder(4) != 2)
    model = quality.fit(statistics.join(labels.select("doc_id", "quality"), "doc_id"), "quality")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    return quality.score(statistics, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as searchable token shards, read them back and give each document's
    place, number of ids and checksum."""
    path = scratch_path(spark, "token-shards")
    token_files.write_shards(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=1, path=path)
    return token_files.read_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, and where. Reads ``benchmark.parquet``."""
    return decontaminate.find_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    return token_counts.count_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, exactly or nearly."""
    return line_dedup.dedup_lines(_documents(spark, folder), counts=("n_lines", "n_removed"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from the next
    document, with their likeness to each other and to the next document's."""
    return fingerprints.compare_with_next(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    return repeats.remove_repeats(_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into token ids and decoded again: size and digests of both."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    decoded = token_ids.decode_documents(token_ids.encode_documents(_documents(spark, folder), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row of ``embeddings.parquet`` on its first 32 whitened components."""
    vectors = whitening.fixed_point(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding", 64, 1_000_000)
    model = whitening.fit_whitening(vectors)
    whitened = whitening.whiten(vectors, model)
    return whitened.select(
        "vec_id",
        "component",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, folder))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The same for any documents."""
    pieces = packing.cut_documents(docs, _tokenizer("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(materialize(digests, "pieces"), SEQUENCE_TOKENS)
