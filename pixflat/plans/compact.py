"""Merging the small files that repeated appends leave in the hour partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixflat import HOUR_KEYS
from pixflat.operators.members import bounded_broadcast
from pixflat.plans.repair import HOURS, OPEN_FILES, by_hour, of_hours
from pixflat.session import list_children, path_exists, remove_own, setting, touch
from pixflat.sinks.parquet import concurrent_writers, sink_overwrite_partitions

COMPACTED = f"{HOURS}, n_rows bigint, n_files bigint"
STAGED = "_compaction"  # readers of the table skip names that begin with an underscore
MAX_BUCKETS = 10_000


def _files(table: DataFrame) -> DataFrame:
    """Every data file with its hour and rows; the count comes from the files' footers."""
    return table.groupBy(*HOUR_KEYS, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))


def compact_hour_partitions(spark: SparkSession, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite each hour of the table at ``path`` that hasn't exactly one file for every
    started ``rows_per_file`` rows. Rows, columns and types stay the same.

    The rows of those hours are first copied aside, each with the number of its new file, which
    follows from its place in its old one: no sort is needed, and a large hour is written by
    many tasks. The copy is bucketed by new file, so that it can replace the hours without a
    shuffle. If the job is stopped while an hour is being
    replaced, the next run puts the hour back from the copy; run it before anything else is
    published there. Returns one row for each hour with its rows and files.
    """
    path = path.rstrip("/")
    restore_lost_hours(spark, path)
    table = spark.read.parquet(path)
    files = _files(table)

    def layout(rows: DataFrame) -> dict:
        return by_hour(rows, F.sum("n").alias("n_rows"), F.count("*").alias("n_files"))

    found = layout(files)
    scattered = {h for h, r in found.items() if r["n_files"] != -(-r["n_rows"] // rows_per_file)}
    if scattered:
        before = Window.partitionBy(*HOUR_KEYS).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        first_row = F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first")
        starts = bounded_broadcast(of_hours(files, scattered).select(F.col("file").alias("_file"), first_row))
        placed = table.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
        placed = of_hours(placed, scattered).join(starts, F.col("_path") == F.col("_file"))
        new_file = F.floor((F.col("_first") + F.col("_row")) / rows_per_file).alias("_new_file")
        new_files = sum(-(-found[h]["n_rows"] // rows_per_file) for h in scattered)
        rows = placed.select(*table.columns, new_file)
        replace_by_copy(rows, path, lambda copy: _replace_hours(copy, path, rows_per_file), min(new_files, MAX_BUCKETS))
        found = layout(_files(spark.read.parquet(path)))
    return spark.createDataFrame([(*h, r["n_rows"], r["n_files"]) for h, r in found.items()], COMPACTED)


def replace_by_copy(rows: DataFrame, path: str, put: Callable[[DataFrame], None], buckets: int = 0) -> None:
    """Write ``rows``, which may come from the table at ``path``, aside and have ``put`` replace
    the table's hours with the copy. :func:`restore_lost_hours` makes up for a stop meanwhile.
    With ``buckets``, the rows of each ``_new_file`` come to ``put`` in one partition."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    copy = f"{path}/{STAGED}/{run}"
    if buckets:
        _put_buckets(rows, copy, put, f"compaction_{run}", buckets)
    else:
        rows.write.parquet(f"{copy}/rows")
        touch(spark, f"{copy}/complete")
        put(spark.read.parquet(f"{copy}/rows"))
    touch(spark, f"{copy}/replaced")
    remove_own(spark, copy)


def _put_buckets(rows: DataFrame, copy: str, put: Callable[[DataFrame], None], table: str, buckets: int) -> None:
    """Only a catalog table knows its buckets, so the copy is one until it was read."""
    spark = rows.sparkSession
    try:
        with concurrent_writers(spark, OPEN_FILES):
            bucketed = rows.write.bucketBy(buckets, *HOUR_KEYS, "_new_file")
            bucketed.option("path", f"{copy}/rows").option("compression", "zstd").format("parquet").saveAsTable(table)
        touch(spark, f"{copy}/complete")
        with setting(spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"):
            put(spark.table(table))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # its files stay


def _replace_hours(copy: DataFrame, path: str, rows_per_file: int) -> None:
    # each new file's rows meet in one task; files that share a task are told apart by their size.
    # Buckets are only read as such with all their columns, hence the filter that every row passes
    rows = copy.where("_new_file >= 0").drop("_new_file")
    with concurrent_writers(rows.sparkSession, OPEN_FILES):
        sink_overwrite_partitions(rows, path, max_records_per_file=rows_per_file)


def restore_lost_hours(spark: SparkSession, path: str) -> None:
    """Put back the hours that a stopped run left without a folder. Hours are replaced one by one: the old folder goes, then the new one takes its
    place, so such an hour comes back from that run's copy."""
    for run in list_children(spark, f"{path}/{STAGED}"):
        copy = f"{path}/{STAGED}/{run}"
        if not path_exists(spark, f"{copy}/complete") or path_exists(spark, f"{copy}/replaced"):
            continue
        rows = spark.read.parquet(f"{copy}/rows")
        present = spark.read.schema(HOURS).parquet(path).select(*HOUR_KEYS).distinct()
        lost = rows.join(F.broadcast(present), list(HOUR_KEYS), "left_anti").select(*rows.columns)
        sink_overwrite_partitions(lost.drop("_new_file"), path)
        touch(spark, f"{copy}/replaced")
