"""Partitioned Parquet sinks of the wide table.

The partition keys are constant within one hourly run, so the batch is never repartitioned
by them (that would send every row to one task): each task writes its own rows to the one
hour folder, and ``max_records_per_file`` bounds file size instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat import HOUR_KEYS
from pixflat.session import path_exists, setting


def concurrent_writers(spark: SparkSession, folders: int) -> AbstractContextManager[None]:
    """Partitioned writes inside keep up to ``folders`` files open in each task. Otherwise a task
    first sorts its rows by folder, which takes many times the memory of the encoded files."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", folders)


def _writer(df: DataFrame, keys: Sequence[str], max_records_per_file: int | None):
    w = df.write.partitionBy(*keys).option("compression", "zstd")  # a quarter smaller than by default
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    return w


def sink_partitioned_append(
    df: DataFrame, path: str, keys: Sequence[str] = HOUR_KEYS, max_records_per_file: int | None = 5_000_000
) -> None:
    """Append ``df`` under ``key=value`` folders; earlier rows stay, so a rerun duplicates."""
    _writer(df, keys, max_records_per_file).mode("append").parquet(path)


def sink_overwrite_partitions(
    df: DataFrame, path: str, keys: Sequence[str] = HOUR_KEYS, max_records_per_file: int | None = 5_000_000
) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched and an
    empty batch changes nothing (dynamic partition overwrite)."""
    (
        _writer(df, keys, max_records_per_file)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def sink_full_refresh(
    df: DataFrame, path: str, keys: Sequence[str] = HOUR_KEYS, max_records_per_file: int | None = 5_000_000
) -> None:
    """Replace the whole table with ``df`` (static overwrite); an empty batch empties it."""
    (
        _writer(df, keys, max_records_per_file)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder with a known schema (partition columns included), so an
    empty or missing table reads as no rows rather than failing schema inference."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def sink_catalog_table(
    df: DataFrame, table: str, path: str, keys: Sequence[str] = HOUR_KEYS
) -> None:
    """Write partitioned Parquet and create or update catalog table ``table`` in one step.

    Columns new to an existing table are first added to its schema, so old rows read NULL
    in them; columns that the batch lacks are NULL in its rows. New partitions are registered
    by the write itself.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        existing = {f.name.lower() for f in spark.table(table).schema.fields}
        new = [f for f in df.schema.fields if f.name.lower() not in existing]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        given = {c.lower() for c in df.columns}
        absent = [f for f in spark.table(table).schema.fields if f.name.lower() not in given]
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
        df.write.mode("append").partitionBy(*keys).option("path", path).format("parquet").saveAsTable(table)
    else:
        df.write.mode("errorifexists").partitionBy(*keys).option("path", path).format("parquet").saveAsTable(table)


def declare_external_table(
    spark: SparkSession, table: str, path: str, schema: T.StructType, keys: Sequence[str] = HOUR_KEYS
) -> None:
    """Declare a partitioned external Parquet table over ``path`` without scanning it;
    partitions written outside the catalog stay invisible until recovered."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(keys)}) LOCATION '{path}'"
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder of ``table`` found on storage (idempotent)."""
    spark.catalog.recoverPartitions(table)


def add_partition(spark: SparkSession, table: str, parts: dict[str, int]) -> None:
    """Register one partition without listing the whole table (cheap for hourly runs)."""
    spec = ", ".join(f"{k}={int(v)}" for k, v in parts.items())
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec})")
