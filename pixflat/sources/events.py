"""Scans of the raw event layer, laid out as ``year=/month=/day=/hour=/minute=`` folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat.session import path_exists


def scan_parquet_recursive(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Every Parquet file below ``path`` at any depth, schema inferred from the files.

    Recursive lookup disables partition discovery, so folder names do not become columns.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("mergeSchema", str(merge_schema).lower())
        .parquet(path)
    )


def partition_folder(parts: dict[str, int]) -> str:
    """``year=Y/month=M/...`` with unpadded numbers, in the order given."""
    return "/".join(f"{k}={int(v)}" for k, v in parts.items())


def scan_time_partition(
    spark: SparkSession, root: str, parts: dict[str, int], schema: T.StructType | None = None
) -> DataFrame:
    """The rows of one time folder (hour or minute grain) below ``root``, keeping the
    partition columns. Only that folder is listed, never the whole table.

    A missing folder under an existing root is an empty input (when ``schema`` is given);
    a missing root is an error.
    """
    folder = f"{root.rstrip('/')}/{partition_folder(parts)}"
    if not path_exists(spark, root):
        raise FileNotFoundError(root)
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    if not path_exists(spark, folder):
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema)
    return reader.parquet(folder)


def rows_of_partition(events: DataFrame, parts: dict[str, int]) -> DataFrame:
    """Rows of ``events`` whose partition columns equal ``parts``. On a partitioned table
    this prunes folders; on flat files it is pushed to the Parquet reader as a filter."""
    cond = None
    for k, v in parts.items():
        c = F.col(k) == F.lit(int(v))
        cond = c if cond is None else cond & c
    return events.where(cond) if cond is not None else events


def scan_catalog_pruned(spark: SparkSession, table: str, parts: dict[str, int]) -> DataFrame:
    """A catalog table limited to one partition through partition pruning."""
    return rows_of_partition(spark.table(table), parts)
