"""Written intermediate results, which also cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pixflat.session import scratch_path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which sets the size of salts."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
