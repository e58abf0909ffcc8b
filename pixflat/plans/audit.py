"""Run audits: which arrival hours have input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat import HOUR_KEYS
from pixflat.functions.clock import ntz_literal


def hour_grid(spark, first_hour: datetime, last_hour: datetime) -> DataFrame:
    """One row per hour from ``first_hour`` to ``last_hour`` inclusive (``sequence`` of
    timestamps exploded; the range size is the number of hours, not the data size)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                ntz_literal(first_hour),
                ntz_literal(last_hour),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("h")
    ).select(
        F.year("h").alias("year"), F.month("h").alias("month"), F.dayofmonth("h").alias("day"), F.hour("h").alias("hour")
    )


def arrival_hour_presence(events: DataFrame, first_hour: datetime, last_hour: datetime) -> DataFrame:
    """Per hour of the range: rows that arrived in it and whether a run would have input.

    The counts are one partial aggregation over the arrival columns only; the hour grid
    (bounded by the range) is joined to them so empty hours appear with 0.
    """
    counts = events.groupBy(*HOUR_KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = hour_grid(events.sparkSession, first_hour, last_hour)
    out = grid.join(counts, list(HOUR_KEYS), "left").select(
        *HOUR_KEYS, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
    return out.withColumn("has_rows", F.col("n_rows") > 0)
