"""Stored summaries of who paid in each hour, for distinct counts over any period.

A summary is a HyperLogLog sketch of some 4 KB, however many accounts paid. Sketches of the same
hour merge, and merging one twice changes nothing. So batches are only ever appended: rows
that arrive late add to their hour, and storing a batch again is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixflat.operators.rollup import hour_start

SKETCHES = "event_hour timestamp_ntz, payers binary"
PRECISION = 12  # 2^12 registers: a standard error of 1.6 %


def store_payer_sketches(events: DataFrame, accounts: Column, path: str) -> None:
    """Append one sketch for each event hour of ``events``; ``accounts`` is the array of paying
    accounts of an event. NULL accounts don't count."""
    payers = F.explode_outer(accounts).alias("account")
    legs = events.select(hour_start("dat_hor_evnt").alias("event_hour"), payers)
    legs.groupBy("event_hour").agg(F.hll_sketch_agg("account", PRECISION).alias("payers")).write.mode("append").parquet(path)


def distinct_payers(spark: SparkSession, path: str, hours: dict[str, int]) -> DataFrame:
    """For every stored hour, the estimated distinct payers of the periods that end with it:
    one column for each entry of ``hours`` (name -> length in hours).

    Hours are dealt into blocks as long as the longest period, each hour also to the following
    block, so that every period lies within one block and blocks are worked on apart.
    """
    stored = spark.read.schema(SKETCHES).parquet(path).groupBy("event_hour").agg(F.hll_union_agg("payers").alias("payers"))
    longest = max(hours.values())
    number = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_hour"))
    numbered = stored.withColumn("_hour", number).withColumn("_own", F.floor(F.col("_hour") / longest))
    dealt = numbered.withColumn("_block", F.explode(F.array(F.col("_own"), F.col("_own") + 1)))

    def estimate(length: int) -> Column:
        period = Window.partitionBy("_block").orderBy("_hour").rangeBetween(1 - length, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("payers").over(period)).cast("double")

    counted = dealt.select("event_hour", "_own", "_block", *[estimate(n).alias(name) for name, n in hours.items()])
    return counted.where("_own = _block").select("event_hour", *hours)
