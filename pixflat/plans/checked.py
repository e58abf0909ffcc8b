"""Publishing only those hours of the wide table whose rows pass quality checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat import HOUR_KEYS
from pixflat.plans.repair import HOURS, Hour, by_hour, of_hours
from pixflat.plans.wide_table import build_wide_table, expected_rows
from pixflat.session import path_exists, remove_own
from pixflat.sinks.parquet import concurrent_writers, sink_overwrite_partitions

AMOUNT, SCOPE = "vlr_trsf_finn_insn", "nom_tipo_oper_finn"
JUDGED = f"{AMOUNT} string, {SCOPE} string, {HOURS}"
CHECKED = f"{HOURS}, n_rows bigint, n_no_amount bigint, n_no_scope bigint, published boolean"


def _measure(spark: SparkSession, path: str) -> dict[Hour, tuple[int, int, int]]:
    """Rows of each written hour, those without an amount and those without a scope."""
    if not path_exists(spark, path):
        return {}
    counts = [F.count("*").alias("n"), F.count_if(F.col(AMOUNT).isNull()).alias("a"), F.count_if(F.col(SCOPE).isNull()).alias("s")]
    return {h: (r["n"], r["a"], r["s"]) for h, r in by_hour(spark.read.schema(JUDGED).parquet(path), *counts).items()}


def publish_checked_hours(
    raw_events: DataFrame,
    schema: T.StructType,
    members: DataFrame,
    path: str,
    held: str,
    home_code: str,
    most_without_amount: float = 0.02,
    most_without_scope: float = 0.12,
) -> DataFrame:
    """Publish the arrival hours of ``raw_events`` to the wide table at ``path`` if at most these
    shares of their rows lack the amount and the scope. All other hours go to the folder
    ``held``, whole, where they can be looked into.

    Rows are written to a folder of this run first and judged as written; readers of the table
    never see them there. An hour then enters the table as one partition. Hours that the table
    or ``held`` already has with as many rows as their raw events give are left alone, so a
    second run changes nothing, and one that was stopped is simply run again. If rows arrive late
    and make an hour fail that was published before, consumers keep its earlier rows.

    Returns one row for each hour with raw events: its rows, those that lack either value, and
    whether it was ``published``.
    """
    spark = raw_events.sparkSession
    expected = {h: r["n"] for h, r in by_hour(raw_events, F.sum(expected_rows(raw_events)).alias("n")).items()}

    def settled(place: str) -> dict[Hour, tuple[int, int, int]]:
        return {h: counts for h, counts in _measure(spark, place).items() if expected.get(h) == counts[0]}

    passed, failed = settled(path), settled(held)
    new = expected.keys() - passed.keys() - failed.keys()
    if new:
        staged = f"{held.rstrip('/')}/_unchecked-{uuid.uuid4().hex}"
        wide = build_wide_table(of_hours(raw_events, new), schema, members, home_code, None)
        sink_overwrite_partitions(wide.hint("rebalance", *HOUR_KEYS), staged)
        written = _measure(spark, staged)
        good = {h for h, (n, a, s) in written.items() if a / n <= most_without_amount and s / n <= most_without_scope}
        rows = spark.read.parquet(staged)
        for place, hours, known in ((path, good, passed), (held, written.keys() - good, failed)):
            if hours:
                # each staged file holds one hour, so its rows go on without a shuffle or a sort
                with concurrent_writers(spark, len(hours)):
                    sink_overwrite_partitions(of_hours(rows, hours), place)
                known.update({h: written[h] for h in hours})
        remove_own(spark, staged)
    return spark.createDataFrame([(*h, *(passed.get(h) or failed[h]), h in passed) for h in expected], CHECKED)
