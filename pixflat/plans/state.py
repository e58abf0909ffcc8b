"""A keyed table of each transfer's current state, merged batch by batch.

Storage is merge-on-read: every applied batch (the raw rows of one arrival hour) becomes a
per-transfer delta - its latest event and its row count - in its own ``batch=`` partition,
and a marker under ``_applied/`` records that the batch's merge committed. Merging two
states is associative and commutative (keep the later event by time then status text, add
the counts), so reading folds the newest compacted base with the deltas applied after it,
and the table always equals the latest status over every row merged so far.

Each batch is committed whole: its delta partition is replaced by a dynamic-overwrite write
and only then marked, so a merge that failed is simply run again, while a batch already
marked is skipped and never counted twice. Appending a batch costs time proportional to the
batch, not to the table; :func:`compact_transfer_state` folds the deltas into a new base when
they pile up.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixflat.functions.status import settlement_code
from pixflat.session import list_children, read_text, touch

ID = "cod_idef_trsf_spi"
STATE_SCHEMA = "cod_idef_trsf_spi string, latest struct<ts:timestamp_ntz,status:string>, n_rows bigint"


def batch_key(hour: datetime) -> str:
    return hour.strftime("%Y%m%d%H")


def _delta(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch", ID).agg(
        F.max(F.struct(F.col("dat_hor_evnt").alias("ts"), F.col("cod_situ_trsf_spi").alias("status"))).alias("latest"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def merge_hour_batches(
    spark: SparkSession, root: str, events: DataFrame, hours: Iterable[datetime], hours_per_job: int = 24
) -> list[str]:
    """Merge the raw rows of each arrival hour in ``hours`` (in order) into the state at
    ``root``; returns the batches merged now. Batches already committed are skipped.
    Up to ``hours_per_job`` batches are written by one job, each into its own partition."""
    root = root.rstrip("/")
    applied = set(list_children(spark, f"{root}/_applied"))
    todo = [h for h in sorted(hours) if batch_key(h) not in applied]
    done: list[str] = []
    for i in range(0, len(todo), hours_per_job):
        chunk = todo[i : i + hours_per_job]
        keys = [batch_key(h) for h in chunk]
        batch = F.format_string("%04d%02d%02d%02d", "year", "month", "day", "hour")
        rows = events.where(F.col("year").isin(sorted({h.year for h in chunk})) & F.col("month").isin(sorted({h.month for h in chunk})))
        rows = rows.withColumn("batch", batch).where(F.col("batch").isin(keys))
        (
            _delta(rows)
            .hint("rebalance", "batch")  # a few files for each batch, by its size
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{root}/deltas")
        )
        for k in keys:
            touch(spark, f"{root}/_applied/{k}", k)
        done += keys
    return done


def _base(spark: SparkSession, root: str) -> tuple[DataFrame | None, set[str]]:
    version = read_text(spark, f"{root}/_base/current")
    if not version:
        return None, set()
    covered = set((read_text(spark, f"{root}/_base/{version}.batches") or "").split())
    return spark.read.schema(STATE_SCHEMA).parquet(f"{root}/base/{version}"), covered


def read_transfer_state(spark: SparkSession, root: str) -> DataFrame:
    """The current state: one row per transfer with its latest status event, settlement
    code and number of merged rows."""
    root = root.rstrip("/")
    applied = set(list_children(spark, f"{root}/_applied"))
    base, covered = _base(spark, root)
    pending = sorted(applied - covered)
    parts = [] if base is None else [base]
    if pending:
        d = spark.read.schema(STATE_SCHEMA + ", batch string").parquet(f"{root}/deltas")
        parts.append(d.where(F.col("batch").isin(pending)).select(ID, "latest", "n_rows"))
    if not parts:
        return spark.createDataFrame([], "cod_idef_trsf_spi string, cod_situ_trsf_spi string, nom_situ_trsf_pix string, dat_hor_evnt timestamp_ntz, n_rows bigint")
    allp = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    folded = allp.groupBy(ID).agg(F.max("latest").alias("latest"), F.sum("n_rows").cast("bigint").alias("n_rows"))
    return folded.select(
        ID,
        F.col("latest.status").alias("cod_situ_trsf_spi"),
        settlement_code(F.col("latest.status")).alias("nom_situ_trsf_pix"),
        F.col("latest.ts").alias("dat_hor_evnt"),
        "n_rows",
    )


def compact_transfer_state(spark: SparkSession, root: str) -> str:
    """Fold the base and every applied delta into a new base version and switch readers
    to it (the switch is one small marker write after the version is complete)."""
    root = root.rstrip("/")
    applied = sorted(set(list_children(spark, f"{root}/_applied")))
    state = read_transfer_state(spark, root).select(
        ID, F.struct(F.col("dat_hor_evnt").alias("ts"), F.col("cod_situ_trsf_spi").alias("status")).alias("latest"), "n_rows"
    )
    current = read_text(spark, f"{root}/_base/current")
    version = f"v{int(current[1:]) + 1 if current else 1}"
    state.write.mode("overwrite").parquet(f"{root}/base/{version}")
    touch(spark, f"{root}/_base/{version}.batches", " ".join(applied))
    touch(spark, f"{root}/_base/current", version)
    return version


def merged_deltas(spark: SparkSession, root: str) -> list[str]:
    """The delta folders that the current base covers. No reader needs them any more, so
    whoever looks after the storage can remove them."""
    root = root.rstrip("/")
    _, covered = _base(spark, root)
    return [f"{root}/deltas/{d}" for d in list_children(spark, f"{root}/deltas") if d.removeprefix("batch=") in covered]
