"""Streaming jobs: running status counts, event de-duplication and incremental publish.

Each job reads raw events as they land (a file stream over the arrival folders, oldest
files first), keeps its progress in a checkpoint folder so a restart resumes after the
last committed micro-batch, and bounds its state with an event-time watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pixflat import HOUR_KEYS
from pixflat.functions.status import settlement_code
from pixflat.operators.rollup import hour_start
from pixflat.plans.wide_table import build_wide_table
from pixflat.session import setting
from pixflat.sinks.parquet import read_partitioned

EVENT_ID = ("cod_idef_trsf_spi", "cod_situ_trsf_spi", "dat_hor_evnt")
EVENT_INSTANT = "__event_instant"
PARTITIONS = "spark.sql.shuffle.partitions"


def event_instant(ts: str = "dat_hor_evnt") -> F.Column:
    """The zone-less event time read as a UTC instant (a zoned TIMESTAMP), which Spark's
    watermarks and windows require; independent of the session time zone."""
    c = F.col(ts)
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def raw_event_stream(
    spark: SparkSession, root: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw events landing below ``root`` as a stream; partition folders named in
    ``schema`` (e.g. ``year=/month=/day=``) become columns. New files are picked up oldest
    first, ``max_files_per_trigger`` at a time."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(root)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start the stream with two state partitions a core at most: each writes a file for every
    stateful step of every micro-batch, however few rows it holds. A restart keeps their number."""
    spark = SparkSession.active()
    partitions = min(int(spark.conf.get(PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with setting(spark, PARTITIONS, partitions):
        return w.start()


def stream_status_counts(
    events: DataFrame, sink: str, checkpoint: str, watermark: str = "4 days", available_now: bool = True
) -> StreamingQuery:
    """Running count of status events per event hour and settlement code.

    An hour window on the event time with a watermark, in update mode: each micro-batch
    emits the windows it changed with their running totals, and state of windows behind
    the watermark is dropped. Every micro-batch's updates go to their own folder
    (``batch_id=N``, overwritten on replay), so a restarted batch never counts twice;
    :func:`read_status_counts` keeps the newest total per window and code.
    """
    counts = (
        events.withColumn(EVENT_INSTANT, event_instant())
        .withWatermark(EVENT_INSTANT, watermark)
        .groupBy(
            F.window(EVENT_INSTANT, "1 hour").alias("w"),
            hour_start("dat_hor_evnt").alias("event_hour"),
            settlement_code("cod_situ_trsf_spi").alias("status_code"),
        )
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("event_hour", "status_code", "n_rows")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)


def read_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Final counts from :func:`stream_status_counts`' sink: per window and code, the
    total written by the newest micro-batch that updated it."""
    schema = "event_hour timestamp_ntz, status_code string, n_rows bigint, batch_id bigint"
    rows = read_partitioned(spark, sink, T.StructType.fromDDL(schema))
    latest = rows.groupBy("event_hour", "status_code").agg(F.max_by("n_rows", "batch_id").alias("n_rows"))
    return latest.select(F.col("event_hour").cast("timestamp_ntz").alias("event_hour"), "status_code", "n_rows")


def stream_dedupe_events(
    events: DataFrame, sink: str, checkpoint: str, watermark: str = "4 days", available_now: bool = True
) -> StreamingQuery:
    """Pass each distinct status event (id, status, event time; NULL status a value) once.

    The event time is part of the de-duplication key, so the watermark bounds the state:
    identities older than the watermark are forgotten. Output goes to a file sink whose
    commit log makes every micro-batch's files visible exactly once.
    """
    distinct = (
        events.withColumn(EVENT_INSTANT, event_instant())
        .withWatermark(EVENT_INSTANT, watermark)
        .dropDuplicates([*EVENT_ID, EVENT_INSTANT])
        .select(*EVENT_ID)
    )
    return _run(distinct.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, available_now)


def incremental_ingest(
    events: DataFrame,
    schema: T.StructType,
    members: DataFrame,
    home_code: str,
    partition: dict[str, int],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish the wide rows of newly landed raw rows only, appending to a folder owned by
    this stream. The member lookup is a static (size-checked, broadcast) side of a
    stream-static join; the file sink's commit log and the checkpoint make each input row
    count exactly once across stops, failures and restarts."""
    wide = build_wide_table(events, schema, members, home_code, partition)
    writer = wide.writeStream.outputMode("append").format("parquet").option("path", sink).partitionBy(*HOUR_KEYS)
    return _run(writer, checkpoint, available_now)


def unsettled_debits(events: DataFrame, minutes: int = 30, watermark: str = "4 days") -> DataFrame:
    """``cod_idef_trsf_spi, debited_at``: the debits that no credit of the same transfer
    followed within ``minutes`` (both ends included). For a stream or a whole table.

    On a stream, a debit waits until the watermark tells that no row can come in time any more.
    Debits and credits are forgotten by the same watermark, so the state holds a few days.
    """
    timed = events.select("cod_idef_trsf_spi", event_instant().alias(EVENT_INSTANT), settlement_code("cod_situ_trsf_spi").alias("code"))
    timed = timed.withWatermark(EVENT_INSTANT, watermark)

    def settled(code: str, name: str) -> DataFrame:
        found = timed.where(F.col("code") == code)
        return found.select(F.col("cod_idef_trsf_spi").alias(f"{name}_id"), F.col(EVENT_INSTANT).alias(f"{name}_at"))

    in_time = F.expr(f"credit_at >= debit_at AND credit_at <= debit_at + INTERVAL {int(minutes)} MINUTES")
    # a repeated credit settles nothing more, so only debits need to be distinct
    debits = settled("ACSC", "debit").dropDuplicates(["debit_id", "debit_at"])
    joined = debits.join(settled("ACCC", "credit"), (F.col("debit_id") == F.col("credit_id")) & in_time, "left")
    return joined.where(F.col("credit_id").isNull()).select(F.col("debit_id").alias("cod_idef_trsf_spi"), F.col("debit_at").alias("debited_at"))


UNSETTLED = "cod_idef_trsf_spi string, debited_at timestamp"


def stream_unsettled_debits(
    events: DataFrame, sink: str, checkpoint: str, minutes: int = 30, watermark: str = "4 days", available_now: bool = True
) -> StreamingQuery:
    """Report each unsettled debit once, as soon as no row in time can still come. Waiting debits
    and credits are kept in the checkpoint, so a restart goes on where the stream stopped."""
    late = unsettled_debits(events, minutes, watermark)
    return _run(late.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, available_now)


def read_unsettled_debits(spark: SparkSession, sink: str, landed: DataFrame, minutes: int = 30, waiting_days: int = 5) -> DataFrame:
    """All unsettled debits once a stream has ended: those it reported, and those that still
    waited, judged by the rows that have arrived. ``landed`` is the stream's input as a table;
    only its last ``waiting_days`` of events are read, which must exceed the watermark."""
    reported = read_partitioned(spark, sink, T.StructType.fromDDL(UNSETTLED))
    end = landed.agg(F.max("dat_hor_evnt")).head()[0]
    waiting = landed.where(F.col("dat_hor_evnt") >= F.lit(end).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(waiting_days))) if end else landed
    every = reported.union(unsettled_debits(waiting, minutes)).distinct()
    return every.select("cod_idef_trsf_spi", F.to_timestamp_ntz(F.date_format(F.to_utc_timestamp("debited_at", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("debited_at"))
