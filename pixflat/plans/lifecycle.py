"""Per-transfer status history: latest status, lifecycle summary, stuck transfers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.functions.clock import ntz_literal
from pixflat.functions.status import settlement_code

ID = "cod_idef_trsf_spi"
STATUS = "cod_situ_trsf_spi"
EVENT_TS = "dat_hor_evnt"


def _latest() -> F.Column:
    """The latest event of a group: greatest time, then greatest status text (binary
    order = code-point order), NULL status lowest, as the max of a struct."""
    return F.max(F.struct(F.col(EVENT_TS).alias("ts"), F.col(STATUS).alias("status")))


def latest_status_per_transfer(events: DataFrame) -> DataFrame:
    """One row per transfer: its latest status event, settlement code and row count.
    One hash aggregate keyed by transfer id; arrival order plays no part."""
    g = events.groupBy(ID).agg(_latest().alias("l"), F.count(F.lit(1)).alias("n_rows"))
    return g.select(
        ID,
        F.col("l.status").alias(STATUS),
        settlement_code(F.col("l.status")).alias("nom_situ_trsf_pix"),
        F.col("l.ts").alias(EVENT_TS),
        "n_rows",
    )


def transfer_lifecycle(events: DataFrame) -> DataFrame:
    """One row per transfer: first and last event, distinct (status, time) events, which
    settlement codes occurred and one outcome (RJCT > ACCC > ACSC > PENDING)."""
    code = settlement_code(STATUS)
    g = events.select(ID, STATUS, EVENT_TS, code.alias("code")).groupBy(ID).agg(
        F.min(EVENT_TS).alias("first_event_at"),
        F.max(EVENT_TS).alias("last_event_at"),
        F.size(F.collect_set(F.struct(STATUS, EVENT_TS))).cast("bigint").alias("n_events"),
        F.bool_or(F.col("code") == "ACSC").alias("has_acsc"),
        F.bool_or(F.col("code") == "ACCC").alias("has_accc"),
        F.bool_or(F.col("code") == "RJCT").alias("has_rjct"),
    )
    outcome = (
        F.when(F.col("has_rjct"), "RJCT").when(F.col("has_accc"), "ACCC").when(F.col("has_acsc"), "ACSC").otherwise("PENDING")
    )
    return g.withColumn("outcome", outcome)


def stuck_transfers(events: DataFrame, as_of: datetime, min_age_hours: float = 24) -> DataFrame:
    """Transfers still PENDING whose last event is at least ``min_age_hours`` before
    ``as_of``, with their last status and hours waiting. Lifecycle and latest status come
    from one aggregate per transfer."""
    code = settlement_code(STATUS)
    g = events.select(ID, STATUS, EVENT_TS, code.alias("code")).groupBy(ID).agg(
        _latest().alias("l"),
        F.max(EVENT_TS).alias("last_event_at"),
        F.bool_or(F.col("code").isin("ACSC", "ACCC", "RJCT")).alias("settled"),
    )
    cutoff = ntz_literal(as_of)
    stuck = g.where(~F.col("settled") & (F.col("last_event_at") <= cutoff - F.make_dt_interval(secs=F.lit(min_age_hours * 3600.0))))
    return stuck.select(
        ID,
        F.col("l.status").alias("last_status"),
        "last_event_at",
        (F.timestamp_diff("MICROSECOND", F.col("last_event_at"), cutoff) / F.lit(3.6e9)).alias("hours_waiting"),
    )
