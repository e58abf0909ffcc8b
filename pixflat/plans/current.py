"""The wide table in its current state: every transfer once, as its latest event left it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat.operators.reshape import CREDIT_POSITION, DEBIT_POSITION
from pixflat.plans.lifecycle import EVENT_TS, ID, STATUS
from pixflat.plans.wide_table import build_wide_table
from pixflat.sinks.parquet import sink_full_refresh

DAY_KEYS = ("year", "month", "day")
ARRIVAL = (*DAY_KEYS, "hour", "minute")


def current_events(events: DataFrame) -> DataFrame:
    """One event per transfer, with the columns of ``events``.

    Its status is that of the latest event, NULL included. Every other column, a struct as a
    whole, holds its latest non-NULL value, so an event that lacks a detail doesn't erase it.
    Later means a greater event time, then a greater status text (NULL lowest), then a later
    arrival.

    Events are shuffled as they are: an aggregate before the shuffle would sort whole input
    splits in memory, and its rows carry the order once for every column.
    """
    order = F.struct(EVENT_TS, STATUS, *ARRIVAL)

    def latest(column: str) -> F.Column:
        known = order if column == STATUS else F.when(F.col(f"`{column}`").isNotNull(), order)
        return F.max_by(F.col(f"`{column}`"), known).alias(column)

    latest_values = events.repartition(ID).groupBy(ID).agg(*[latest(c) for c in events.columns if c != ID])
    return latest_values.select(*[F.col(f"`{c}`") for c in events.columns])


def publish_current_transfers(events: DataFrame, schema: T.StructType, members: DataFrame, home_code: str, path: str) -> None:
    """Write every published column of each transfer's current event, one row per debit leg by
    credit leg with the legs' positions, in place of whatever ``path`` holds. Rows lie in the
    partition of their latest arrival's day."""
    positions = (DEBIT_POSITION, CREDIT_POSITION)
    wide = build_wide_table(current_events(events), schema, members, home_code, None, extra_columns=positions)
    sink_full_refresh(wide.hint("rebalance", *DAY_KEYS), path, DAY_KEYS)
