"""Backfill of the hourly publish over a range of arrival hours, resumable after stops.

Hours are processed in chunks (a day by default, split where the run month, and with it
the member list, changes). Each chunk is one job that builds the wide rows of all its
hours at once, every row keeping its own arrival hour as partition, and replaces exactly
those hour partitions (dynamic partition overwrite). Each hour's progress marker is written after
the chunk's commit, so a restart skips finished hours, whatever its chunk size, and
rerunning any hour gives the same table: the result never depends on where a previous run
stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat import HOUR_KEYS
from pixflat.plans.wide_table import build_wide_table
from pixflat.session import list_children, touch
from pixflat.sinks.parquet import sink_overwrite_partitions


def hour_chunks(
    first: datetime, last: datetime, lag_hours: int, hours_per_chunk: int = 24, done: Collection[str] = ()
) -> list[list[datetime]]:
    """Consecutive arrival hours that are not ``done``, grouped into chunks of at most
    ``hours_per_chunk`` that share one run month (the month of ``hour + lag``)."""
    chunks: list[list[datetime]] = []
    h = first.replace(minute=0, second=0, microsecond=0)
    cur: list[datetime] = []
    while h <= last:
        if hour_tag(h) in done:
            if cur:
                chunks.append(cur)
            cur = []
            h += timedelta(hours=1)
            continue
        month = (h + timedelta(hours=lag_hours)).strftime("%Y-%m")
        if cur and (len(cur) >= hours_per_chunk or (cur[0] + timedelta(hours=lag_hours)).strftime("%Y-%m") != month):
            chunks.append(cur)
            cur = []
        cur.append(h)
        h += timedelta(hours=1)
    if cur:
        chunks.append(cur)
    return chunks


def hour_tag(hour: datetime) -> str:
    """The name of an hour's progress marker."""
    return f"{hour:%Y%m%d%H}"


def _hours_filter(hours: list[datetime]) -> F.Column:
    first, last = hours[0], hours[-1]
    ts = F.make_timestamp_ntz("year", "month", "day", "hour", F.lit(0), F.lit(0))
    lo = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz")
    cond = ts.between(lo, hi)
    # equalities on the arrival columns let the scan prune folders and row groups
    if (first.year, first.month) == (last.year, last.month):
        cond = cond & (F.col("year") == first.year) & (F.col("month") == first.month)
        if first.day == last.day:
            cond = cond & (F.col("day") == first.day) & F.col("hour").between(first.hour, last.hour)
    return cond


def backfill_hour_range(
    spark: SparkSession,
    raw_events: DataFrame,
    schema: T.StructType,
    members_for_month: Callable[[datetime], DataFrame],
    output_path: str,
    progress_path: str,
    first_hour: datetime,
    last_hour: datetime,
    home_code: str,
    lag_hours: int = 4,
    hours_per_chunk: int = 24,
    stop_after_chunks: int | None = None,
) -> list[str]:
    """Publish every arrival hour from ``first_hour`` to ``last_hour`` into its own
    partition, replacing it. ``members_for_month`` gets the run time of a chunk's first
    hour and returns that run month's members. Returns the hours done in this call.
    ``stop_after_chunks`` ends the call early, as a stopped job would."""
    done: list[str] = []
    progress_path = progress_path.rstrip("/")
    finished = set(list_children(spark, progress_path))
    chunks = hour_chunks(first_hour, last_hour, lag_hours, hours_per_chunk, finished)
    for chunk in chunks[:stop_after_chunks]:
        rows = raw_events.where(_hours_filter(chunk))
        if not rows.isEmpty():
            members = members_for_month(chunk[0] + timedelta(hours=lag_hours))
            wide = build_wide_table(rows, schema, members, home_code, None)
            # tasks of even size: each sorts its rows by hour before it writes them
            sink_overwrite_partitions(wide.hint("rebalance", *HOUR_KEYS), output_path)
        for hour in chunk:
            touch(spark, f"{progress_path}/{hour_tag(hour)}")
            done.append(hour_tag(hour))
    return done
