"""Run-clock keys: the lagged output partition, the cache month and the minute predicate."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunClock:
    """Keys a run derives from its (zone-less) run time.

    The output partition is ``run_ts - lag``; the cache month and the minute predicate use
    ``run_ts`` itself, so for the first ``lag`` hours of a month the cache month is one month
    ahead of the partition.
    """

    run_ts: datetime
    lag_hours: int = 4

    @property
    def lagged(self) -> datetime:
        return self.run_ts - timedelta(hours=self.lag_hours)

    @property
    def partition(self) -> dict[str, int]:
        t = self.lagged
        return {"year": t.year, "month": t.month, "day": t.day, "hour": t.hour}

    @property
    def folder(self) -> str:
        p = self.partition
        return f"year={p['year']}/month={p['month']}/day={p['day']}/hour={p['hour']}"

    @property
    def cache_month(self) -> str:
        return self.run_ts.strftime("%Y-%m")

    @property
    def minute_predicate(self) -> dict[str, int]:
        t = self.run_ts
        return {"year": t.year, "month": t.month, "day": t.day, "hour": t.hour, "minute": t.minute}


def run_clock_columns(run_ts: Column | str, lag_hours: int = 4) -> list[Column]:
    """The same keys as :class:`RunClock`, as columns over a timestamp_ntz column."""
    ts = F.col(run_ts) if isinstance(run_ts, str) else run_ts
    lagged = ts - F.make_dt_interval(hours=F.lit(lag_hours))
    y, m, d, h = F.year(lagged), F.month(lagged), F.dayofmonth(lagged), F.hour(lagged)
    return [
        y.alias("year"),
        m.alias("month"),
        d.alias("day"),
        h.alias("hour"),
        F.format_string("year=%d/month=%d/day=%d/hour=%d", y, m, d, h).alias("folder"),
        F.date_format(ts, "yyyy-MM").alias("cache_month"),
        F.year(ts).alias("pred_year"),
        F.month(ts).alias("pred_month"),
        F.dayofmonth(ts).alias("pred_day"),
        F.hour(ts).alias("pred_hour"),
        F.minute(ts).alias("pred_minute"),
    ]


def ntz_literal(ts: datetime) -> Column:
    """A timestamp_ntz literal built from text, so no time zone ever shifts it."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
