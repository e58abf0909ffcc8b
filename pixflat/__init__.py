"""pixflat: Spark jobs that turn nested instant-payment status events into a flat,
hour-partitioned wide table, plus the reports, checks and sinks around it.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder built
from Spark's own expressions, so Catalyst sees one declarative plan per job.
"""

HOME_CODE = "47381926"
"""Participant code of the institution that runs the jobs (default for every job)."""

LAG_HOURS = 4
"""Hours between a run's clock and the arrival hour it publishes."""

HOUR_KEYS = ("year", "month", "day", "hour")
"""Partition columns of the published wide table."""

ARRIVAL_KEYS = ("year", "month", "day", "hour", "minute")
"""Arrival folder columns of the raw event table."""
