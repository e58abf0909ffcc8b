"""As-of joins: for each row, the version of something that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.operators.members import bounded_broadcast


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, time: str, valid_from: str, order: Sequence[str] = (), values: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with ``valid_from`` and ``values`` of the version of their ``key`` with the
    greatest ``valid_from`` at or before ``time``; all NULL if there is none yet.

    Of versions with the same time the greatest by the columns ``order`` counts, NULL lowest.
    Versions without a key or time are ignored. No row is added or lost.

    Each key's versions are gathered into one sorted list, so a row meets its key once, however
    many versions there are, and looks its own up in place. ``versions`` must have few for each
    key, as a registry has. The lists are broadcast if there are few enough keys; otherwise they
    are joined by shuffle, where adaptive execution splits the rows of a very common key.
    """
    ordered = [F.col(valid_from)] + [F.col(c).alias(f"_order_{i}") for i, c in enumerate(order)]
    version = F.struct(*ordered, *[F.col(c) for c in values if c != valid_from])
    known = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
    histories = known.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_set(version)).alias("_versions"))
    joined = rows.join(bounded_broadcast(histories), F.col(key) == F.col("_key"), "left")
    past = F.filter("_versions", lambda v: v[valid_from] <= F.col(time))
    found = joined.withColumn("_found", F.try_element_at(past, F.lit(-1)))
    return found.select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in (valid_from, *values)])
