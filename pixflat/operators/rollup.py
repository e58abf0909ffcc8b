"""Aggregation building blocks shared by the reports.

Amount columns repeat on every leg pair and on every status event of a transfer, so a
transfer's amount must be counted once per group. Reports therefore aggregate in two
steps: per (group, transfer) first, keeping the transfer's distinct amounts (a handful per
transfer, so the set is bounded), then per group. Both steps are hash aggregates with
map-side partial aggregation; the first is keyed by transfer id, so a hot group (one
merchant taking a tenth of all rows) is spread over many tasks before its final, tiny
merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def hour_start(ts: Column | str) -> Column:
    """A timestamp_ntz truncated to its hour, without any time-zone conversion."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def set_total(values: Column) -> Column:
    """Sum of an array of amounts as decimal(28,2) (0.00 for an empty array)."""
    zero = F.lit(0).cast(TOTAL_TYPE)
    return F.aggregate(values, zero, lambda acc, x: (acc + x).cast(TOTAL_TYPE))


def rollup_by_transfer(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str = "cod_idef_trsf_spi",
    amounts: dict[str, str] | None = None,
    extra: dict[str, tuple[Column, Column]] | None = None,
    count_name: str = "n_transfers",
) -> DataFrame:
    """Per group: distinct transfers and, for each ``amounts`` entry (output name ->
    amount column), the sum over the group's distinct (transfer, amount) pairs, NULL
    amounts skipped, 0.00 when there is none.

    ``extra`` maps an output name to a (per-transfer aggregate, per-group aggregate of
    that result) pair, e.g. earliest creation time. NULL group keys form their own groups.
    """
    amounts = amounts or {}
    extra = extra or {}
    per_id = [F.collect_set(F.col(src)).alias(f"__set_{name}") for name, src in amounts.items()]
    per_id += [first.alias(f"__x_{name}") for name, (first, _) in extra.items()]
    if not per_id:
        per_id = [F.count(F.lit(1)).alias("__n")]
    by_id = df.groupBy(*group_cols, id_col).agg(*per_id)
    final = [F.count(F.lit(1)).alias(count_name)]
    final += [
        F.coalesce(F.sum(set_total(F.col(f"__set_{name}"))), F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE).alias(name)
        for name in amounts
    ]
    final += [second(f"__x_{name}").alias(name) for name, (_, second) in extra.items()]
    return by_id.groupBy(*group_cols).agg(*final)
