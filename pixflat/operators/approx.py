"""One-pass approximate reports with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_per_group(df: DataFrame, group_col: str, value_col: str, rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """HyperLogLog++ distinct count of non-NULL ``value_col`` per group, as a double.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well inside a 10%
    bound. Sketches merge map-side, so no value is shuffled.
    """
    rows = df.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull())
    return rows.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).cast("double").alias(name))


def quantiles_per_group(
    df: DataFrame, group_col: str, value_col: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """``n`` and approximate quantiles of ``value_col`` per group (Greenwald-Khanna
    sketches merged map-side); each answer is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.

    Sketches hold doubles, which round long decimals. A second aggregate therefore takes the
    group's value nearest to each estimate.
    """
    q = F.percentile_approx(value_col, list(probs.values()), accuracy)
    estimates = df.groupBy(F.col(group_col).alias("__group")).agg(F.count(F.lit(1)).alias("__n"), q.cast("array<double>").alias("__q"))
    same = F.col(group_col).eqNullSafe(F.col("__group"))

    def nearest(i: int) -> F.Column:
        return F.min_by(value_col, F.abs(F.col(value_col).cast("double") - F.col("__q")[i]))

    found = [nearest(i).alias(name) for i, name in enumerate(probs)]
    return df.join(estimates, same).groupBy(group_col).agg(F.first("__n").alias("n"), *found)


def heavy_hitters(df: DataFrame, key_col: str, min_share: float, support: float | None = None) -> DataFrame:
    """Keys holding at least ``min_share`` of all non-NULL rows, with their exact share.

    Pass one finds candidates with Spark's frequent-items sketch (no false negatives at
    ``support``, and at most about ``1/support`` candidates, so the list is bounded).
    Pass two buckets every row as its candidate key or "other" and counts the buckets in
    one aggregate, so the result has at most ``1/support + 1`` rows and no per-key shuffle
    of all distinct keys ever happens.
    """
    support = support or min_share / 2
    rows = df.select(key_col).where(F.col(key_col).isNotNull())
    cand = rows.stat.freqItems([key_col], support).collect()[0][0] or []
    bucket = F.when(F.col(key_col).isin(list(cand)), F.col(key_col)) if cand else F.lit(None).cast("string")
    counts = rows.groupBy(bucket.alias(key_col)).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    out = counts.select(key_col, share.alias("share"))
    return out.where(F.col(key_col).isNotNull() & (F.col("share") >= F.lit(min_share)))
