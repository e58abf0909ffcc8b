"""The money that institutions must hold ready during a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pixflat.operators.rollup import TOTAL_TYPE
from pixflat.plans.reports import AMOUNT, ID, LEG_CODE, first_time, leg_values


def settled_between_two(conformed: DataFrame) -> DataFrame:
    """``payer, payee, settled_at, amount`` of credited transfers that lead from exactly one
    institution to exactly one other."""
    sides = {"payer": leg_values("debitos", LEG_CODE), "payee": leg_values("creditos", LEG_CODE)}
    least = [F.min(F.array_min(codes)).alias(side) for side, codes in sides.items()]
    most = [F.max(F.array_max(codes)).alias(f"{side}_most") for side, codes in sides.items()]
    transfers = conformed.groupBy(ID).agg(first_time("ACCC").alias("settled_at"), F.max(AMOUNT).alias("amount"), *least, *most)
    known = transfers.where("settled_at is not null and amount is not null")
    return known.where("payer = payer_most and payee = payee_most and payer != payee").select("payer", "payee", "settled_at", "amount")


def intraday_liquidity(conformed: DataFrame) -> DataFrame:
    """Per institution and day: the amounts sent and received, the lowest position that payments
    so far left it in, and when it was first reached.

    Positions are summed up within each minute first and then over the minutes of the day, so
    that no task has to order all the payments of a large institution.
    """
    t = settled_between_two(conformed)
    # one pass over the transfers: each gives a row to either institution
    sides = F.explode(F.array(*[F.struct(F.col(side).alias("code"), F.lit(side == "payer").alias("sends")) for side in ("payer", "payee")]))
    moves = t.select(sides.alias("side"), "settled_at", "amount").select("side.*", "settled_at", "amount")

    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)

    sent, received = F.when(F.col("sends"), F.col("amount")), F.when(~F.col("sends"), F.col("amount"))
    instants = moves.groupBy("code", "settled_at").agg(total(sent).alias("sent"), total(received).alias("received"))
    at = F.col("settled_at")
    instants = instants.select("*", at.cast("date").alias("day"), (F.hour(at) * 60 + F.minute(at)).alias("minute"))

    moved = (F.col("received") - F.col("sent")).cast(TOTAL_TYPE)
    so_far = F.sum(moved).over(Window.partitionBy("code", "day", "minute").orderBy("settled_at")).cast(TOTAL_TYPE)
    minutes = instants.withColumn("position", so_far).groupBy("code", "day", "minute").agg(
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.min(F.struct("position", "settled_at")).alias("low"),
    )
    earlier = Window.partitionBy("code", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("received") - F.col("sent")).over(earlier), F.lit(0))
    low = F.struct((start + F.col("low.position")).cast(TOTAL_TYPE).alias("position"), F.col("low.settled_at").alias("at"))
    days = minutes.withColumn("low", low).groupBy("code", "day").agg(
        F.sum("sent").cast(TOTAL_TYPE).alias("sent_amount"),
        F.sum("received").cast(TOTAL_TYPE).alias("received_amount"),
        F.min("low").alias("low"),
    )
    short = F.col("low.position") < 0
    return days.select(
        F.col("code").alias("participant_code"),
        F.col("day").alias("settlement_date"),
        "sent_amount",
        "received_amount",
        F.when(short, F.col("low.position")).otherwise(F.lit(0)).cast(TOTAL_TYPE).alias("lowest_position"),
        F.when(short, F.col("low.at")).alias("lowest_at"),
    )
