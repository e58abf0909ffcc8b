"""Where money goes after it arrives: payments between accounts, rings in which it returns to
its start, the accounts that most of it passes, and the way of money that was refunded as fraud.

All of these read credited transfers. A transfer's time is that of its first status event that
settles on the credit side; its payers and payees are the account codes on any of its legs.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pixflat.plans.reports import ID, LEG_ACCOUNT, first_time, leg_values

HOUR = 3_600_000_000
DAY = 24 * HOUR
"""Microseconds."""

ORIGINAL_ID = "cod_idef_orig_trsf_finn_insn"
FRAUD_REFUND = "txt_mens_trsf_spi.dados_med.id_fim_a_fim_med_devolucao_original"
"""Set on refunds that a fraud claim caused."""


def clock_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a zone-less timestamp, whatever the session's time zone."""
    seconds = F.unix_date(ts.cast("date")) * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def leg_accounts(events: DataFrame, side: str) -> DataFrame:
    """Transfer id and ``account``, once each, of the legs on one side."""
    accounts = F.array_distinct(F.filter(leg_values(side, LEG_ACCOUNT), lambda a: a.isNotNull()))
    return events.select(ID, F.explode(accounts).alias("account")).distinct()


def account_payments(events: DataFrame) -> DataFrame:
    """``payer, payee, t`` and the id of every credited transfer: each account that sends it
    with each other account that receives it."""
    times = events.groupBy(ID).agg(first_time("ACCC").alias("t")).where("t is not null")
    payers = leg_accounts(events, "debitos").withColumnRenamed("account", "payer")
    payees = leg_accounts(events, "creditos").withColumnRenamed("account", "payee")
    both = times.select(ID, clock_micros(F.col("t")).alias("t")).join(payers, ID).join(payees, ID)
    return both.where("payer != payee")


def _candidate_rings(links: DataFrame) -> DataFrame:
    """``span, ring`` of three or four accounts that pay one another in a circle within a span,
    if the times of the links leave room for an order in which the money came back.

    Every ring is found once, from its busiest account ``top``: two half circles over accounts
    that are less busy meet at the account opposite. So an account with very many partners is
    passed through only on behalf of still busier ones, and the half circles stay few.
    """
    ends = links.select("span", F.explode(F.array("payer", "payee")).alias("account"))
    busy = ends.groupBy("span", "account").agg(F.count(F.lit(1)).alias("n"))
    for end in ("payer", "payee"):
        place = busy.select("span", F.col("account").alias(end), F.struct("n", "account").alias(f"{end}_place"))
        links = links.join(place, ["span", end])
    links = links.select("span", F.col("payer_place").alias("a"), F.col("payee_place").alias("b"), F.struct("first", "last").alias("time"))
    links = links.checkpoint()

    def named(a: str, b: str, time: str) -> DataFrame:
        return links.select("span", F.col("a").alias(a), F.col("b").alias(b), F.col("time").alias(time))

    away = named("top", "u", "t1").where("u < top").join(named("u", "far", "t2"), ["span", "u"]).where("far < top")
    back = named("far", "w", "t3").join(named("w", "top", "t4").where("w < top"), ["span", "w"]).where("far < top")
    three = away.join(named("far", "top", "t3"), ["span", "far", "top"])
    four = away.join(back, ["span", "far", "top"]).where("u != w")

    def in_order(n: int) -> Column:
        """Payments in a circle go back in time once, where the last meets the first."""
        later = [F.col(f"t{i + 1}.first") < F.col(f"t{(i + 1) % n + 1}.last") for i in range(n)]
        return reduce(add, [x.cast("int") for x in later]) >= n - 1

    def ring(rows: DataFrame, *accounts: str) -> DataFrame:
        return rows.where(in_order(len(accounts))).select("span", F.array(*[f"{a}.account" for a in accounts]).alias("ring"))

    return ring(three, "top", "u", "far").union(ring(four, "top", "u", "far", "w"))


def payment_rings(payments: DataFrame, days: int = 7) -> DataFrame:
    """Rings of three or four accounts through which money returned to its start within ``days``,
    each payment later than the one before, with the shortest time from first to last payment.

    Payments are cut into overlapping spans of twice ``days``, so that each ring lies in one as a
    whole. Circles of links are found first, without regard to how often each link was used;
    only the payments of those circles are then put in order.
    """
    width = days * DAY
    period = F.floor(F.col("t") / width)
    spans = payments.select("payer", "payee", "t", F.explode(F.array(period, period - 1)).alias("span")).distinct()
    # money only returns over accounts that both pay and are paid
    paid = spans.select("span", F.col("payee").alias("payer")).distinct()
    paying = spans.select("span", F.col("payer").alias("payee")).distinct()
    spans = spans.join(paid, ["span", "payer"], "left_semi").join(paying, ["span", "payee"], "left_semi").checkpoint()
    links = spans.groupBy("span", "payer", "payee").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    rings = _candidate_rings(links)

    n = F.size("ring")
    sides = rings.select("span", "ring", F.posexplode("ring").alias("place", "payer"))
    sides = sides.withColumn("payee", F.get("ring", (F.col("place") + 1) % n))
    timed = sides.join(spans, ["span", "payer", "payee"])
    starts = timed.select("span", "ring", "place", "t", F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
    # ``begun``: the latest time at which a way that ends with this payment can have begun
    step = (F.col("place") - F.col("start") + n) % n
    steps = starts.withColumn("step", step).withColumn("begun", F.when(F.col("step") == 0, F.col("t")))
    earlier = Window.partitionBy("span", "ring", "start").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    for i in (1, 2, 3):
        before = F.max(F.when(F.col("step") == i - 1, F.col("begun"))).over(earlier)
        steps = steps.withColumn("begun", F.when(F.col("step") == i, before).otherwise(F.col("begun")))
    took = F.col("t") - F.col("begun")
    closed = steps.where((F.col("step") == n - 1) & (took <= width))

    smallest = F.array_position("ring", F.array_min("ring")).cast("int")
    turned = F.concat(F.slice("ring", smallest, n), F.slice("ring", F.lit(1), smallest - 1))
    fastest = closed.groupBy(turned.alias("ring")).agg((F.min(took) / F.lit(1e6)).alias("fastest_seconds"))
    return fastest.select(*[F.get("ring", F.lit(i)).alias(f"account_{i + 1}") for i in range(4)], "fastest_seconds")


def trace_fraud_funds(events: DataFrame, days: int = 7) -> DataFrame:
    """Transfers that were refunded as fraud, and those that passed the money on: a payer had
    received money of a traced transfer at most ``days`` before. ``hops`` counts the steps.

    Each round follows the transfers found in the round before. What an account received is
    first reduced to the first and last arrival of each hour. That is enough to tell exactly
    whether a payment followed in time, and an account with very many payments is spread over
    its hours.
    """
    per_transfer = events.groupBy(ID).agg(first_time("ACCC").alias("traced_at"), F.max(ORIGINAL_ID).alias("refunded"))
    times = per_transfer.where("traced_at is not null and refunded is null")
    times = times.select(ID, "traced_at", clock_micros(F.col("traced_at")).alias("t")).checkpoint()
    hour = F.floor(F.col("t") / HOUR).alias("hour")
    sent = leg_accounts(events, "debitos").join(times, ID).select(ID, "account", "t", hour).checkpoint()
    received = leg_accounts(events, "creditos").join(times, ID).select(ID, "account", "t", hour).checkpoint()
    paying_hours = sent.select("account", "hour").distinct().checkpoint()

    disputed = events.where(F.col(FRAUD_REFUND).isNotNull()).select(F.col(ORIGINAL_ID).alias(ID)).distinct()
    found = times.select(ID).join(disputed, ID, "left_semi").withColumn("hops", F.lit(0)).checkpoint()
    traced, hops = found, 0
    before = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    while not found.isEmpty():
        hops += 1
        arrivals = received.join(found, ID, "left_semi").groupBy("account", "hour").agg(F.min("t").alias("first"), F.max("t").alias("last"))
        reached = arrivals.select("account").distinct()
        hours = paying_hours.join(reached, "account", "left_semi").join(arrivals, ["account", "hour"], "full")
        hours = hours.select("account", "hour", "first", F.max("last").over(before).alias("previous"))
        in_time = (F.col("first") < F.col("t")) | (F.col("previous") >= F.col("t") - days * DAY)
        passed_on = sent.join(hours, ["account", "hour"]).where(in_time).select(ID).distinct()
        found = passed_on.join(traced, ID, "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        traced = traced.union(found)
    return traced.join(times, ID).select(ID, "traced_at", "hops")
