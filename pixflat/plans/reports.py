"""Business reports over the raw events and the expanded leg pairs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pixflat.functions.status import settlement_code
from pixflat.operators.members import bounded_broadcast
from pixflat.operators.rollup import hour_start, rollup_by_transfer

ID = "cod_idef_trsf_spi"
STATUS = "cod_situ_trsf_spi"
EVENT_TS = "dat_hor_evnt"
AMOUNT = "txt_mens_trsf_spi.valor"
LEG_CODE = "meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro"
LEG_ACCOUNT = "meio_pagamento.dados.dados_conta.codigo_conta"
LEG_KEY = "meio_pagamento.dados.chave_dict"


def leg_values(side: str, path: str) -> F.Column:
    """array of one field over a leg list (``debitos`` or ``creditos``) of the raw message;
    extracting a single field lets the Parquet scan read only that nested column."""
    col = F.col(f"txt_mens_trsf_spi.{side}")
    for part in path.split("."):
        col = col.getField(part)
    return col


def leg_pairs(df: DataFrame, debit: dict[str, str], credit: dict[str, str], keep: list) -> DataFrame:
    """Debit-leg by credit-leg cross product of chosen leg fields (``max(1,d) x max(1,c)``
    rows per event, NULL fields for a missing side), next to the ``keep`` columns.

    Only the named leg fields are read and zipped before the two outer explodes, so the
    expansion carries a few columns rather than whole leg structs.
    """

    def zipped(side: str, fields: dict[str, str]) -> F.Column:
        if not fields:
            return F.lit(None)
        arrays = [leg_values(side, p).alias(n) for n, p in fields.items()]
        return F.arrays_zip(*arrays)

    out = df.select(*keep, zipped("debitos", debit).alias("__d"), zipped("creditos", credit).alias("__c"))
    out = out.select("*", F.explode_outer("__d").alias("__dl")).drop("__d")
    out = out.select("*", F.explode_outer("__c").alias("__cl")).drop("__c")
    cols = [c for c in out.columns if c not in ("__dl", "__cl")]
    return out.select(
        *cols,
        *[F.col("__dl").getField(n).alias(n) for n in debit],
        *[F.col("__cl").getField(n).alias(n) for n in credit],
    )


def credited_ids(events: DataFrame) -> DataFrame:
    """Distinct ids of transfers with any status settling on the credit side (ACCC)."""
    return events.where(settlement_code(STATUS) == F.lit("ACCC")).select(ID).distinct()


def only_credited(events: DataFrame) -> DataFrame:
    """Rows of transfers that were credited; a semi join on the transfer id that AQE turns
    into a broadcast when the credited-id set proves small at run time."""
    return events.join(credited_ids(events), ID, "left_semi")


def hourly_status_counts(events: DataFrame) -> DataFrame:
    """Per event hour and settlement code: distinct status events (id, status, time, NULL
    as a value) and distinct transfers."""
    rows = events.select(
        hour_start(EVENT_TS).alias("event_hour"), settlement_code(STATUS).alias("status_code"), ID, STATUS, EVENT_TS
    )
    per_id = rows.groupBy("event_hour", "status_code", ID).agg(
        F.size(F.collect_set(F.struct(STATUS, EVENT_TS))).alias("n")
    )
    return per_id.groupBy("event_hour", "status_code").agg(
        F.sum("n").cast("bigint").alias("n_events"), F.count(F.lit(1)).alias("n_transfers")
    )


def pair_scopes(conformed: DataFrame, members: DataFrame, home_code: str, keep: list) -> DataFrame:
    """Leg pairs reduced to the ``keep`` columns plus ``debit_code``, ``credit_code`` and
    the pair's scope (column ``txt_mens_trsf_spi_nom_tipo_oper_finn``), reading only the two
    leg codes instead of whole legs. Same rule as the wide table's enrichment."""
    from pixflat.functions.scope import classify_scope
    from pixflat.operators.members import flag_membership, member_lookup

    pairs = leg_pairs(conformed, {"debit_code": LEG_CODE}, {"credit_code": LEG_CODE}, keep)
    lookup = member_lookup(members)
    pairs = flag_membership(pairs, "debit_code", members, home_code, "debit_inside", lookup=lookup)
    pairs = flag_membership(pairs, "credit_code", members, home_code, "credit_inside", lookup=lookup)
    scope = classify_scope("debit_code", "credit_code", "debit_inside", "credit_inside")
    return pairs.withColumn("txt_mens_trsf_spi_nom_tipo_oper_finn", scope).drop("debit_inside", "credit_inside")


def scope_daily_volume(enriched_pairs: DataFrame) -> DataFrame:
    """Per transfer date and scope: distinct transfers and their amount counted once."""
    df = enriched_pairs.select(
        "dat_trsf_pix", F.col("txt_mens_trsf_spi_nom_tipo_oper_finn").alias("scope"), ID, "txt_mens_trsf_spi_valor"
    )
    return rollup_by_transfer(df, ["dat_trsf_pix", "scope"], ID, {"total_amount": "txt_mens_trsf_spi_valor"})


def participant_flow_matrix(conformed: DataFrame) -> DataFrame:
    """Per (payer participant, payee participant) of credited transfers' leg pairs:
    distinct transfers and amount. Codes are raw; NULL is its own group."""
    pairs = leg_pairs(
        only_credited(conformed.select(ID, STATUS, "txt_mens_trsf_spi")),
        {"debit_code": LEG_CODE},
        {"credit_code": LEG_CODE},
        [ID, F.col(AMOUNT).alias("amount")],
    )
    return rollup_by_transfer(pairs, ["debit_code", "credit_code"], ID, {"total_amount": "amount"})


def top_payees(conformed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` payee accounts with most credited transfers, ranked without ties
    (transfers descending, then account ascending). A distributed top-k: each partition
    keeps its best ``k`` before the final merge."""
    flat = conformed.select(ID, STATUS, F.col(AMOUNT).alias("amount"), leg_values("creditos", LEG_ACCOUNT).alias("accounts"))
    legs = only_credited(flat).select(ID, "amount", F.explode("accounts").alias("payee_account"))
    per_account = rollup_by_transfer(legs.where(F.col("payee_account").isNotNull()), ["payee_account"], ID, {"total_amount": "amount"})
    top = per_account.orderBy(F.col("n_transfers").desc(), F.col("payee_account").asc()).limit(k)
    # the ranking window sees at most k rows
    w = Window.orderBy(F.col("n_transfers").desc(), F.col("payee_account").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "payee_account", "n_transfers", "total_amount")


def payee_hourly_fan_in(events: DataFrame) -> DataFrame:
    """Per payee account and creation hour: distinct paying accounts and transfers.
    Distinct counts run as two-level aggregates keyed by the counted value, so one hot
    merchant does not land in one task."""
    created = hour_start("dat_hor_cria_trsf_finn_insn")
    payees = F.filter(leg_values("creditos", LEG_ACCOUNT), lambda a: a.isNotNull())
    payers = leg_values("debitos", LEG_ACCOUNT).alias("payers")
    # rows are filtered before the explodes, or the scan reads the whole message
    pairs = events.where(created.isNotNull()).select(ID, created.alias("created_hour"), payers, F.explode(payees).alias("payee_account"))
    pairs = pairs.select(ID, "created_hour", "payee_account", F.explode_outer("payers").alias("payer"))
    return pairs.groupBy("payee_account", "created_hour").agg(
        F.count_distinct("payer").alias("n_payers"), F.count_distinct(ID).alias("n_transfers")
    )


def rejection_reason_counts(conformed: DataFrame) -> DataFrame:
    """Per transfer date and rejection code of rejected events: distinct transfers."""
    rj = conformed.where(settlement_code(STATUS) == F.lit("RJCT")).select(
        "dat_trsf_pix", F.col("txt_mens_trsf_spi.transacao_error.codigo").alias("reason_code"), ID
    )
    return rj.groupBy("dat_trsf_pix", "reason_code").agg(F.count_distinct(ID).alias("n_transfers"))


def _micros_between(start: F.Column, end: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def refund_reconciliation(conformed: DataFrame) -> DataFrame:
    """Each refund matched to the transfer it returns, with amounts, the running refunded
    total of that original, whether it exceeds the original, and the delay in hours."""
    ref = (
        conformed.where(F.col("cod_idef_orig_trsf_finn_insn").isNotNull())
        .groupBy(F.col(ID).alias("refund_id"))
        .agg(
            F.max("cod_idef_orig_trsf_finn_insn").alias("original_id"),
            F.max("txt_mens_itgr_trsf_spi.dados_devolucao.valor").alias("refund_amount"),
            F.min("dat_hor_cria_trsf_finn_insn").alias("refund_created"),
        )
    )
    wanted = ref.select(F.col("original_id").alias(ID)).distinct()
    orig = (
        conformed.select(ID, F.col(AMOUNT).alias("amount"), "dat_hor_cria_trsf_finn_insn")
        .join(wanted, ID, "left_semi")
        .groupBy(F.col(ID).alias("o_id"))
        .agg(F.max("amount").alias("original_amount"), F.min("dat_hor_cria_trsf_finn_insn").alias("original_created"))
        .withColumn("found", F.lit(True))
    )
    total = F.sum("refund_amount").over(Window.partitionBy("original_id")).cast("decimal(28,2)")
    j = ref.withColumn("refunded_total", total).join(orig, F.col("original_id") == F.col("o_id"), "left")
    return j.select(
        "refund_id",
        "original_id",
        F.coalesce("found", F.lit(False)).alias("original_found"),
        F.col("refund_amount").cast("decimal(18,2)").alias("refund_amount"),
        F.col("original_amount").cast("decimal(18,2)").alias("original_amount"),
        "refunded_total",
        (F.col("refunded_total") > F.col("original_amount")).alias("exceeds"),
        (_micros_between(F.col("original_created"), F.col("refund_created")) / F.lit(3.6e9)).alias("hours_to_refund"),
    )


def orphan_refunds(conformed: DataFrame) -> DataFrame:
    """Refunds whose referenced original id is absent from the events (anti join)."""
    ref = conformed.where(F.col("cod_idef_orig_trsf_finn_insn").isNotNull()).groupBy(
        F.col(ID).alias("refund_id"), F.col("cod_idef_orig_trsf_finn_insn").alias("original_id")
    ).agg(F.min("dat_hor_cria_trsf_finn_insn").alias("refund_created"), F.count(F.lit(1)).alias("n_rows"))
    known = conformed.select(F.col(ID).alias("original_id")).distinct()
    return ref.join(known, "original_id", "left_anti").select("refund_id", "original_id", "refund_created", "n_rows")


def recurring_payment_series(conformed: DataFrame) -> DataFrame:
    """Per recurrence code: distinct transfers, first and last creation, amount once per
    transfer."""
    df = conformed.select(
        F.col("txt_mens_itgr_trsf_spi.dados_recorrencia.codigo_recorrencia").alias("codigo_recorrencia"),
        ID,
        F.col(AMOUNT).alias("amount"),
        F.col("dat_hor_cria_trsf_finn_insn").alias("created"),
    ).where(F.col("codigo_recorrencia").isNotNull())
    out = rollup_by_transfer(
        df,
        ["codigo_recorrencia"],
        ID,
        {"total_amount": "amount"},
        extra={
            "first_created": (F.min("created"), F.min),
            "last_created": (F.max("created"), F.max),
        },
    )
    return out.select("codigo_recorrencia", "n_transfers", "first_created", "last_created", "total_amount")


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per arrival hour: rows, rows that arrived more than an hour after their event, and
    the worst delay in minutes (arrival = start of the arrival minute)."""
    arrival = F.make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0))
    delay = _micros_between(F.col(EVENT_TS), arrival) / F.lit(6e7)
    df = events.select("year", "month", "day", "hour", delay.alias("delay"))
    return df.groupBy("year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > 60, 1)).alias("n_late"),
        F.max("delay").cast("double").alias("max_delay_minutes"),
    )


def leg_participants(events: DataFrame) -> DataFrame:
    """``cod_idef_trsf_spi, dat_hor_evnt, participant_code``: each institution on a leg of a
    transfer at the time of an event, once."""
    codes = F.flatten(F.array_compact(F.array(*[leg_values(side, LEG_CODE) for side in ("debitos", "creditos")])))
    legs = events.select(ID, EVENT_TS, F.explode(codes).alias("participant_code"))
    return legs.where(F.col("participant_code").isNotNull()).distinct()


def unknown_participants(events: DataFrame, registry_codes: DataFrame) -> DataFrame:
    """Leg participant codes (exact text) that the registry does not know, with leg and
    distinct transfer counts. The registry side is a size-checked broadcast."""
    codes = F.concat(
        F.coalesce(leg_values("debitos", LEG_CODE), F.array().cast("array<string>")),
        F.coalesce(leg_values("creditos", LEG_CODE), F.array().cast("array<string>")),
    )
    legs = events.select(ID, F.explode(codes).alias("participant_code")).where(F.col("participant_code").isNotNull())
    known = bounded_broadcast(registry_codes.select(F.col("code").alias("participant_code")).where("participant_code IS NOT NULL").distinct())
    unknown = legs.join(known, "participant_code", "left_anti")
    return unknown.groupBy("participant_code").agg(
        F.count(F.lit(1)).alias("n_legs"), F.count_distinct(ID).alias("n_transfers")
    )


def member_activity(conformed: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: distinct transfers and amounts on its debit and on its credit side;
    members without activity get zeros."""
    m = bounded_broadcast(members.select("member_code").distinct())

    def side(name: str) -> F.Column:
        codes = F.coalesce(leg_values(name, LEG_CODE), F.array().cast("array<string>"))
        return F.transform(codes, lambda code: F.struct(F.lit(name).alias("side"), code.alias("member_code")))

    legs = conformed.select(ID, F.col(AMOUNT).alias("amount"), F.explode(F.concat(side("debitos"), side("creditos"))).alias("leg"))
    legs = legs.select(ID, "amount", "leg.side", "leg.member_code").join(m, "member_code", "left_semi")
    per_side = rollup_by_transfer(legs, ["member_code", "side"], ID, {"amount_total": "amount"})

    def of(name: str, column: str) -> F.Column:
        return F.max(F.when(F.col("side") == name, F.col(column)))

    both = per_side.groupBy("member_code").agg(
        of("debitos", "n_transfers").alias("n_debit_transfers"),
        of("creditos", "n_transfers").alias("n_credit_transfers"),
        of("debitos", "amount_total").alias("debit_amount"),
        of("creditos", "amount_total").alias("credit_amount"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    out = members.select("member_code").distinct().join(both, "member_code", "left")
    return out.select(
        "member_code",
        F.coalesce("n_debit_transfers", F.lit(0)).cast("bigint").alias("n_debit_transfers"),
        F.coalesce("n_credit_transfers", F.lit(0)).cast("bigint").alias("n_credit_transfers"),
        F.coalesce("debit_amount", zero).alias("debit_amount"),
        F.coalesce("credit_amount", zero).alias("credit_amount"),
    )


CASH = "txt_mens_trsf_spi.dados_saque_troco"
"""Set on cash withdrawals and purchases with change."""


def withdrawal_agent_summary(cash_events: DataFrame) -> DataFrame:
    """Per cash agent participant and agent type of flattened events that have ``CASH`` set: distinct
    transfers, withdrawal and purchase amounts once per transfer."""
    s = CASH.replace(".", "_")
    df = cash_events.select(
        F.col(f"{s}_ispb_agente").alias("ispb_agente"),
        F.col(f"{s}_tipo_agente").alias("tipo_agente"),
        ID,
        F.col(f"{s}_valor_saque").alias("saque"),
        F.col(f"{s}_valor_compra").alias("compra"),
    )
    out = rollup_by_transfer(df, ["ispb_agente", "tipo_agente"], ID, {"total_withdrawal": "saque", "total_purchase": "compra"})
    return out.select("ispb_agente", "tipo_agente", "n_transfers", "total_withdrawal", "total_purchase")


def first_time(code: str) -> F.Column:
    """Earliest status event of a group that settles with ``code``."""
    return F.min(F.when(settlement_code(STATUS) == F.lit(code), F.col(EVENT_TS)))


def credit_delay_by_participant(events: DataFrame) -> DataFrame:
    """Per participant on a credit leg: transfers settled on both sides, and the median, 99th
    percentile and maximum of the seconds between the two settlements.

    Percentiles are delays that occurred. Transfers are counted by whole seconds first. Only the
    second that holds a percentile is then ordered more finely, so that no task orders all the
    delays of a participant with very many transfers.
    """
    times = events.groupBy(ID).agg(first_time("ACSC").alias("debited"), first_time("ACCC").alias("credited"))
    delay = (_micros_between(F.col("debited"), F.col("credited")) / F.lit(1e6)).alias("delay")
    delays = times.where("debited is not null and credited is not null").select(ID, delay)
    codes = events.select(ID, F.explode(leg_values("creditos", LEG_CODE)).alias("participant_code"))
    codes = codes.where(F.col("participant_code").isNotNull()).distinct()
    second = F.floor("delay").alias("second")
    counted = codes.join(delays, ID).groupBy("participant_code", second, "delay").agg(F.count(F.lit(1)).alias("n"))

    seconds = counted.groupBy("participant_code", "second").agg(F.sum("n").alias("n"), F.max("delay").alias("longest"))
    upto = Window.partitionBy("participant_code").orderBy("second")
    whole = Window.partitionBy("participant_code")
    seconds = seconds.select(
        "participant_code",
        "second",
        (F.sum("n").over(upto) - F.col("n")).alias("before"),
        F.sum("n").over(upto).alias("upto"),
        F.sum("n").over(whole).alias("n_transfers"),
        F.max("longest").over(whole).alias("max_seconds"),
    )
    percents = (50, 99)

    def reached(count: str, percent: int) -> F.Column:
        return F.col(count) * 100 >= F.col("n_transfers") * percent

    holds = reduce(or_, [reached("upto", p) & ~reached("before", p) for p in percents])
    finer = Window.partitionBy("participant_code", "second").orderBy("delay")
    ranked = counted.join(seconds.where(holds), ["participant_code", "second"])
    ranked = ranked.withColumn("upto", F.col("before") + F.sum("n").over(finer))

    def least(percent: int) -> F.Column:
        return F.min(F.when(reached("upto", percent), F.col("delay")))

    return ranked.groupBy("participant_code").agg(
        F.max("n_transfers").alias("n_transfers"),
        least(50).alias("median_seconds"),
        least(99).alias("p99_seconds"),
        F.max("max_seconds").alias("max_seconds"),
    )


def pass_through_accounts(events: DataFrame, minutes: int = 60) -> DataFrame:
    """Per account: credited transfers received, those followed by a later credited transfer
    from the same account within ``minutes``, and the shortest such time in seconds.

    Sent transfers are looked up in spans of ``minutes``, each in its own and the preceding
    one, so an account with very many transfers is spread over its spans.
    """
    times = events.groupBy(ID).agg(first_time("ACCC").alias("t")).where("t is not null")
    times = times.select(ID, F.unix_micros(F.col("t").cast("timestamp")).alias("t"))
    width = minutes * 60_000_000

    def legs(side: str) -> DataFrame:
        accounts = events.select(ID, F.explode(leg_values(side, LEG_ACCOUNT)).alias("account"))
        legs = accounts.where(F.col("account").isNotNull()).distinct().join(times, ID)
        return legs.withColumn("span", F.floor(F.col("t") / width))

    received = legs("creditos").select("account", "span", "t", F.lit(False).alias("sent"))
    sent = legs("debitos").select("account", F.explode(F.array(F.col("span"), F.col("span") - 1)).alias("span"), "t", F.lit(True).alias("sent"))
    later = Window.partitionBy("account", "span").orderBy("t").rangeBetween(1, width)
    after = F.min(F.when(F.col("sent"), F.col("t"))).over(later)
    found = received.union(sent).withColumn("wait", after - F.col("t")).where("not sent")
    per_account = found.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count("wait").alias("n_passed_on"),
        (F.min("wait") / F.lit(1e6)).alias("fastest_seconds"),
    )
    return per_account.where("n_passed_on > 0")
