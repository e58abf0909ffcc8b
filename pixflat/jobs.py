"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding ``transfer_events``,
``participant_registry``, ``member_snapshots`` and ``catalog_columns`` (as
``<name>.parquet``), runs one job with its standard parameters and returns the result as
a lazy DataFrame. Jobs that write (sinks, hourly runs) write below the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat import HOME_CODE, LAG_HOURS
from pixflat.functions.clock import RunClock, run_clock_columns
from pixflat.functions.status import settlement_code
from pixflat.operators import approx as AP
from pixflat.operators import conform as CF
from pixflat.operators import contract as CT
from pixflat.operators import enrich as E
from pixflat.operators import graph as GR
from pixflat.operators import members as MB
from pixflat.operators import pseudonyms as PS
from pixflat.operators import reshape as R
from pixflat.plans import backfill as BF
from pixflat.plans import current as CU
from pixflat.plans import checked as CH
from pixflat.plans import flows as FL
from pixflat.plans import lifecycle as LC
from pixflat.plans import liquidity as LQ
from pixflat.plans import members as M
from pixflat.plans import payer_sketches as HS
from pixflat.plans import quality as Q
from pixflat.plans import reports as RP
from pixflat.plans import state as ST
from pixflat.plans import wide_table as W
from pixflat.session import list_children, path_exists, scratch_path
from pixflat.sinks import parquet as SK
from pixflat.sinks import snapshot as SN
from pixflat.sources import snapshots as S
from pixflat.sources.events import rows_of_partition
from pixflat.sources.tables import TableFolder

log = logging.getLogger(__name__)

RUN_TS = datetime(2024, 1, 11, 14, 15)
"""Standard run time of the single-run jobs (publishes arrival hour 2024-01-11 10h)."""


def _pairs(t: TableFolder) -> DataFrame:
    return W.conformed_pairs(t.events, t.event_schema, HOME_CODE)


def _enriched(t: TableFolder) -> DataFrame:
    members = MB.filter_active_members(t.registry, HOME_CODE)
    return E.enrich_transfers(_pairs(t), members, HOME_CODE)


def _stamped(t: TableFolder) -> DataFrame:
    return E.stamp_partitions(_enriched(t), RunClock(RUN_TS, LAG_HOURS).partition)


# ---------------------------------------------------------------- wide table stages


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """The raw events with every column, at any depth, cast to its declared type."""
    t = TableFolder(spark, folder)
    return CF.conform_types(t.events, t.event_schema)


def add_constant(spark: SparkSession, folder: str) -> DataFrame:
    """The raw events with the home institution's code as settling participant."""
    rows = CT.add_constant(TableFolder(spark, folder).events, CT.CONSTANT_COLUMN, HOME_CODE)
    return rows.select("cod_idef_trsf_spi", "dat_hor_evnt", CT.CONSTANT_COLUMN)


def stamp_partitions(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The raw events with the output hour of one run in place of their arrival hour."""
    rows = E.stamp_partitions(TableFolder(spark, folder).events, RunClock(run_ts, LAG_HOURS).partition)
    return rows.select("cod_idef_trsf_spi", "dat_hor_evnt", "year", "month", "day", "hour", "minute")


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed events with every struct leaf lifted to a top-level column."""
    t = TableFolder(spark, folder)
    return CF.conform_flat(t.events, t.event_schema)


def explode_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened events with the debit-leg list replaced by one row per leg."""
    return R.explode_keep_empty(flatten_structs(spark, folder), R.DEBITS)


def expand_leg_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per debit leg by credit leg of every event, leg fields flattened."""
    return _pairs(TableFolder(spark, folder))


def classify_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Scope of every pair row from both participant codes."""
    out = _enriched(TableFolder(spark, folder))
    return out.select(
        "cod_idef_trsf_spi",
        F.col(E.DEBIT_CODE).alias("debit_code"),
        F.col(E.CREDIT_CODE).alias("credit_code"),
        F.col(E.SCOPE).alias("scope"),
    )


def pick_transferred_account(spark: SparkSession, folder: str) -> DataFrame:
    """Transferred-account choice of every pair row."""
    out = _enriched(TableFolder(spark, folder))
    return out.select(
        "cod_idef_trsf_spi",
        F.col(E.SCOPE).alias("scope"),
        F.col(E.CREDIT_TRANSFERRED).alias("credit_value"),
        F.col(E.DEBIT_TRANSFERRED).alias("debit_value"),
        F.col(E.TRANSFERRED).alias("ind_cont_trnd"),
    )


def status_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement code of every raw event's status."""
    ev = TableFolder(spark, folder).events
    return ev.select(
        "cod_idef_trsf_spi", "cod_situ_trsf_spi", settlement_code("cod_situ_trsf_spi").alias("nom_situ_trsf_pix")
    )


def enrich_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Pair rows with scope, transferred account and settlement code."""
    out = _enriched(TableFolder(spark, folder))
    return out.select(
        "cod_idef_trsf_spi", "cod_situ_trsf_spi", "dat_trsf_pix", "txt_mens_trsf_spi_valor", E.SCOPE, E.TRANSFERRED, E.SETTLEMENT
    )


def rename_by_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched pair rows renamed to the published names (both targets of a reused source)."""
    return CT.rename_by_mapping(_stamped(TableFolder(spark, folder)), CT.WIDE_MAPPING, fan_out=True)


def select_present(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed pair rows cut to the published columns, in published order."""
    return CT.select_present(rename_by_mapping(spark, folder), CT.WIDE_MAPPING, CT.WIDE_PASSTHROUGH)


def amount_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Published rows with the transfer amount as text."""
    return CT.amount_to_string(select_present(spark, folder))


def build_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw event turned into published wide rows (members from the registry)."""
    t = TableFolder(spark, folder)
    members = MB.filter_active_members(t.registry, HOME_CODE)
    return W.build_wide_table(t.events, t.event_schema, members, HOME_CODE, RunClock(RUN_TS, LAG_HOURS).partition)


def current_transfer_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table in its current state, written and read back: each transfer once."""
    t = TableFolder(spark, folder)
    out = scratch_path(spark, "current")
    CU.publish_current_transfers(t.events, t.event_schema, MB.filter_active_members(t.registry, HOME_CODE), HOME_CODE, out)
    return _written_rows(spark, out).select(
        "cod_idef_trsf_spi", R.DEBIT_POSITION, R.CREDIT_POSITION, "nom_situ_trsf_pix", "nom_tipo_oper_finn", "ind_cont_trnd",
        "vlr_trsf_finn_insn", "dat_trsf_pix", "cod_pati_spi_emio", "num_unic_cont_emio", "cod_pati_spi_favo", "num_unic_cont_favo",
    )


def pseudonymised_wide_table(spark: SparkSession, folder: str, secret: str = "k1") -> DataFrame:
    """A copy of the wide table for analysts, written apart: people and accounts as tokens."""
    out = scratch_path(spark, "pseudonymised")
    SK.sink_full_refresh(PS.pseudonymise(build_wide_table(spark, folder), secret), out)
    return _written_rows(spark, out).select(
        "cod_idef_trsf_spi", *PS.TAX_IDS, "num_unic_cont_emio", "num_unic_cont_favo", "cod_chav_dict", "vlr_trsf_finn_insn"
    )


def run_clock_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Clock keys for every distinct event instant taken as a run time."""
    ev = TableFolder(spark, folder).events
    runs = ev.select(F.col("dat_hor_evnt").alias("run_ts")).distinct()
    return runs.select("run_ts", *run_clock_columns("run_ts", LAG_HOURS))


def preview_rows(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The first ``n`` raw events in a repeatable order (a top-n, not a full sort)."""
    ev = TableFolder(spark, folder).events
    cols = ["cod_idef_trsf_spi", "cod_situ_trsf_spi", "dat_hor_evnt", "year", "month", "day", "hour", "minute"]
    order = [F.col(c).asc_nulls_first() for c in cols]
    return ev.select(*cols).orderBy(*order).limit(n)


# ---------------------------------------------------------------- members and snapshots


def scan_typed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Registry items with their type tags removed."""
    return MB.scan_typed_items(TableFolder(spark, folder).registry)


def filter_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """The home institution's active members."""
    return MB.filter_active_members(TableFolder(spark, folder).registry, HOME_CODE)


def collect_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """The member codes folded into one JSON array text."""
    return MB.collect_json_array(filter_active_members(spark, folder))


def scan_json_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Cached monthly snapshots expanded to one row per member code."""
    return S.scan_json_snapshot(TableFolder(spark, folder).snapshots)


def snapshot_health(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and usability check of every cached snapshot row."""
    return S.snapshot_health(TableFolder(spark, folder).snapshots)


def sink_json_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write January's member list as a one-row JSON snapshot and read it back."""
    store = scratch_path(spark, "snapshots")
    written = SN.sink_json_snapshot(filter_active_members(spark, folder), store, "2024-01")
    return spark.read.schema("ispb_participante string").json(written)


def monthly_snapshot_cache(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Members for the run's month through the snapshot cache."""
    t = TableFolder(spark, folder)
    store = scratch_path(spark, "snapshots")
    snaps = t.snapshots.select("cache_month", "ispb_participante", "dat_hor_grav")
    return M.monthly_snapshot_cache(snaps, t.registry, run_ts, HOME_CODE, store).members.select("member_code")


def member_list_changes(spark: SparkSession, folder: str, month: str = "2024-01") -> DataFrame:
    """January's cached member list against the registry's current members."""
    t = TableFolder(spark, folder)
    snap = S.scan_json_snapshot(t.snapshots).where(F.col("cache_month") == month)
    return M.member_list_changes(snap, MB.filter_active_members(t.registry, HOME_CODE))


# ---------------------------------------------------------------- hourly runs and sinks


def _hour_events(t: TableFolder, run_ts: datetime) -> DataFrame:
    return rows_of_partition(t.events, RunClock(run_ts, LAG_HOURS).partition)


def _members_for(t: TableFolder, run_ts: datetime, store: str) -> DataFrame:
    snaps = t.snapshots.select("cache_month", "ispb_participante", "dat_hor_grav")
    return M.monthly_snapshot_cache(snaps, t.registry, run_ts, HOME_CODE, store).members


def _publish(spark: SparkSession, t: TableFolder, run_ts: datetime, out: str, store: str, **kw) -> W.PublishReport:
    return W.publish_wide_table(
        spark, _hour_events(t, run_ts), t.event_schema, _members_for(t, run_ts, store), out, run_ts, HOME_CODE, LAG_HOURS, **kw
    )


def _written_rows(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """The wide rows a sink folder holds (its files' own schema), or none if nothing was
    ever written there."""
    if path_exists(spark, path) and any(not c.startswith(("_", ".")) for c in list_children(spark, path)):
        return spark.read.parquet(path)
    return spark.createDataFrame([], "cod_idef_trsf_spi string, year int, month int, day int, hour int" + extra)


def publish_wide_table(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """One hourly run into a fresh catalog table; returns, read by table name, the rows per
    transfer and hour it added."""
    t = TableFolder(spark, folder)
    out, table = scratch_path(spark, "wide"), _table_name("wide_table")
    report = _publish(spark, t, run_ts, out, scratch_path(spark, "snapshots"), table=table)
    if not report.written:
        return _written_rows(spark, out)
    return W.rows_per_transfer_hour(spark.table(table))


def stage_row_counts(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Rows read, enriched, projected and written by one hourly run, counted during the write."""
    t = TableFolder(spark, folder)
    report = _publish(spark, t, run_ts, scratch_path(spark, "wide"), scratch_path(spark, "snapshots"))
    rows = [(k, int(report.stage_rows.get(k, 0))) for k in ("read", "enriched", "projected", "written")]
    return spark.createDataFrame(rows, "stage string, n_rows bigint")


def sink_partitioned_append(spark: SparkSession, folder: str) -> DataFrame:
    """The wide rows of arrival hour 2024-01-10 06h appended twice to a fresh folder."""
    t = TableFolder(spark, folder)
    run_ts = datetime(2024, 1, 10, 10, 0)
    members = MB.filter_active_members(t.registry, HOME_CODE)
    wide = W.build_wide_table(_hour_events(t, run_ts), t.event_schema, members, HOME_CODE, RunClock(run_ts, LAG_HOURS).partition)
    out = scratch_path(spark, "wide")
    SK.sink_partitioned_append(wide, out)
    SK.sink_partitioned_append(wide, out)
    return W.rows_per_transfer_hour(_written_rows(spark, out))


def skip_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour of January 2024, whether an hourly run has input rows."""
    from pixflat.plans.audit import arrival_hour_presence

    return arrival_hour_presence(TableFolder(spark, folder).events, datetime(2024, 1, 1, 0), datetime(2024, 1, 31, 23))



# ---------------------------------------------------------------- reports


def _conformed(t: TableFolder) -> DataFrame:
    """The events with declared types, for reports that read single leaves of the messages."""
    return CF.conform_types(t.events, t.event_schema, null_structs=False)


def hourly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct status events and transfers per event hour and settlement code."""
    return RP.hourly_status_counts(TableFolder(spark, folder).events)


def scope_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and amounts per transfer date and scope."""
    t = TableFolder(spark, folder)
    keep = [RP.ID, "dat_trsf_pix", F.col(RP.AMOUNT).alias("txt_mens_trsf_spi_valor")]
    pairs = RP.pair_scopes(_conformed(t), MB.filter_active_members(t.registry, HOME_CODE), HOME_CODE, keep)
    return RP.scope_daily_volume(pairs)


def participant_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Credited transfers and amounts per payer and payee participant."""
    return RP.participant_flow_matrix(_conformed(TableFolder(spark, folder)))


def top_payees(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred payee accounts with most credited transfers."""
    return RP.top_payees(_conformed(TableFolder(spark, folder)), 100)


def payee_hourly_fan_in(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payers and transfers per payee account and creation hour."""
    t = TableFolder(spark, folder)
    created = T.StructType([t.event_schema["dat_hor_cria_trsf_finn_insn"]])
    return RP.payee_hourly_fan_in(CF.conform_types(t.events, created))


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected transfers per transfer date and rejection code."""
    return RP.rejection_reason_counts(_conformed(TableFolder(spark, folder)))


def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each refund against its original transfer."""
    return RP.refund_reconciliation(_conformed(TableFolder(spark, folder)))


def orphan_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds whose original transfer is absent."""
    return RP.orphan_refunds(_conformed(TableFolder(spark, folder)))


def recurring_payment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of each recurring-payment series."""
    return RP.recurring_payment_series(_conformed(TableFolder(spark, folder)))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows and worst delay per arrival hour."""
    return RP.late_arrival_report(TableFolder(spark, folder).events)


def unknown_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Leg participant codes the registry does not know."""
    t = TableFolder(spark, folder)
    codes = MB.scan_typed_items(t.registry).select(F.col("cod_pati_spi").alias("code"))
    return RP.unknown_participants(t.events, codes)


def member_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's sent and received transfers and amounts."""
    t = TableFolder(spark, folder)
    return RP.member_activity(_conformed(t), MB.filter_active_members(t.registry, HOME_CODE))


def credit_delay_by_participant(spark: SparkSession, folder: str) -> DataFrame:
    """How long transfers take from debit-side to credit-side settlement, per payee participant."""
    return RP.credit_delay_by_participant(TableFolder(spark, folder).events)


def pass_through_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that send money on within an hour of receiving it."""
    return RP.pass_through_accounts(TableFolder(spark, folder).events)


def withdrawal_agent_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cash withdrawal and change transfers per cash agent and agent type."""
    t = TableFolder(spark, folder)
    cash = t.events.where(F.col(RP.CASH).isNotNull())
    return RP.withdrawal_agent_summary(CF.conform_flat(cash, t.event_schema))


def latest_status_per_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent status event of every transfer."""
    return LC.latest_status_per_transfer(TableFolder(spark, folder).events)


def transfer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Status history summary and outcome of every transfer."""
    return LC.transfer_lifecycle(TableFolder(spark, folder).events)


def stuck_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers pending and silent for a day at the end of January 2024."""
    return LC.stuck_transfers(TableFolder(spark, folder).events, datetime(2024, 1, 31, 23, 59, 59), 24)


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Participant codes with repeated or conflicting registry items."""
    return Q.registry_conflicts(TableFolder(spark, folder).registry)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against actual schema of the raw events, leaf by leaf."""
    t = TableFolder(spark, folder)
    return Q.schema_drift_report(spark, t.events.schema, t.event_schema)


def cast_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Values that fail to convert, per leaf whose declared type differs from the file's."""
    t = TableFolder(spark, folder)
    return Q.cast_failure_counts(t.events, t.event_schema)


def validate_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Required-field check of every raw row; valid and invalid rows are routed to their
    folders and the per-row reasons returned."""
    t = TableFolder(spark, folder)
    checked = Q.validate_raw_events(t.events, t.event_schema)
    routed = scratch_path(spark, "validated")
    counts = Q.route_validated(checked, routed)
    log.info("raw events: %(valid)d valid, %(invalid)d invalid", counts)
    return spark.read.schema(checked.schema).parquet(routed).select(
        "cod_idef_trsf_spi", "cod_situ_trsf_spi", "dat_hor_evnt", "year", "month", "day", "hour", "minute", "reasons"
    )


def distinct_payers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paying accounts per transfer date."""
    c = _conformed(TableFolder(spark, folder))
    legs = c.select("dat_trsf_pix", F.explode(RP.leg_values("debitos", RP.LEG_ACCOUNT)).alias("account"))
    return AP.distinct_per_group(legs, "dat_trsf_pix", "account", 0.01, "payers_estimate")


def hourly_payer_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct paying accounts of the day and the week up to each hour, estimated from stored
    hourly sketches alone."""
    path = scratch_path(spark, "payer-sketches")
    HS.store_payer_sketches(TableFolder(spark, folder).events, RP.leg_values("debitos", RP.LEG_ACCOUNT), path)
    return HS.distinct_payers(spark, path, {"payers_24h": 24, "payers_7d": 168})


def amount_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of transfer amounts per channel."""
    c = _conformed(TableFolder(spark, folder))
    pairs = c.select(
        F.col("txt_mens_trsf_spi.codigo_canal").alias("codigo_canal"), "cod_idef_trsf_spi", F.col(RP.AMOUNT).alias("amount")
    ).where(F.col("amount").isNotNull()).distinct()
    q = AP.quantiles_per_group(pairs, "codigo_canal", "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("codigo_canal", F.col("n").alias("n_transfers"), "p50", "p90", "p99")


def payee_key_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Payment keys receiving at least 1% of all credit legs, with their share."""
    ev = TableFolder(spark, folder).events
    keys = ev.select(F.explode(RP.leg_values("creditos", RP.LEG_KEY)).alias("chave_dict"))
    hh = AP.heavy_hitters(keys, "chave_dict", 0.01)
    return hh.select("chave_dict", F.col("share").alias("est_share"))


def account_flow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked by credited transfers grouped into connected components."""
    c = _conformed(TableFolder(spark, folder))
    pairs = RP.leg_pairs(
        RP.only_credited(c.select(RP.ID, RP.STATUS, "txt_mens_trsf_spi")),
        {"payer": RP.LEG_ACCOUNT},
        {"payee": RP.LEG_ACCOUNT},
        [RP.ID],
    )
    comp = GR.connected_components(pairs, "payer", "payee")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("account"), F.col("component").alias("component_id"), "component_size"
    )


def payment_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of three or four accounts through which money returns within a week."""
    return FL.payment_rings(FL.account_payments(TableFolder(spark, folder).events))


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with the share of the payment flow that ends up passing through them."""
    payments = FL.account_payments(TableFolder(spark, folder).events)
    links = payments.groupBy(F.col("payer").alias("src"), F.col("payee").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    return GR.flow_rank(links).select(F.col("node").alias("account"), F.col("rank").alias("flow_rank"))


def trace_fraud_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers refunded as fraud, and those over which the money went on."""
    return FL.trace_fraud_funds(TableFolder(spark, folder).events)


def intraday_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """How far payments sent ran ahead of payments received, per institution and day."""
    return LQ.intraday_liquidity(_conformed(TableFolder(spark, folder)))


# ---------------------------------------------------------------- sinks over several hours

DAY = datetime(2024, 1, 10)


def _wide_of_hours(t: TableFolder, first_hour: int, last_hour: int) -> DataFrame:
    """Wide rows of the arrival hours ``first_hour..last_hour`` of 2024-01-10, each built
    as its own hourly run (partition = arrival hour), members from the registry."""
    rows = t.events.where(
        (F.col("year") == DAY.year) & (F.col("month") == DAY.month) & (F.col("day") == DAY.day)
        & F.col("hour").between(first_hour, last_hour)
    )
    members = MB.filter_active_members(t.registry, HOME_CODE)
    return W.build_wide_table(rows, t.event_schema, members, HOME_CODE, None)


def sink_overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """A day of hourly partitions, then hours 06-08 rewritten with partition overwrite."""
    t = TableFolder(spark, folder)
    out = scratch_path(spark, "wide")
    SK.sink_partitioned_append(_wide_of_hours(t, 0, 23), out)
    SK.sink_overwrite_partitions(_wide_of_hours(t, 6, 8), out)
    return W.rows_per_transfer_hour(_written_rows(spark, out))


def sink_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A day of hourly partitions, then the whole table replaced by hours 06-08."""
    t = TableFolder(spark, folder)
    out = scratch_path(spark, "wide")
    SK.sink_partitioned_append(_wide_of_hours(t, 0, 23), out)
    SK.sink_full_refresh(_wide_of_hours(t, 6, 8), out)
    return W.rows_per_transfer_hour(_written_rows(spark, out))


def _table_name(prefix: str) -> str:
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def sink_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Hour 06 written as a new catalog table, hour 07 appended with an extra column."""
    t = TableFolder(spark, folder)
    members = MB.filter_active_members(t.registry, HOME_CODE)
    table, out = _table_name("wide_table"), scratch_path(spark, "wide")
    for run_ts, extra in ((datetime(2024, 1, 10, 10, 0), ()), (datetime(2024, 1, 10, 11, 0), ("txt_orig_sist",))):
        part = RunClock(run_ts, LAG_HOURS).partition
        wide = W.build_wide_table(_hour_events(t, run_ts), t.event_schema, members, HOME_CODE, part, extra_columns=extra)
        SK.sink_catalog_table(wide, table, out)
    back = spark.table(table)
    return back.groupBy(*W.WIDE_KEY_COLUMNS, "txt_orig_sist").agg(F.count(F.lit(1)).alias("n_rows"))


def recover_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Hours 06-08 written as plain folders, a table declared over them, then its
    partitions recovered; returns what the table holds afterwards."""
    t = TableFolder(spark, folder)
    out = scratch_path(spark, "wide")
    wide = _wide_of_hours(t, 6, 8)
    SK.sink_partitioned_append(wide, out)
    table = _table_name("wide_table")
    SK.declare_external_table(spark, table, out, wide.schema)
    SK.recover_partitions(spark, table)
    return W.rows_per_transfer_hour(spark.table(table))


def publish_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Three hourly runs (one repeated) reconciled against their raw input, 05h-08h."""
    t = TableFolder(spark, folder)
    out, store = scratch_path(spark, "wide"), scratch_path(spark, "snapshots")
    for run_ts in (datetime(2024, 1, 10, 10, 15), datetime(2024, 1, 10, 10, 15), datetime(2024, 1, 10, 11, 15)):
        _publish(spark, t, run_ts, out, store)
    from pixflat.plans.audit import hour_grid

    hours = hour_grid(spark, datetime(2024, 1, 10, 5), datetime(2024, 1, 10, 8))
    published = _written_rows(spark, out)
    return W.publish_reconciliation(t.events, published, hours)


def backfill_hour_range(
    spark: SparkSession,
    folder: str,
    first_hour: datetime = datetime(2024, 1, 1, 0),
    last_hour: datetime = datetime(2024, 1, 31, 23),
    hours_per_chunk: int = 168,
) -> DataFrame:
    """Every arrival hour of January 2024 published into its own partition, resumably,
    a week of hours per job."""
    t = TableFolder(spark, folder)
    out, progress, store = scratch_path(spark, "wide"), scratch_path(spark, "progress"), scratch_path(spark, "snapshots")
    by_month: dict[str, DataFrame] = {}

    def members_for(run_ts: datetime) -> DataFrame:
        month = run_ts.strftime("%Y-%m")
        if month not in by_month:
            by_month[month] = MB.member_lookup(_members_for(t, run_ts, store))
        return by_month[month]

    BF.backfill_hour_range(
        spark, t.events, t.event_schema, members_for, out, progress, first_hour, last_hour, HOME_CODE, LAG_HOURS,
        hours_per_chunk=hours_per_chunk,
    )
    return W.rows_per_transfer_hour(_written_rows(spark, out))


def upsert_transfer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival hour of the raw table merged, in order, into a keyed transfer-state
    table (a week of hourly batches written per job, compacted weekly); returns the table."""
    t = TableFolder(spark, folder)
    root = scratch_path(spark, "transfer-state")
    hours = sorted(datetime(*r) for r in t.events.select("year", "month", "day", "hour").dropna().distinct().collect())
    for week in range(0, len(hours), 168):
        ST.merge_hour_batches(spark, root, t.events, hours[week : week + 168], hours_per_job=168)
        ST.compact_transfer_state(spark, root)
    # replaying the last day changes nothing: its batches are already committed
    ST.merge_hour_batches(spark, root, t.events, hours[-24:])
    return ST.read_transfer_state(spark, root)


def flag_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg pair with whether each side's participant is inside the home institution
    (home code or active member); the pair count is unchanged."""
    t = TableFolder(spark, folder)
    members = MB.filter_active_members(t.registry, HOME_CODE)
    pairs = RP.leg_pairs(t.events, {"debit_code": RP.LEG_CODE}, {"credit_code": RP.LEG_CODE}, [RP.ID])
    lookup = MB.member_lookup(members)
    pairs = MB.flag_membership(pairs, "debit_code", members, HOME_CODE, "debit_inside", lookup=lookup)
    return MB.flag_membership(pairs, "credit_code", members, HOME_CODE, "credit_inside", lookup=lookup)


def publish_checked_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival hour published if its rows pass the checks, and held back otherwise."""
    t = TableFolder(spark, folder)
    members = MB.filter_active_members(t.registry, HOME_CODE)
    place = scratch_path(spark, "checked")
    return CH.publish_checked_hours(t.events, t.event_schema, members, f"{place}/table", f"{place}/held", HOME_CODE)
