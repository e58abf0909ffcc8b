"""The wide table: nested raw events in, one published row per debit leg by credit leg out."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat import HOUR_KEYS
from pixflat.functions.clock import RunClock
from pixflat.operators.conform import conform_flat
from pixflat.operators.contract import (
    CONSTANT_COLUMN,
    WIDE_MAPPING,
    WIDE_PASSTHROUGH,
    add_constant,
    amount_to_string,
    rename_by_mapping,
    select_present,
)
from pixflat.operators.enrich import enrich_transfers, stamp_partitions
from pixflat.operators.reshape import CREDIT_POSITION, DEBIT_POSITION, expand_leg_pairs
from pixflat.sinks.parquet import add_partition, declare_external_table, sink_partitioned_append


def conformed_pairs(events: DataFrame, schema: T.StructType, home_code: str, positions: bool = False) -> DataFrame:
    """Conform and flatten (one projection), add the constant home-code column and
    expand the leg pairs, with the legs' ``positions`` if wanted."""
    flat = add_constant(conform_flat(events, schema), CONSTANT_COLUMN, home_code)
    return expand_leg_pairs(flat, positions=positions)


def build_wide_table(
    events: DataFrame,
    schema: T.StructType,
    members: DataFrame,
    home_code: str,
    partition: dict[str, int] | None,
    fan_out: bool = True,
    observe: dict[str, Observation] | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The whole transformation from nested events to the published contract.

    Conform -> expand leg pairs -> enrich (two lookups, broadcast once the member list's rows
    are counted) -> stamp the run's partition -> rename -> select -> amount as text.
    Catalyst collapses it into scan + two generators + projections; no event row is
    shuffled. ``observe`` may hold Observations named ``enriched`` and ``projected`` that
    count rows at those points during whatever action runs the plan.

    ``partition`` stamps every row with one run's output hour; ``None`` keeps each row's
    own arrival hour columns, which builds many hourly runs in one pass (backfills).
    ``extra_columns`` are published after the contract columns when present; the legs' places
    in their lists (``debit_pos``, ``credit_pos``) are among those to choose from.
    """
    observe = observe or {}
    pairs = conformed_pairs(events, schema, home_code, positions=not {DEBIT_POSITION, CREDIT_POSITION}.isdisjoint(extra_columns))
    enriched = enrich_transfers(pairs, members, home_code)
    if partition is not None:
        enriched = stamp_partitions(enriched, partition)
    if "enriched" in observe:
        enriched = enriched.observe(observe["enriched"], F.count(F.lit(1)).alias("n_rows"))
    projected = select_present(
        rename_by_mapping(enriched, WIDE_MAPPING, fan_out), WIDE_MAPPING, WIDE_PASSTHROUGH + tuple(extra_columns)
    )
    if "projected" in observe:
        projected = projected.observe(observe["projected"], F.count(F.lit(1)).alias("n_rows"))
    return amount_to_string(projected)


@dataclass
class PublishReport:
    """What one hourly run did."""

    run_ts: datetime
    partition: dict[str, int]
    written: bool
    stage_rows: dict[str, int] = field(default_factory=dict)
    members_hit: bool | None = None


def publish_wide_table(
    spark: SparkSession,
    hour_events: DataFrame,
    schema: T.StructType,
    members: DataFrame,
    output_path: str,
    run_ts: datetime,
    home_code: str,
    lag_hours: int = 4,
    table: str | None = None,
    writer=sink_partitioned_append,
) -> PublishReport:
    """One hourly run over the raw rows that arrived in the hour ``run_ts - lag``.

    Skips everything when the hour has no rows. Otherwise builds the wide rows, writes them
    with ``writer`` (append by default) under the run's hour partition and, when ``table``
    is given, registers that one partition in the catalog (declaring the table over
    ``output_path`` on its first run) without listing the table. Row counts per stage are
    collected by Observations during the single write job, not by extra passes.
    """
    clock = RunClock(run_ts, lag_hours)
    part = clock.partition
    if hour_events.isEmpty():
        return PublishReport(run_ts, part, False, {"read": 0, "enriched": 0, "projected": 0, "written": 0})
    obs = {k: Observation(k) for k in ("read", "enriched", "projected", "written")}
    read = hour_events.observe(obs["read"], F.count(F.lit(1)).alias("n_rows"))
    wide = build_wide_table(read, schema, members, home_code, part, observe=obs)
    wide = wide.observe(obs["written"], F.count(F.lit(1)).alias("n_rows"))
    writer(wide, output_path)
    if table is not None:
        if not spark.catalog.tableExists(table):
            declare_external_table(spark, table, output_path, wide.schema)
        add_partition(spark, table, part)
        spark.catalog.refreshTable(table)
    counts = {k: int(o.get.get("n_rows", 0)) for k, o in obs.items()}
    return PublishReport(run_ts, part, True, counts)


WIDE_KEY_COLUMNS = ("cod_idef_trsf_spi",) + HOUR_KEYS


def expected_rows(events: DataFrame) -> F.Column:
    """Wide rows an event yields: ``max(1, debit legs) * max(1, credit legs)``."""
    d = F.coalesce(F.size("txt_mens_trsf_spi.debitos"), F.lit(0))
    c = F.coalesce(F.size("txt_mens_trsf_spi.creditos"), F.lit(0))
    return (F.greatest(F.lit(1), d) * F.greatest(F.lit(1), c)).cast("bigint")


def publish_reconciliation(raw_events: DataFrame, published: DataFrame, hours: DataFrame) -> DataFrame:
    """Per hour of ``hours`` (year, month, day, hour): the wide rows its raw arrivals
    should produce, the rows its published partition holds, and a status: ok,
    duplicated (a whole multiple of at least 2), missing (nothing published) or mismatch.

    Both sides are reduced to one count per hour before they meet, so the join is tiny.
    """
    keys = list(HOUR_KEYS)
    exp = raw_events.groupBy(*keys).agg(F.sum(expected_rows(raw_events)).alias("expected_rows"))
    pub = published.groupBy(*keys).agg(F.count(F.lit(1)).alias("published_rows"))
    j = hours.join(exp, keys, "left").join(pub, keys, "left")
    e = F.coalesce("expected_rows", F.lit(0)).cast("bigint")
    p = F.coalesce("published_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(p == e, "ok")
        .when((e > 0) & (p >= 2 * e) & (p % F.greatest(e, F.lit(1)) == 0), "duplicated")
        .when((p == 0) & (e > 0), "missing")
        .otherwise("mismatch")
    )
    return j.select(*keys, e.alias("expected_rows"), p.alias("published_rows"), status.alias("status"))


def rows_per_transfer_hour(wide: DataFrame) -> DataFrame:
    """Row count per (transfer id, year, month, day, hour): the summary used to check what
    a sink holds. A NULL id is its own group."""
    return wide.groupBy(*WIDE_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
