"""Repairs of a published wide table that replace only the hours that need it.

Each finds the hours at fault by one aggregate over few columns, brings that small report (one
row an hour) to the driver, and rebuilds what is wrong there from raw rows. Partitions are
replaced as wholes by dynamic overwrite, so the files of all other hours stay, and a run that
was stopped is simply run again: hours that are right by then are left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat import HOUR_KEYS
from pixflat.functions.scope import INTRA, classify_scope, pick_transferred_account
from pixflat.operators.enrich import CREDIT_CODE, CREDIT_TRANSFERRED, DEBIT_CODE, DEBIT_TRANSFERRED
from pixflat.operators.members import bounded_broadcast, flag_membership, member_lookup
from pixflat.plans.wide_table import build_wide_table, conformed_pairs, expected_rows
from pixflat.session import path_exists
from pixflat.sinks.parquet import concurrent_writers, sink_overwrite_partitions

HOURS = ", ".join(f"{k} int" for k in HOUR_KEYS)
PUBLISHED = f"cod_pati_spi_emio string, cod_pati_spi_favo string, nom_tipo_oper_finn string, {HOURS}"
REPAIRED = f"{HOURS}, expected_rows bigint, rows_before bigint, rows_after bigint, repaired boolean"
RESTATED = f"{HOURS}, n_rows bigint, n_scope_changed bigint, n_account_changed bigint, n_intra bigint, rewritten boolean"

PARTICIPANTS = ("cod_pati_spi_emio", "cod_pati_spi_favo")
OPEN_FILES = 64  # a task reads fewer hours than that at once, unless they are very small

Hour = tuple[int, ...]


def _published(spark: SparkSession, path: str) -> DataFrame:
    """The few columns needed of the wide table at ``path``; no rows before anything was published."""
    return spark.read.schema(PUBLISHED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PUBLISHED)


def by_hour(rows: DataFrame, *aggregates: Column) -> dict[Hour, Row]:
    """The aggregates of each hour; their number grows with time, not with the rows."""
    return {tuple(r[: len(HOUR_KEYS)]): r for r in rows.groupBy(*HOUR_KEYS).agg(*aggregates).collect()}


def of_hours(rows: DataFrame, hours: Collection[Hour]) -> DataFrame:
    """The rows of these hours. Their years, months and days are also listed in a plain filter,
    which prunes folders and row groups."""
    keys = rows.sparkSession.createDataFrame(sorted(hours), HOURS)
    listed = [F.col(k).isin(sorted({h[i] for h in hours})) for i, k in enumerate(HOUR_KEYS[:3])]
    return rows.where(listed[0] & listed[1] & listed[2]).join(F.broadcast(keys), list(HOUR_KEYS), "left_semi").select(*rows.columns)


def _rebuild(raw_events: DataFrame, schema: T.StructType, members: DataFrame, home_code: str, hours: Collection[Hour], path: str) -> None:
    wide = build_wide_table(of_hours(raw_events, hours), schema, members, home_code, None)
    sink_overwrite_partitions(wide.hint("rebalance", *HOUR_KEYS), path)


def repair_published_hours(
    raw_events: DataFrame,
    schema: T.StructType,
    members_for_month: Callable[[datetime], DataFrame],
    path: str,
    home_code: str,
    lag_hours: int = 4,
) -> DataFrame:
    """Republish every arrival hour whose partition in ``path`` hasn't as many rows as its raw
    events give, with the members of the month in which its run takes place.

    Returns one row for each hour with raw events: ``expected_rows``, ``rows_before`` and
    ``rows_after`` the repair, and whether the hour was ``repaired``.
    """
    spark = raw_events.sparkSession
    expected = {h: r["n"] for h, r in by_hour(raw_events, F.sum(expected_rows(raw_events)).alias("n")).items()}

    def published_rows() -> dict[Hour, int]:
        return {h: r["n"] for h, r in by_hour(_published(spark, path), F.count("*").alias("n")).items()}

    before = published_rows()
    faulty = {h for h, n in expected.items() if before.get(h, 0) != n}
    by_month: dict[str, list[Hour]] = {}
    for hour in sorted(faulty):
        by_month.setdefault(f"{datetime(*hour) + timedelta(hours=lag_hours):%Y-%m}", []).append(hour)
    for hours in by_month.values():
        members = members_for_month(datetime(*hours[0]) + timedelta(hours=lag_hours))
        _rebuild(raw_events, schema, members, home_code, hours, path)
    after = published_rows() if faulty else before
    rows = [(*h, n, before.get(h, 0), after.get(h, 0), h in faulty) for h, n in expected.items()]
    return spark.createDataFrame(rows, REPAIRED)


def restate_member_scope(raw_events: DataFrame, schema: T.StructType, members: DataFrame, path: str, home_code: str) -> DataFrame:
    """Correct scope and transferred account in the wide table at ``path`` after its member
    list proved wrong; ``members`` is the right one.

    The scope follows from the two published participant codes, so three columns show which
    participants have a wrong one in which hours. Only their rows are rebuilt from raw events,
    because the other side's transferred account isn't published; they get a file of their own.
    The other rows of those hours are passed on as they were published, without a shuffle. An
    hour whose published rows aren't as many as its raw events give stops the job before any
    write. :func:`repair_published_hours` puts back an hour that a stopped run left without rows.

    Returns one row for each published hour: its rows, those whose scope and whose transferred
    account changed, those within the institution afterwards, and whether it was ``rewritten``.
    """
    spark = raw_events.sparkSession
    lookup = member_lookup(members)
    flagged = _published(spark, path)
    for code, flag in (("cod_pati_spi_emio", "debit_inside"), ("cod_pati_spi_favo", "credit_inside")):
        flagged = flag_membership(flagged, code, members, home_code, flag, lookup=lookup)
    scoped = flagged.withColumn("scope", classify_scope("cod_pati_spi_emio", "cod_pati_spi_favo", "debit_inside", "credit_inside"))
    changed = ~F.col("scope").eqNullSafe(F.col("nom_tipo_oper_finn"))
    report = by_hour(scoped, F.count("*").alias("n"), F.count_if(changed).alias("changed"), F.count_if(F.col("scope") == INTRA).alias("intra"))
    stale = {h for h, r in report.items() if r["changed"]}
    accounts: dict[Hour, int] = {}
    if stale:
        events = of_hours(raw_events, stale)
        expected = by_hour(events, F.sum(expected_rows(events)).alias("n"))
        unlike = sorted(h for h in stale if h not in expected or expected[h]["n"] != report[h]["n"])
        if unlike:
            raise ValueError(f"published hours that don't match their raw events; repair them first: {unlike}")
        scopes = _changed_scopes(scoped.where(changed))
        accounts = _changed_accounts(conformed_pairs(events, schema, home_code), scopes)
        published = of_hours(spark.read.parquet(path), stale)
        wide = build_wide_table(events, schema, members, home_code, None, extra_columns=tuple(published.columns))
        kept, rebuilt = (_by_scopes(rows, scopes, how) for rows, how in ((published, "left_anti"), (wide, "left_semi")))
        with concurrent_writers(spark, OPEN_FILES):  # a published file holds one hour, so no sort is needed
            sink_overwrite_partitions(kept.unionByName(rebuilt.hint("rebalance", *HOUR_KEYS), allowMissingColumns=True), path)
    rows = [(*h, r["n"], r["changed"], accounts.get(h, 0), r["intra"], h in stale) for h, r in report.items()]
    return spark.createDataFrame(rows, RESTATED)


def _changed_scopes(changed: DataFrame) -> DataFrame:
    """The wrong and the right scope of each combination of participants in an hour, of which
    each has one. ``changed`` holds the published rows whose scope is wrong."""
    scopes = changed.groupBy(*HOUR_KEYS, *PARTICIPANTS).agg(
        F.any_value("nom_tipo_oper_finn").alias("wrong"), F.any_value("scope").alias("right")
    )
    return bounded_broadcast(scopes.checkpoint())


def _by_scopes(rows: DataFrame, scopes: DataFrame, how: str) -> DataFrame:
    """The wide ``rows`` of the participants and hours in ``scopes``, or the others."""
    same = [F.col(f"w.{k}").eqNullSafe(F.col(f"s.{k}")) for k in (*HOUR_KEYS, *PARTICIPANTS)]
    return rows.alias("w").join(scopes.alias("s"), reduce(and_, same), how)


def _changed_accounts(pairs: DataFrame, scopes: DataFrame) -> dict[Hour, int]:
    """How many ``pairs`` get another transferred account, for each hour."""
    same = [F.col(f"p.{k}") == F.col(f"s.{k}") for k in HOUR_KEYS]
    same += [F.col(DEBIT_CODE) == F.col("cod_pati_spi_emio"), F.col(CREDIT_CODE) == F.col("cod_pati_spi_favo")]
    joined = pairs.alias("p").join(scopes.alias("s"), reduce(and_, same))
    before, after = (pick_transferred_account(scope, CREDIT_TRANSFERRED, DEBIT_TRANSFERRED) for scope in ("wrong", "right"))
    found = joined.select(*[F.col(f"p.{k}") for k in HOUR_KEYS], (before != after).alias("other"))
    return {h: r["n"] for h, r in by_hour(found, F.count_if("other").alias("n")).items()}
