"""Multiset comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("transfer_events", "participant_registry", "member_snapshots", "catalog_columns")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return list(df.columns), Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the two results are equal as multisets with equal column names, else a
    short description of the first differences."""
    sc, srows = rows_of_spark(spark_df)
    dc, drows = rows_of_duck(con, sql)
    if sc != dc:
        return f"columns differ: spark={sc} duckdb={dc}"
    if srows == drows:
        return None
    only_s = list((srows - drows).elements())[:limit]
    only_d = list((drows - srows).elements())[:limit]
    return (
        f"rows spark={sum(srows.values())} duckdb={sum(drows.values())}\n"
        f"  only in spark: {only_s}\n  only in duckdb: {only_d}"
    )
