"""Participant registry and member lookups.

Members are the active indirect participants the home institution sponsors. The registry
and the member list are bounded by the number of institutions in the payment system, so
they are small; the join that flags event rows still checks that bound before it
broadcasts, and falls back to a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_ATTRIBUTES = (
    ("cod_pati_spi", "S"),
    ("cod_spb", "S"),
    ("ind_pati_spi_ativ", "S"),
    ("nom_pati_spi", "S"),
    ("cod_tipo_pati", "S"),
    ("num_versao", "N"),
    ("dat_hor_atlz", "S"),
)
"""Registry attributes and their type tags (S = string, N = number as text)."""

MAX_BROADCAST_ROWS = 1_000_000
"""Largest lookup table that is broadcast; larger ones are joined by shuffle."""


def scan_typed_items(items: DataFrame) -> DataFrame:
    """Unwrap type-tagged registry attributes (``{"S": v}``) into plain string columns.

    A missing attribute or tag gives NULL; values are not trimmed or re-cased. Every item
    is kept, repeats and versions included.
    """
    present = {f.name: f.dataType for f in items.schema.fields}
    cols = []
    for name, tag in REGISTRY_ATTRIBUTES:
        dt = present.get(name)
        tags = {f.name for f in dt.fields} if dt is not None and hasattr(dt, "fields") else set()
        cols.append((F.col(name).getField(tag) if tag in tags else F.lit(None)).cast("string").alias(name))
    return items.select(*cols)


def filter_active_members(items: DataFrame, home_code: str) -> DataFrame:
    """Distinct ``member_code`` of items sponsored by ``home_code`` with the flag exactly
    'true'. Case and blanks matter; a code qualifies if any of its items does."""
    plain = scan_typed_items(items)
    return (
        plain.where((F.col("cod_spb") == F.lit(home_code)) & (F.col("ind_pati_spi_ativ") == F.lit("true")))
        .select(F.col("cod_pati_spi").alias("member_code"))
        .where(F.col("member_code").isNotNull())
        .distinct()
    )


def collect_json_array(members: DataFrame, column: str = "member_code") -> DataFrame:
    """One row: the distinct codes as compact, ascending JSON array text, and their count.

    A global aggregate over the bounded member list; no member gives ``'[]'`` and 0.
    """
    codes = F.array_sort(F.collect_set(F.col(column)))
    return members.agg(
        F.to_json(codes).alias("members_json"),
        F.size(codes).cast("int").alias("n_members"),
    )


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged, so a
    lookup that outgrows executor memory is joined by shuffle instead."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def flag_membership(
    df: DataFrame,
    code_col: str,
    members: DataFrame,
    home_code: str,
    flag_col: str,
    *,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add boolean ``flag_col``: ``code_col`` equals the home code or a member code.

    A left join against the distinct, non-NULL member codes, so rows are never added or
    removed. Pass ``lookup`` (from :func:`member_lookup`) to reuse one size-checked lookup
    for several joins.
    """
    key = f"__member_{flag_col}"
    m = (lookup if lookup is not None else member_lookup(members)).withColumnRenamed("member_code", key)
    joined = df.join(m, F.col(f"`{code_col}`") == F.col(key), "left")
    flag = (F.coalesce(F.col(f"`{code_col}`") == F.lit(home_code), F.lit(False))) | F.col(key).isNotNull()
    return joined.withColumn(flag_col, flag).drop(key)


def member_lookup(members: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Distinct non-NULL member codes, broadcast when their count is within ``max_rows``."""
    m = members.select("member_code").where(F.col("member_code").isNotNull()).distinct()
    return bounded_broadcast(m, max_rows)
