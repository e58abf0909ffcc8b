"""Reshaping nested events: flatten struct leaves and expand the debit and credit legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat.operators.conform import quote

DEBITS = "txt_mens_trsf_spi_debitos"
CREDITS = "txt_mens_trsf_spi_creditos"
"""Flat names of the two leg lists once the events are flattened."""

DEBIT_POSITION, CREDIT_POSITION = "debit_pos", "credit_pos"
"""Names of the legs' places in their lists."""


def flat_leaves(schema: T.StructType, sep: str = "_") -> list[tuple[tuple[str, ...], str]]:
    """(path, flat name) of every struct leaf, in flattening order.

    A level lists its own leaves (arrays and maps are leaves) in field order, then walks
    its struct fields depth-first, the last struct first.
    """
    out: list[tuple[tuple[str, ...], str]] = []

    def walk(st: T.StructType, path: tuple[str, ...]) -> None:
        structs = []
        for f in st.fields:
            if isinstance(f.dataType, T.StructType):
                structs.append(f)
            else:
                out.append((path + (f.name,), sep.join(path + (f.name,))))
        for f in reversed(structs):
            walk(f.dataType, path + (f.name,))

    walk(schema, ())
    return out


def check_flat_names(leaves: list[tuple[tuple[str, ...], str]]) -> None:
    """Raise when two leaves would get the same flat name (``a.b`` beside ``a_b``)."""
    seen: dict[str, tuple[str, ...]] = {}
    for path, name in leaves:
        key = name.lower()
        if key in seen:
            raise ValueError(f"flattened name {name!r} is produced by both {seen[key]} and {path}")
        seen[key] = path


def _leaf_sql(path: tuple[str, ...]) -> str:
    return ".".join(quote(p) for p in path)


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift every struct leaf to a top-level column named by its ``sep``-joined path.

    One ``select`` of field extractions; a NULL struct gives NULL leaves. Two leaves that
    would get the same flat name (``a.b`` beside ``a_b``) raise instead of silently clashing.
    """
    leaves = flat_leaves(df.schema, sep)
    check_flat_names(leaves)
    return df.selectExpr(*[f"{_leaf_sql(path)} AS {quote(name)}" for path, name in leaves])


def explode_keep_empty(df: DataFrame, column: str, position: str | None = None) -> DataFrame:
    """Replace list ``column`` by one row per element, in place; a NULL or empty list keeps
    one row with NULL (``explode_outer``). ``position`` names a column to add before it, which
    counts the elements from 0. Narrow: no shuffle."""
    if column not in df.columns:
        raise ValueError(f"no column {column!r} to explode")
    q = quote(column)
    exploded = f"posexplode_outer({q}) AS ({quote(position)}, {q})" if position else f"explode_outer({q}) AS {q}"
    cols = [exploded if c == column else quote(c) for c in df.columns]
    return df.selectExpr(*cols)


def expand_leg_pairs(
    flat_events: DataFrame, debits: str = DEBITS, credits: str = CREDITS, positions: bool = False
) -> DataFrame:
    """One row per debit leg by credit leg of every event: a per-event cross product, so an
    event gives ``max(1, d) * max(1, c)`` rows; leg fields are then flattened beside the
    event's own columns. ``positions`` adds each leg's place in its list, from 1.

    Both generators are narrow, so the expansion happens inside the scan's tasks with no
    shuffle; an event's rows never leave the task that read it.
    """
    out = explode_keep_empty(flat_events, debits, DEBIT_POSITION if positions else None)
    out = explode_keep_empty(out, credits, CREDIT_POSITION if positions else None)
    if positions:
        out = out.withColumns({p: F.col(p) + 1 for p in (DEBIT_POSITION, CREDIT_POSITION)})
    return flatten_structs(out)


def leg_field(side: str, *path: str) -> str:
    """Flat name of a leg field after :func:`expand_leg_pairs`, e.g.
    ``leg_field(DEBITS, "meio_pagamento", "tipo")``."""
    return "_".join((side,) + path)
