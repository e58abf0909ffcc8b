"""Conform raw events to a declared (catalog) schema.

The projection is generated as SQL expression text and applied with one ``selectExpr``,
so a schema with hundreds of nested leaves costs one call into the JVM rather than one
per field, and Catalyst sees a single ``Project``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """A SQL identifier in backquotes."""
    return "`" + name.replace("`", "``") + "`"


def catalog_schema(catalog: DataFrame, table_name: str) -> T.StructType:
    """The declared schema of ``table_name`` from a catalog-columns table.

    ``catalog`` has ``table_name, column_position, column_name, data_type``; repeated rows
    are copies. The schema is metadata (a few dozen rows), so it is collected to the driver
    to build the plan.
    """
    rows = (
        catalog.where(F.col("table_name") == table_name)
        .select("column_position", "column_name", "data_type")
        .distinct()
        .orderBy("column_position", "column_name")
        .collect()
    )
    if not rows:
        raise ValueError(f"catalog declares no column for table {table_name!r}")
    ddl = ", ".join(f"{quote(r['column_name'])} {r['data_type']}" for r in rows)
    return T.StructType.fromDDL(ddl)


def _find(fields: list[T.StructField], name: str) -> T.StructField | None:
    for f in fields:
        if f.name == name:
            return f
    low = name.lower()
    for f in fields:
        if f.name.lower() == low:
            return f
    return None


def _null(dt: T.DataType) -> str:
    return f"CAST(NULL AS {dt.simpleString()})"


def conform_sql(expr: str, src: T.DataType, dst: T.DataType, depth: int = 0, null_structs: bool = True) -> str:
    """SQL text casting ``expr`` (of type ``src``) to ``dst``, matching struct fields by name.

    Missing nested fields become NULL, undeclared nested fields are dropped, a NULL struct
    stays NULL, arrays and maps convert element-wise, and a leaf that cannot be converted
    becomes NULL (``try_cast``). Parts whose type already matches pass through untouched,
    which keeps nested-column pruning of the Parquet scan intact. With ``null_structs=False``
    a NULL struct becomes a struct of NULLs: its leaves are the same, and reading a leaf then
    leads straight to its input column, so the scan reads no other.
    """
    if src == dst:
        return expr
    if isinstance(dst, T.StructType):
        if not isinstance(src, T.StructType):
            return _null(dst)
        parts = []
        for f in dst.fields:
            sf = _find(src.fields, f.name)
            v = _null(f.dataType) if sf is None else conform_sql(f"{expr}.{quote(sf.name)}", sf.dataType, f.dataType, depth, null_structs)
            parts.append(f"'{f.name}', {v}")
        struct = f"named_struct({', '.join(parts)})"
        return f"CASE WHEN {expr} IS NULL THEN NULL ELSE {struct} END" if null_structs else struct
    if isinstance(dst, T.ArrayType):
        if not isinstance(src, T.ArrayType):
            return _null(dst)
        e = f"e{depth}"
        return f"transform({expr}, {e} -> {conform_sql(e, src.elementType, dst.elementType, depth + 1)})"
    if isinstance(dst, T.MapType):
        if not isinstance(src, T.MapType):
            return _null(dst)
        k, v = f"k{depth}", f"v{depth}"
        keyed = f"transform_keys({expr}, ({k}, {v}) -> {conform_sql(k, src.keyType, dst.keyType, depth + 1)})"
        return f"transform_values({keyed}, ({k}, {v}) -> {conform_sql(v, src.valueType, dst.valueType, depth + 1)})"
    return f"try_cast({expr} AS {dst.simpleString()})"


def conform_types(df: DataFrame, schema: T.StructType, null_structs: bool = True) -> DataFrame:
    """One projection that casts every declared column to its declared type.

    Declared columns keep the input's column order; undeclared top-level columns survive
    unchanged. A declared column missing from the input is an error. Reports that only read
    leaves pass ``null_structs=False`` (see :func:`conform_sql`).
    """
    src = df.schema
    declared = {f.name.lower(): f for f in schema.fields}
    missing = [f.name for f in schema.fields if _find(src.fields, f.name) is None]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    exprs = []
    for f in src.fields:
        d = declared.get(f.name.lower())
        q = quote(f.name)
        exprs.append(q if d is None else f"{conform_sql(q, f.dataType, d.dataType, null_structs=null_structs)} AS {q}")
    return df.selectExpr(*exprs)


def conformed_schema(src: T.StructType, schema: T.StructType) -> T.StructType:
    """The schema :func:`conform_types` produces: input column order, declared types."""
    declared = {f.name.lower(): f for f in schema.fields}
    return T.StructType(
        [T.StructField(f.name, declared[f.name.lower()].dataType if f.name.lower() in declared else f.dataType, True) for f in src.fields]
    )


def _source_leaf(src: T.StructType, path: tuple[str, ...]) -> tuple[str, T.DataType] | None:
    """SQL path and type of ``path`` in the input, matching names as conforming does."""
    dt: T.DataType = src
    parts = []
    for name in path:
        if not isinstance(dt, T.StructType):
            return None
        f = _find(dt.fields, name)
        if f is None:
            return None
        parts.append(quote(f.name))
        dt = f.dataType
    return ".".join(parts), dt


def conform_flat(df: DataFrame, schema: T.StructType, sep: str = "_") -> DataFrame:
    """``flatten_structs(conform_types(df, schema))`` as one projection.

    Each flat leaf of the conformed schema is read straight from its input path and cast
    there, so no intermediate struct is rebuilt (and leg arrays are not copied) per row.
    """
    from pixflat.operators.reshape import check_flat_names, flat_leaves

    missing = [f.name for f in schema.fields if _find(df.schema.fields, f.name) is None]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    target = conformed_schema(df.schema, schema)
    leaves = flat_leaves(target, sep)
    check_flat_names(leaves)
    exprs = []
    for path, name in leaves:
        dst = target
        for part in path:
            dst = dst[part].dataType
        found = _source_leaf(df.schema, path)
        value = _null(dst) if found is None else conform_sql(found[0], found[1], dst)
        exprs.append(f"{value} AS {quote(name)}")
    return df.selectExpr(*exprs)
