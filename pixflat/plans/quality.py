"""Data-quality checks: required fields, schema drift, cast failures, registry conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixflat.functions.jsonarray import CODE_PATTERN
from pixflat.operators.conform import quote
from pixflat.operators.members import scan_typed_items
from pixflat.sinks.parquet import concurrent_writers


def _leaf_types(dt: T.DataType, prefix: str, out: dict[str, T.DataType]) -> None:
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            _leaf_types(f.dataType, f"{prefix}.{f.name}" if prefix else f.name, out)
    elif isinstance(dt, T.ArrayType):
        _leaf_types(dt.elementType, prefix, out)
    elif isinstance(dt, T.MapType):
        out[prefix] = dt
    else:
        out[prefix] = dt


def leaf_types(schema: T.StructType) -> dict[str, T.DataType]:
    """Dotted leaf path -> type; list elements continue the path with no marker."""
    out: dict[str, T.DataType] = {}
    _leaf_types(schema, "", out)
    return out


def schema_drift_report(spark: SparkSession, file_schema: T.StructType, declared: T.StructType) -> DataFrame:
    """Per leaf path on either side: file type, catalog type and match / type_differs /
    catalog_only / file_only. Schemas are metadata, so this is computed on the driver and
    returned as a small DataFrame."""
    fs, cs = leaf_types(file_schema), leaf_types(declared)
    rows = []
    for path in sorted(set(fs) | set(cs)):
        f, c = fs.get(path), cs.get(path)
        ft = f.simpleString().lower() if f is not None else None
        ct = c.simpleString().lower() if c is not None else None
        status = "file_only" if c is None else "catalog_only" if f is None else "match" if ft == ct else "type_differs"
        rows.append((path, ft, ct, status))
    return spark.createDataFrame(rows, "path string, file_type string, catalog_type string, status string")


def cast_failure_counts(events: DataFrame, declared: T.StructType) -> DataFrame:
    """For each leaf whose file type differs from its declared type: values present and
    values that fail to convert (become NULL under ``try_cast``), over all rows.

    All leaves are counted in one scan and one global aggregate (partial sums per task),
    then unpivoted to one row per path.
    """
    file_types, decl_types = leaf_types(events.schema), leaf_types(declared)
    paths = sorted(p for p in set(file_types) & set(decl_types) if file_types[p].simpleString() != decl_types[p].simpleString())
    spark = events.sparkSession
    if not paths:
        return spark.createDataFrame([], "path string, declared_type string, n_present bigint, n_failed bigint")
    aggs = []
    for i, p in enumerate(paths):
        vals = leaf_values(events.schema, p)
        t = decl_types[p].simpleString()
        present = F.size(F.filter(vals, lambda x: x.isNotNull()))
        failed = F.size(F.filter(vals, _fails_cast(t)))
        aggs += [F.sum(present).cast("bigint").alias(f"p{i}"), F.sum(failed).cast("bigint").alias(f"f{i}")]
    totals = events.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("path"),
                    F.lit(decl_types[p].simpleString()).alias("declared_type"),
                    F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("n_present"),
                    F.coalesce(F.col(f"f{i}"), F.lit(0)).alias("n_failed"),
                )
                for i, p in enumerate(paths)
            ]
        )
    )
    return totals.select(stacked.alias("r")).select("r.*")


def _fails_cast(type_name: str):
    def fails(x: F.Column) -> F.Column:
        return x.isNotNull() & x.try_cast(type_name).isNull()

    return fails


def leaf_values(schema: T.StructType, path: str) -> F.Column:
    """array of every value at dotted ``path`` in one row: a leaf inside a list gives one
    value per element, a leaf under a NULL struct gives none."""
    parts = path.split(".")
    top = schema[parts[0]].dataType
    col: F.Column = F.col(quote(parts[0]))
    listed = False
    dt = top
    if isinstance(dt, T.ArrayType):
        listed, dt = True, dt.elementType
    for part in parts[1:]:
        assert isinstance(dt, T.StructType)
        nxt = dt[part].dataType
        if listed:
            col = F.transform(col, lambda e, p=part: e.getField(p))
        else:
            col = col.getField(part)
        if isinstance(nxt, T.ArrayType):
            if listed:
                col = F.flatten(F.transform(col, lambda e: F.coalesce(e, F.array().cast(nxt))))
            listed, nxt = True, nxt.elementType
        dt = nxt
    return col if listed else F.array(col)


def validation_reasons(events: DataFrame, declared: T.StructType) -> F.Column:
    """array of failed-rule texts, in rule order (empty for a valid row):
    status_missing, bad_created, bad_amount, legs_missing, bad_participant."""
    created_t = declared["dat_hor_cria_trsf_finn_insn"].dataType.simpleString()
    amount_t = declared["txt_mens_trsf_spi"].dataType["valor"].dataType.simpleString()
    status = F.col("cod_situ_trsf_spi")
    created = F.col("dat_hor_cria_trsf_finn_insn")
    amount = F.col("txt_mens_trsf_spi.valor")
    deb, cre = F.col("txt_mens_trsf_spi.debitos"), F.col("txt_mens_trsf_spi.creditos")
    code = "meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro"

    def bad_code(leg: F.Column) -> F.Column:
        c = leg
        for part in code.split("."):
            c = c.getField(part)
        return c.isNull() | ~c.rlike(CODE_PATTERN)

    legs = F.concat(F.coalesce(deb, F.array()), F.coalesce(cre, F.array()))
    rules = [
        (status.isNull() | (F.regexp_replace(status, r"\s", "") == ""), "status_missing"),
        (created.isNull() | created.try_cast(created_t).isNull(), "bad_created"),
        (amount.isNull() | amount.try_cast(amount_t).isNull(), "bad_amount"),
        (deb.isNull() | cre.isNull(), "legs_missing"),
        (F.coalesce(F.exists(legs, bad_code), F.lit(False)), "bad_participant"),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(text)) for cond, text in rules]), lambda x: x.isNotNull())


def validate_raw_events(events: DataFrame, declared: T.StructType) -> DataFrame:
    """Every raw row with ``reasons``: the required-field rules it fails, in rule order."""
    return events.withColumn("reasons", validation_reasons(events, declared))


def route_validated(checked: DataFrame, root: str) -> dict[str, int]:
    """Write every checked row once, partitioned by route: valid rows go on under
    ``route=valid`` and invalid rows, with their reasons, under ``route=quarantine``.
    One pass over the input; the two counts are collected during the write."""
    obs = Observation("validation")
    routed = checked.withColumn(
        "route", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    ).observe(
        obs,
        F.count_if(F.col("route") == "valid").alias("valid"),
        F.count_if(F.col("route") == "quarantine").alias("invalid"),
    )
    with concurrent_writers(checked.sparkSession, 2):
        routed.write.mode("append").partitionBy("route").parquet(root)
    got = obs.get
    return {"valid": int(got.get("valid") or 0), "invalid": int(got.get("invalid") or 0)}


def registry_conflicts(items: DataFrame) -> DataFrame:
    """Codes with more than one registry item: item count, distinct items (NULL equal to
    NULL), and the sorted distinct active flags and sponsors."""
    plain = scan_typed_items(items)
    g = plain.groupBy(F.col("cod_pati_spi").alias("participant_code")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.size(F.collect_set(F.struct(*plain.columns))).cast("bigint").alias("n_distinct_items"),
        F.array_sort(F.collect_set("ind_pati_spi_ativ")).alias("active_values"),
        F.array_sort(F.collect_set("cod_spb")).alias("sponsor_values"),
    )
    return g.where(F.col("n_items") > 1)
