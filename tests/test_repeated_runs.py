"""Jobs that run more than once, over changing inputs, on small rows made for the test."""

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from pixflat import HOME_CODE
from pixflat.operators.contract import rename_by_mapping
from pixflat.operators.graph import connected_components
from pixflat.plans import backfill as BF
from pixflat.plans.members import monthly_snapshot_cache
from pixflat.plans.state import merge_hour_batches, read_transfer_state
from pixflat.session import scratch_path
from pixflat.sinks.parquet import sink_catalog_table


def test_long_chain_is_one_component(spark):
    """Labels fall along the chain, the slowest order for passing on a minimum."""
    n = 1000
    label = F.when(F.col("id") == 0, 0).otherwise(n - F.col("id"))
    after = F.col("id") + 1
    edges = spark.range(n - 1).select(label.alias("src"), F.when(after == 0, 0).otherwise(n - after).alias("dst"))
    found = connected_components(edges)
    assert found.count() == n
    assert found.select("component").distinct().count() == 1


def _registry(spark, codes):
    item = "struct<S:string>"
    rows = [((c,), (HOME_CODE,), ("true",)) for c in codes]
    return spark.createDataFrame(rows, f"cod_pati_spi {item}, cod_spb {item}, ind_pati_spi_ativ {item}")


def test_member_cache_reads_what_it_saved(spark):
    store = scratch_path(spark, "snapshots")
    none = spark.createDataFrame([], "cache_month string, ispb_participante string, dat_hor_grav timestamp_ntz")

    def members(code, month):
        got = monthly_snapshot_cache(none, _registry(spark, [code]), datetime(2024, month, 5), HOME_CODE, store)
        return got.hit, {r["member_code"] for r in got.members.collect()}

    assert members("11111111", 1) == (False, {"11111111"})
    assert members("22222222", 1) == (True, {"11111111"})
    assert members("22222222", 2) == (False, {"22222222"})


def test_catalog_table_takes_batches_with_fewer_columns(spark):
    table, path = f"t_{uuid.uuid4().hex[:8]}", scratch_path(spark, "table")
    for columns in ("1 a, 1 hour", "2 a, 'x' b, 1 hour", "3 a, 2 hour"):
        sink_catalog_table(spark.sql(f"SELECT {columns}"), table, path, ["hour"])
    assert {(r.a, r.b, r.hour) for r in spark.table(table).collect()} == {(1, None, 1), (2, "x", 1), (3, None, 2)}


def test_rename_keeps_a_target_whose_source_is_absent(spark):
    assert rename_by_mapping(spark.sql("SELECT 1 x, 2 b"), [("x", "a"), ("c", "b")]).columns == ["c", "x"]


def test_backfill_goes_on_by_the_hour():
    first, last = datetime(2024, 1, 1, 0), datetime(2024, 1, 1, 9)
    done = {BF.hour_tag(datetime(2024, 1, 1, h)) for h in (0, 1, 2, 6)}
    hours = [[h.hour for h in chunk] for chunk in BF.hour_chunks(first, last, 4, 2, done)]
    assert hours == [[3, 4], [5], [7, 8], [9]]


def test_state_merges_rows_of_any_month(spark):
    rows = spark.sql(
        "SELECT id cod_idef_trsf_spi, status cod_situ_trsf_spi, timestamp_ntz'2024-01-31 10:00:00' + make_dt_interval(day) dat_hor_evnt,"
        " 2024 year, month, 1 day, 5 hour FROM VALUES ('a', 'x', 0, 1), ('a', 'y', 1, 2), ('b', 'z', 2, 2) v(id, status, day, month)"
    )
    root = scratch_path(spark, "state")
    merge_hour_batches(spark, root, rows, [datetime(2024, m, 1, 5) for m in (1, 2)])
    state = {r["cod_idef_trsf_spi"]: (r["cod_situ_trsf_spi"], r["n_rows"]) for r in read_transfer_state(spark, root).collect()}
    assert state == {"a": ("y", 2), "b": ("z", 1)}
