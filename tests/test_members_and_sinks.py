"""Member lists, snapshots and the Parquet sinks, on small hand-written inputs."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pixflat.operators.members import collect_json_array, filter_active_members
from pixflat.plans.members import monthly_snapshot_cache
from pixflat.session import scratch_path
from pixflat.sinks import parquet as SK
from pixflat.sinks.snapshot import sink_json_snapshot

REGISTRY = "cod_pati_spi struct<S:string>, cod_spb struct<S:string>, ind_pati_spi_ativ struct<S:string>"


def _registry(spark, rows):
    # made-up registry items for the test
    return spark.createDataFrame([tuple((v,) for v in r) for r in rows], REGISTRY)


def test_active_members_need_exact_flag_and_sponsor(spark):
    items = _registry(
        spark,
        [
            ("00000001", "00000000", "true"),
            ("00000001", "00000000", "true"),
            ("00000002", "00000000", "True"),
            ("00000003", "00000000", None),
            ("00000004", " 00000000", "true"),
            ("00000005", "00000000", "false"),
            ("00000005", "00000000", "true"),
            ("00000006", "99999999", "true"),
        ],
    )
    got = sorted(r.member_code for r in filter_active_members(items, "00000000").collect())
    assert got == ["00000001", "00000005"]


def test_collect_json_array_sorted_and_empty(spark):
    m = spark.createDataFrame([("2",), ("1",), ("2",)], "member_code string")
    assert collect_json_array(m).first().asDict() == {"members_json": '["1","2"]', "n_members": 2}
    empty = spark.createDataFrame([], "member_code string")
    assert collect_json_array(empty).first().asDict() == {"members_json": "[]", "n_members": 0}


# made-up snapshot texts for the test, one deliberately cut short
SNAPSHOTS = [
    ("2024-01", '["00000001", "00000002"]'),
    ("2024-01", '["00000001"]'),
    ("2023-12", "[8732726, \"00000003\"]"),
    ("2023-11", '["00000001", "0000'),
    ("2023-10", "[]"),
    ("2023-09", None),
    ("2023-08", '  [\n "00000004"\n]\n'),
]


def _snapshots(spark):
    return spark.createDataFrame(
        [(m, t, datetime(2024, 1, 1)) for m, t in SNAPSHOTS], "cache_month string, ispb_participante string, dat_hor_grav timestamp_ntz"
    )


def test_monthly_cache_hit_ignores_registry(spark):
    registry = _registry(spark, [("00000009", "00000000", "true")])
    got = monthly_snapshot_cache(_snapshots(spark), registry, datetime(2024, 1, 11, 14), "00000000", scratch_path(spark, "snap"))
    assert got.hit and sorted(r.member_code for r in got.members.collect()) == ["00000001", "00000002"]


def test_monthly_cache_miss_rebuilds_and_saves(spark):
    store = scratch_path(spark, "snap")
    registry = _registry(spark, [("00000009", "00000000", "true")])
    got = monthly_snapshot_cache(_snapshots(spark), registry, datetime(2023, 11, 2), "00000000", store)
    assert not got.hit and got.saved_to is not None
    assert [r.member_code for r in got.members.collect()] == ["00000009"]
    saved = spark.read.json(got.saved_to).collect()
    assert len(saved) == 1 and json.loads(saved[0].ispb_participante) == ["00000009"]


def test_monthly_cache_miss_without_members_saves_nothing(spark):
    registry = _registry(spark, [("00000009", "11111111", "true")])
    got = monthly_snapshot_cache(_snapshots(spark), registry, datetime(2023, 9, 2), "00000000", scratch_path(spark, "snap"))
    assert got.saved_to is None and got.members.count() == 0


def test_json_snapshot_refuses_to_overwrite(spark):
    store = scratch_path(spark, "snap")
    m = spark.createDataFrame([("1",)], "member_code string")
    sink_json_snapshot(m, store, "2024-01")
    with pytest.raises(Exception):
        sink_json_snapshot(m, store, "2024-01")
    sink_json_snapshot(m, store, "2024-01", replace=True)


WIDE = "id string, year int, month int, day int, hour int"


def _batch(spark, hours, tag):
    return spark.createDataFrame([(f"{tag}{h}", 2024, 1, 10, h) for h in hours], WIDE)


def _read(spark, path):
    from pyspark.sql import types as T

    return sorted(tuple(r) for r in SK.read_partitioned(spark, path, T.StructType.fromDDL(WIDE)).collect())


def test_append_twice_duplicates(spark):
    out = scratch_path(spark, "wide")
    SK.sink_partitioned_append(_batch(spark, [1], "a"), out)
    SK.sink_partitioned_append(_batch(spark, [1], "a"), out)
    assert len(_read(spark, out)) == 2


def test_overwrite_partitions_replaces_only_present_hours(spark):
    out = scratch_path(spark, "wide")
    SK.sink_partitioned_append(_batch(spark, [1, 2], "old"), out)
    SK.sink_overwrite_partitions(_batch(spark, [1], "new"), out)
    assert [r[0] for r in _read(spark, out)] == ["new1", "old2"]
    SK.sink_overwrite_partitions(spark.createDataFrame([], WIDE), out)
    assert len(_read(spark, out)) == 2


def test_full_refresh_replaces_everything(spark):
    out = scratch_path(spark, "wide")
    SK.sink_partitioned_append(_batch(spark, [1, 2], "old"), out)
    SK.sink_full_refresh(_batch(spark, [1], "new"), out)
    assert [r[0] for r in _read(spark, out)] == ["new1"]


def test_catalog_table_gains_column_and_recovery(spark):
    table = f"t_{uuid.uuid4().hex[:8]}"
    out = scratch_path(spark, "wide")
    SK.sink_catalog_table(_batch(spark, [1], "a"), table, out)
    SK.sink_catalog_table(_batch(spark, [2], "b").withColumn("extra", F.lit("x")), table, out)
    got = sorted((r.id, r.extra) for r in spark.table(table).collect())
    assert got == [("a1", None), ("b2", "x")]

    ext, path = f"e_{uuid.uuid4().hex[:8]}", scratch_path(spark, "wide")
    SK.sink_partitioned_append(_batch(spark, [1, 2], "c"), path)
    from pyspark.sql import types as T

    SK.declare_external_table(spark, ext, path, T.StructType.fromDDL(WIDE))
    assert spark.table(ext).count() == 0
    SK.recover_partitions(spark, ext)
    SK.recover_partitions(spark, ext)
    assert spark.table(ext).count() == 2
