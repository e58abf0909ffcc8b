"""Pruned scans, values after conforming and exploding, and jobs that are stopped and run again."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pixflat import HOME_CODE
from pixflat.operators.conform import conform_flat, conform_types
from pixflat.operators.members import filter_active_members
from pixflat.operators.reshape import explode_keep_empty, expand_leg_pairs, flatten_structs
from pixflat.plans.backfill import backfill_hour_range
from pixflat.plans.quality import route_validated, validate_raw_events
from pixflat.plans.wide_table import build_wide_table
from pixflat.session import scratch_path
from pixflat.sources.events import scan_catalog_pruned, scan_time_partition
from pixflat.sources.tables import TableFolder
from tests.compare import rows_of_spark

HOUR = {"year": 2024, "month": 1, "day": 10, "hour": 6}


def test_catalog_scan_prunes_partitions(spark):
    table = "arrivals_by_hour"
    rows = spark.createDataFrame([("a", 2024, 1, 10, 6), ("b", 2024, 1, 10, 7)], "id string, year int, month int, day int, hour int")
    rows.write.partitionBy(*HOUR).option("path", scratch_path(spark, table)).saveAsTable(table)
    found = scan_catalog_pruned(spark, table, HOUR)
    filters = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert all(f"{k}#" in filters for k in HOUR)
    assert [r.id for r in found.collect()] == ["a"]


def test_missing_time_folders(spark):
    root = scratch_path(spark, "raw")
    rows = spark.createDataFrame([("a", 2024, 1, 10, 6)], "id string, year int, month int, day int, hour int")
    rows.write.partitionBy(*HOUR).parquet(root)
    assert scan_time_partition(spark, root, HOUR, rows.schema).count() == 1
    assert scan_time_partition(spark, root, {**HOUR, "hour": 7}, rows.schema).count() == 0
    with pytest.raises(FileNotFoundError):
        scan_time_partition(spark, f"{root}-other", HOUR, rows.schema)


def test_values_after_conforming_flattening_and_exploding(spark):
    raw = spark.sql(
        """SELECT '12,5' AS bad, '2024-01-02' AS day, named_struct('amount', '7.129', 'legs',
             array(named_struct('code', '01', 'n', '3'), named_struct('code', NULL, 'n', 'x')), 'extra', 1) AS message
           UNION ALL SELECT NULL, '02/01/2024', NULL"""
    )
    declared = spark.createDataFrame(
        [], "bad decimal(18,2), day date, message struct<legs: array<struct<n: int, code: string>>, amount: decimal(18,2), absent: string>"
    ).schema
    first, second = conform_types(raw, declared).collect()
    assert (first.bad, first.day, first.message.amount, first.message.absent) == (None, date(2024, 1, 2), Decimal("7.13"), None)
    assert [tuple(leg) for leg in first.message.legs] == [(3, "01"), (None, None)]
    assert tuple(second) == (None, None, None)

    flat = conform_flat(raw, declared)
    assert rows_of_spark(flat) == rows_of_spark(flatten_structs(conform_types(raw, declared)))
    exploded = explode_keep_empty(flat, "message_legs")
    assert {(r.message_amount, r.message_legs and tuple(r.message_legs)) for r in exploded.collect()} == {
        (Decimal("7.13"), (3, "01")), (Decimal("7.13"), (None, None)), (None, None),
    }
    pairs = expand_leg_pairs(flat.selectExpr("message_legs AS d", "slice(message_legs, 1, 1) AS c"), "d", "c", positions=True)
    assert {(r.debit_pos, r.d_code, r.credit_pos, r.c_code) for r in pairs.collect()} == {(1, "01", 1, "01"), (2, None, 1, "01"), (None,) * 4}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return TableFolder(spark, f"{data_dir}/sf0.001")


def test_stopped_backfill_goes_on(spark, tables):
    members = filter_active_members(tables.registry, HOME_CODE)
    out, progress = scratch_path(spark, "wide"), scratch_path(spark, "progress")
    hours = (datetime(2024, 1, 10, 0), datetime(2024, 1, 10, 11))

    def run(**options):
        return backfill_hour_range(
            spark, tables.events, tables.event_schema, lambda _: members, out, progress, *hours, HOME_CODE, hours_per_chunk=4, **options
        )

    assert run(stop_after_chunks=1) == [f"20240110{h:02}" for h in range(4)]
    assert {r.hour for r in spark.read.parquet(out).select("hour").distinct().collect()} <= set(range(4))
    assert run() == [f"20240110{h:02}" for h in range(4, 12)]
    assert run() == []
    rows = tables.events.where("month = 1 and day = 10 and hour < 12")
    expected = build_wide_table(rows, tables.event_schema, members, HOME_CODE, None)
    published = spark.read.parquet(out)
    assert rows_of_spark(published.select(sorted(published.columns))) == rows_of_spark(expected.select(sorted(expected.columns)))


def test_valid_and_invalid_rows_part(spark, tables):
    checked, root = validate_raw_events(tables.events, tables.event_schema), scratch_path(spark, "validated")
    counts = route_validated(checked, root)
    routes = {r.route: r for r in spark.read.parquet(root).groupBy("route").agg({"*": "count"}).collect()}
    assert {name: r["count(1)"] for name, r in routes.items()} == {"valid": counts["valid"], "quarantine": counts["invalid"]}
    assert counts["valid"] > 0 and counts["invalid"] > 0
    assert counts["valid"] + counts["invalid"] == tables.events.count()
    assert spark.read.parquet(f"{root}/route=valid").where("size(reasons) > 0").count() == 0
    assert spark.read.parquet(f"{root}/route=quarantine").where("size(reasons) = 0").count() == 0
