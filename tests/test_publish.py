"""The hourly run: skip on empty input, counts collected during the write, catalog visibility."""

from datetime import datetime

from pixflat import HOME_CODE
from pixflat.operators.members import filter_active_members
from pixflat.plans.wide_table import publish_wide_table
from pixflat.session import path_exists, scratch_path
from pixflat.sources.events import rows_of_partition
from pixflat.sources.tables import TableFolder


def test_empty_hour_writes_nothing(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    out = scratch_path(spark, "wide")
    run_ts = datetime(2023, 6, 1, 4, 15)
    hour = rows_of_partition(t.events, {"year": 2023, "month": 6, "day": 1, "hour": 0})
    report = publish_wide_table(spark, hour, t.event_schema, filter_active_members(t.registry, HOME_CODE), out, run_ts, HOME_CODE, table="never_created")
    assert not report.written and report.stage_rows["written"] == 0
    assert not path_exists(spark, out)
    assert not spark.catalog.tableExists("never_created")


def test_hourly_run_counts_and_catalog(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.01")
    out = scratch_path(spark, "wide")
    run_ts = datetime(2024, 1, 11, 14, 15)
    hour = rows_of_partition(t.events, {"year": 2024, "month": 1, "day": 11, "hour": 10})
    members = filter_active_members(t.registry, HOME_CODE)
    table = "hourly_run_check"
    report = publish_wide_table(spark, hour, t.event_schema, members, out, run_ts, HOME_CODE, table=table)
    n_read = hour.count()
    assert report.written and report.stage_rows["read"] == n_read
    assert report.stage_rows["enriched"] == report.stage_rows["projected"] == report.stage_rows["written"] >= n_read
    assert spark.table(table).count() == report.stage_rows["written"]
    # a second identical run doubles the partition
    publish_wide_table(spark, hour, t.event_schema, members, out, run_ts, HOME_CODE, table=table)
    assert spark.table(table).count() == 2 * report.stage_rows["written"]
