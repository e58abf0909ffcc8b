from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from pixflat import HOME_CODE
from pixflat.operators.members import filter_active_members
from pixflat.plans import backfill, checked, quality
from pixflat.session import scratch_path
from pixflat.sources.tables import TableFolder


def test_validation_writes_without_a_sort(spark, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(int(spark.conf.get(name)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(name)
    rows = spark.range(10).withColumn("reasons", F.when(F.col("id") % 2 == 0, F.array(F.lit("made up"))).otherwise(F.array().cast("array<string>")))
    assert quality.route_validated(rows, scratch_path(spark, "routed")) == {"valid": 5, "invalid": 5}
    assert seen == [2] and spark.conf.get(name) == before


def test_backfill_spreads_rows_by_hour(spark, data_dir):
    t, out = TableFolder(spark, f"{data_dir}/sf0.001"), scratch_path(spark, "wide")
    members = filter_active_members(t.registry, HOME_CODE)
    hours = datetime(2024, 1, 10, 0), datetime(2024, 1, 10, 23)
    backfill.backfill_hour_range(spark, t.events.repartition(4), t.event_schema, lambda _: members, out, scratch_path(spark, "progress"), *hours, HOME_CODE)
    folders = Counter(path.rsplit("/", 1)[0] for path in spark.read.parquet(out).inputFiles())
    assert len(folders) > 1 and set(folders.values()) == {1}


def test_checked_hours_are_shuffled_once(spark, data_dir, monkeypatch):
    t, plans, sink = TableFolder(spark, f"{data_dir}/sf0.001"), [], checked.sink_overwrite_partitions

    def spy(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        sink(df, path)

    monkeypatch.setattr(checked, "sink_overwrite_partitions", spy)
    path, held = scratch_path(spark, "wide"), scratch_path(spark, "held")
    members = filter_active_members(t.registry, HOME_CODE)
    checked.publish_checked_hours(t.events, t.event_schema, members, path, held, HOME_CODE)
    assert ["Rebalance" in plan for plan in plans] == [True] + [False] * (len(plans) - 1)
    folders = Counter(file.rsplit("/", 1)[0] for file in spark.read.parquet(path).inputFiles())
    assert len(plans) > 1 and set(folders.values()) == {1}
