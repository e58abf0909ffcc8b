"""Repair, restatement and compaction of a published table: what they change, and what not."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pixflat import HOME_CODE
from pixflat.operators.members import filter_active_members
from pixflat.plans import compact
from pixflat.plans.checked import publish_checked_hours
from pixflat.plans.compact import compact_hour_partitions
from pixflat.plans.erase import bare_tax_id, erase_personal_data
from pixflat.plans.repair import repair_published_hours, restate_member_scope
from pixflat.plans.wide_table import build_wide_table
from pixflat.session import list_children, remove_own, scratch_path
from pixflat.sinks.parquet import sink_partitioned_append
from pixflat.sources.tables import TableFolder
from tests.compare import rows_of_spark

DAY = "year=2024/month=1/day=10"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return TableFolder(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def events(tables):
    """Six arrival hours, written once."""
    path = scratch_path(tables.spark, "hours")
    tables.events.where("month = 1 and day = 10 and hour between 6 and 11").write.parquet(path)
    return tables.spark.read.parquet(path)


@pytest.fixture(scope="module")
def members(tables):
    return filter_active_members(tables.registry, HOME_CODE)


def publish(tables, events, members, path):
    sink_partitioned_append(build_wide_table(events, tables.event_schema, members, HOME_CODE, None), path)


def files(spark, path):
    hours = list_children(spark, f"{path}/{DAY}")
    return {h: [f for f in list_children(spark, f"{path}/{DAY}/{h}") if not f.startswith(".")] for h in hours}


def same_rows(spark, path, other):
    rows = spark.read.parquet(path)
    return rows_of_spark(rows.select(sorted(rows.columns))) == rows_of_spark(other.select(sorted(other.columns)))


def test_only_faulty_hours_are_republished(spark, tables, events, members):
    path = scratch_path(spark, "wide")
    publish(tables, events.where("hour in (6, 7, 8)"), members, path)
    publish(tables, events.where("hour = 7"), members, path)  # hour 7 twice, 9 to 11 not at all
    before = files(spark, path)
    months = []

    def members_for(run_ts):
        months.append(f"{run_ts:%Y-%m}")
        return members

    report = repair_published_hours(events, tables.event_schema, members_for, path, HOME_CODE).collect()
    assert {r.hour for r in report if r.repaired} == {7, 9, 10, 11}
    assert all(r.rows_after == r.expected_rows for r in report)
    assert months == ["2024-01"]
    after = files(spark, path)
    assert {h for h in before if before[h] == after[h]} == {"hour=6", "hour=8"}
    assert same_rows(spark, path, build_wide_table(events, tables.event_schema, members, HOME_CODE, None))
    again = repair_published_hours(events, tables.event_schema, members_for, path, HOME_CODE).collect()
    assert not any(r.repaired for r in again)
    assert files(spark, path) == after


def test_restated_table_equals_a_fresh_one(spark, tables, events, members):
    # the wrong list lacks the members and holds the largest other institution instead
    wrong = spark.createDataFrame([("18273645",)], "member_code string")
    path = scratch_path(spark, "wide")
    publish(tables, events, wrong, path)
    before = files(spark, path)
    report = restate_member_scope(events, tables.event_schema, members, path, HOME_CODE).collect()
    changed = {f"hour={r.hour}" for r in report if r.rewritten}
    assert changed and all(r.rewritten == (r.n_scope_changed > 0) for r in report)
    assert sum(r.n_account_changed for r in report) > 0
    after = files(spark, path)
    assert {h for h in before if before[h] != after[h]} == changed
    assert same_rows(spark, path, build_wide_table(events, tables.event_schema, members, HOME_CODE, None))
    again = restate_member_scope(events, tables.event_schema, members, path, HOME_CODE).collect()
    assert not any(r.rewritten for r in again)
    assert files(spark, path) == after


def test_restating_passes_on_rows_of_other_participants(spark, tables, events, members):
    wrong = spark.createDataFrame([("18273645",)], "member_code string")
    path = scratch_path(spark, "wide")
    wide = build_wide_table(events, tables.event_schema, wrong, HOME_CODE, None).withColumn("note", F.lit("as published"))
    sink_partitioned_append(wide, path)
    report = restate_member_scope(events, tables.event_schema, members, path, HOME_CODE).collect()
    rewritten = spark.read.option("mergeSchema", True).parquet(path).where(F.col("hour").isin([r.hour for r in report if r.rewritten]))
    pair = ["cod_pati_spi_emio", "cod_pati_spi_favo", "hour"]
    rebuilt = rewritten.where("note is null").select(pair).distinct()
    assert rebuilt.count() > 0
    assert 0 < rewritten.where("note is not null").count() > rewritten.where("note is null").count()
    assert rewritten.where("note is not null").join(rebuilt, pair).isEmpty()


def test_restating_refuses_hours_that_lack_rows(spark, tables, events, members):
    wrong = spark.createDataFrame([("18273645",)], "member_code string")
    path = scratch_path(spark, "wide")
    publish(tables, events.where("minute < 30"), wrong, path)
    before = files(spark, path)
    with pytest.raises(ValueError, match="repair them first"):
        restate_member_scope(events, tables.event_schema, members, path, HOME_CODE)
    assert files(spark, path) == before


@pytest.fixture
def scattered(spark, tables, events, members):
    path = scratch_path(spark, "wide")
    for part in range(3):
        publish(tables, events.where(F.col("minute") % 3 == part), members, path)
    return path


def test_compaction_keeps_rows_and_fills_files(spark, scattered):
    rows = rows_of_spark(spark.read.parquet(scattered))
    report = compact_hour_partitions(spark, scattered, rows_per_file=10).collect()
    assert max(r.n_files for r in report) > 1
    assert all(r.n_files == -(-r.n_rows // 10) for r in report)
    after = files(spark, scattered)
    assert {int(h[5:]): len(f) for h, f in after.items()} == {r.hour: r.n_files for r in report}
    assert rows_of_spark(spark.read.parquet(scattered)) == rows
    compact_hour_partitions(spark, scattered, rows_per_file=10)
    assert files(spark, scattered) == after
    assert all(r.n_files == 1 for r in compact_hour_partitions(spark, scattered).collect())
    assert rows_of_spark(spark.read.parquet(scattered)) == rows


def test_compaction_shuffles_no_wide_rows(spark, scattered, monkeypatch):
    plans, sink = [], compact.sink_overwrite_partitions

    def spy(df, path, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        sink(df, path, **options)

    monkeypatch.setattr(compact, "sink_overwrite_partitions", spy)
    assert all(r.n_files == 1 for r in compact_hour_partitions(spark, scattered).collect())
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("compaction_")]


def test_compaction_stopped_part_way_loses_no_hour(spark, scattered, monkeypatch):
    rows = rows_of_spark(spark.read.parquet(scattered))

    def stopped(copy, path, rows_per_file):
        remove_own(spark, f"{path}/{DAY}/hour=8")  # as between the removal of the old folder and the new one's arrival
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(compact, "_replace_hours", stopped)
        with pytest.raises(RuntimeError):
            compact_hour_partitions(spark, scattered)
    assert rows_of_spark(spark.read.parquet(scattered)) != rows
    assert all(r.n_files == 1 for r in compact_hour_partitions(spark, scattered).collect())
    assert rows_of_spark(spark.read.parquet(scattered)) == rows


def test_hour_of_the_next_month_takes_its_members(spark, tables, members):
    """An hour is published a few hours later, in the last night of a month with the next list."""
    last = tables.events.where("month = 1 and day = 31 and hour >= 18")
    months = []

    def members_for(run_ts: datetime):
        months.append(f"{run_ts:%Y-%m}")
        return members

    report = repair_published_hours(last, tables.event_schema, members_for, scratch_path(spark, "wide"), HOME_CODE).collect()
    assert report and all(r.repaired for r in report)
    assert months == ["2024-01", "2024-02"]


def test_forgotten_people_leave_only_their_hours(spark, tables, events, members):
    path = scratch_path(spark, "wide")
    publish(tables, events, members, path)
    wide = build_wide_table(events, tables.event_schema, members, HOME_CODE, None)
    before, n_rows = files(spark, path), wide.count()
    payer, payee = (wide.where(f"hour = 8 and {c} is not null").agg(F.min(c)).first()[0] for c in ("num_docm_cpf_cnpj_emio", "num_docm_cpf_cnpj_favo"))
    asked = [f" {payer[:3]}.{payer[3:]}", payee, "", None]

    report = erase_personal_data(spark, path, asked).collect()
    rewritten = {f"hour={r.hour}" for r in report if r.rewritten}
    after = files(spark, path)
    assert "hour=8" in rewritten and {h for h in before if before[h] != after[h]} == rewritten
    assert not any(set(before[h]) & set(after[h]) for h in rewritten)
    table = spark.read.parquet(path)
    ids = ["num_docm_cpf_cnpj_emio", "num_docm_cpf_cnpj_favo", "cod_chav_dict", "num_cpf_cnpj_orig_iniz"]
    assert table.count() == n_rows
    assert table.where(" or ".join(f"translate({c}, '.-/ ', '') in ('{payer}', '{payee}')" for c in ids)).isEmpty()
    # the rows of everyone else are as they were, names and notes included
    others = [~F.coalesce(bare_tax_id(c).isin(payer, payee), F.lit(False)) for c in ids]
    untouched = wide.where(others[0] & others[1] & others[2] & others[3])
    assert sum(r.n_erased for r in report) == n_rows - untouched.count() > 0
    columns = sorted(wide.columns)
    assert rows_of_spark(untouched.select(columns))[1] <= rows_of_spark(table.select(columns))[1]
    assert not any(r.rewritten for r in erase_personal_data(spark, path, asked).collect())
    assert files(spark, path) == after


def test_faulty_hours_are_held_back(spark, tables, events, members):
    place = scratch_path(spark, "checked")
    faulty = F.when(F.col("hour").isin(7, 9), F.lit(None)).otherwise(F.col("txt_mens_trsf_spi.valor"))
    spoilt = events.withColumn("txt_mens_trsf_spi", F.col("txt_mens_trsf_spi").withField("valor", faulty))

    def run(rows):
        limits = {"most_without_amount": 0.5, "most_without_scope": 1.0}
        report = publish_checked_hours(rows, tables.event_schema, members, f"{place}/table", f"{place}/held", HOME_CODE, **limits)
        return {r.hour: r.published for r in report.collect()}

    def built(hours):
        return build_wide_table(spoilt.where(hours), tables.event_schema, members, HOME_CODE, None)

    first = run(spoilt.where("hour < 10"))
    assert first == {6: True, 7: False, 8: True, 9: False}
    before = files(spark, f"{place}/table")
    assert run(spoilt) == first | {10: True, 11: True}
    after = files(spark, f"{place}/table"), files(spark, f"{place}/held")
    assert all(after[0][h] == before[h] for h in before)
    assert same_rows(spark, f"{place}/table", built("hour not in (7, 9)"))
    assert same_rows(spark, f"{place}/held", built("hour in (7, 9)"))
    assert run(spoilt) == first | {10: True, 11: True}
    assert (files(spark, f"{place}/table"), files(spark, f"{place}/held")) == after
