"""The current state of transfers, and the copy for analysts."""

import hashlib

import pytest

from pixflat import HOME_CODE
from pixflat.operators.members import filter_active_members
from pixflat.operators.pseudonyms import IDENTIFIERS, LEFT_OUT, TAX_IDS, pseudonymise
from pixflat.plans.current import current_events, publish_current_transfers
from pixflat.plans.wide_table import build_wide_table
from pixflat.session import scratch_path
from pixflat.sources.tables import TableFolder
from tests.compare import rows_of_spark

SCHEMA = "cod_idef_trsf_spi string, cod_situ_trsf_spi string, dat_hor_evnt timestamp_ntz, detail struct<a: int, b: int>, note string, year int, month int, day int, hour int, minute int"


def current(spark, *rows):
    """``rows``: status, event time, detail, note, arrival minute of one made-up transfer."""
    events = spark.sql(
        "SELECT * FROM VALUES "
        + ", ".join(f"('t', {s}, timestamp_ntz'2024-01-01 {t}', {d}, {n}, 2024, 1, 1, 0, {m})" for s, t, d, n, m in rows)
        + " AS v(cod_idef_trsf_spi, cod_situ_trsf_spi, dat_hor_evnt, detail, note, year, month, day, hour, minute)"
    )
    (row,) = current_events(events).collect()
    return row


def test_missing_details_dont_erase_earlier_ones(spark):
    row = current(
        spark,
        ("'A'", "10:00:00", "named_struct('a', 1, 'b', 2)", "'first'", 1),
        ("'B'", "11:00:00", "named_struct('a', 3, 'b', CAST(NULL AS INT))", "NULL", 2),
        ("NULL", "12:00:00", "NULL", "NULL", 3),
    )
    assert (row.cod_situ_trsf_spi, row.note, row.minute) == (None, "first", 3)
    assert tuple(row.detail) == (3, None)  # a struct counts as a whole


def test_ties_go_to_the_greatest_status_then_the_latest_arrival(spark):
    row = current(
        spark,
        ("'B'", "10:00:00", "NULL", "'early'", 1),
        ("'B'", "10:00:00", "NULL", "'late'", 9),
        ("'A'", "10:00:00", "NULL", "'lower'", 10),
        ("NULL", "10:00:00", "NULL", "'lowest'", 11),
    )
    assert (row.cod_situ_trsf_spi, row.note) == ("B", "late")


def test_events_are_not_sorted_before_the_shuffle(spark, tables):
    plan = current_events(tables.events)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange", 1)[1]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return TableFolder(spark, f"{data_dir}/sf0.001")


def test_a_rerun_replaces_the_table(spark, tables):
    members, path = filter_active_members(tables.registry, HOME_CODE), scratch_path(spark, "current")
    publish_current_transfers(tables.events.union(tables.events), tables.event_schema, members, HOME_CODE, path)
    first = rows_of_spark(spark.read.parquet(path))
    assert len(first[0]) == 71  # every published column and the legs' positions
    publish_current_transfers(tables.events, tables.event_schema, members, HOME_CODE, path)
    assert rows_of_spark(spark.read.parquet(path)) == first


def test_tokens_link_columns_and_name_nobody(spark, tables):
    wide = build_wide_table(tables.events, tables.event_schema, filter_active_members(tables.registry, HOME_CODE), HOME_CODE, None)
    copy = pseudonymise(wide, "secret")
    assert set(wide.columns) - set(copy.columns) == set(LEFT_OUT)
    hidden = [c for c in copy.columns if c in TAX_IDS or c == "cod_chav_dict" or c.startswith(tuple(p[:-1] for p in IDENTIFIERS[1:]))]
    assert len(hidden) == 11
    for row in copy.select(hidden).distinct().collect():
        assert all(v is None or (len(v) == 64 and set(v) <= set("0123456789abcdef")) for v in row)
    paying = {r[0] for r in copy.select("num_unic_cont_emio").collect()}
    assert paying & {r[0] for r in copy.select("num_unic_cont_favo").collect()} - {None}


def test_punctuation_of_tax_ids_doesnt_matter(spark):
    # tax ids made up for the test
    rows = spark.createDataFrame([("123.456-7", "1234567", "n/a", None)], "num_docm_cpf_cnpj_emio string, num_docm_cpf_cnpj_favo string, num_cpf_cnpj_orig_iniz string, num_cont_emio string")
    expected = hashlib.sha256(b"k1234567").hexdigest()
    assert tuple(pseudonymise(rows, "k").first()) == (expected, expected, None, None)
