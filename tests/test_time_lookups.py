"""As-of joins, stored hourly sketches and reports on times, against direct computations."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pixflat.operators.approx import quantiles_per_group
from pixflat.operators.asof import join_as_of
from pixflat.plans.payer_sketches import distinct_payers, store_payer_sketches
from pixflat.plans.reports import credit_delay_by_participant
from pixflat.session import scratch_path

START = datetime(2024, 1, 1)


def test_version_in_force(spark):
    draw = random.Random(3)
    versions = [(draw.choice(["a", "b", None]), draw.choice([None, *range(0, 50, 5)]), draw.choice([None, 1, 2, 10]), f"v{i}") for i in range(60)]
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.randrange(60)) for i in range(300)]
    table = spark.createDataFrame(versions, "code string, since int, number int, name string")
    events = spark.createDataFrame(rows, "id int, code string, at int")
    found = join_as_of(events, table, "code", "at", "since", order=["number"], values=["number", "name"]).collect()
    assert len(found) == len(rows)
    for r in found:
        past = [v for v in versions if v[0] == r.code is not None and v[1] is not None and v[1] <= r["at"]]
        best = max(((v[1], v[2] or 0, v[3]) for v in past), default=(None, None, None))
        assert (r.since, r.number or 0, r.name) == (best[0], best[1] or 0, best[2])


def test_versions_joined_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr("pixflat.operators.asof.bounded_broadcast", lambda df: df)
    versions = spark.createDataFrame([("a", 1), ("a", 5)], "code string, since int")
    events = spark.createDataFrame([("a", i) for i in range(8)], "code string, at int")
    found = {r["at"]: r.since for r in join_as_of(events, versions, "code", "at", "since").collect()}
    assert found == {0: None, **dict.fromkeys(range(1, 5), 1), **dict.fromkeys(range(5, 8), 5)}


def test_periods_from_stored_sketches(spark):
    draw = random.Random(8)
    payments = [(START + timedelta(hours=draw.choice([*range(40), 200, 230])), [f"acc{draw.randrange(50)}", None]) for _ in range(400)]
    payments.append((START + timedelta(hours=500), None))
    path = scratch_path(spark, "sketches")
    events = spark.createDataFrame(payments, "dat_hor_evnt timestamp_ntz, accounts array<string>")
    for part in (events.limit(100), events, events):  # rows of an hour come in several batches, some twice
        store_payer_sketches(part, F.col("accounts"), path)
    found = distinct_payers(spark, path, {"six": 6, "week": 168}).collect()
    assert {r.event_hour for r in found} == {t for t, _ in payments} and len(found) == len({t for t, _ in payments})
    for r in found:
        for name, hours in (("six", 6), ("week", 168)):
            inside = {a[0] for t, a in payments if a and r.event_hour - timedelta(hours=hours) < t <= r.event_hour}
            assert abs(r[name] - len(inside)) <= 0.1 * len(inside)


def test_percentiles_are_amounts_that_occur(spark):
    amounts = ["1234567890123456.78", "1234567890123456.79", "0.01", "9999999999999999.99"]
    rows = spark.createDataFrame([("x", a) for a in amounts] + [(None, amounts[0])], "channel string, amount string")
    rows = rows.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    for r in quantiles_per_group(rows, "channel", "amount", {"low": 0.3, "high": 0.99}).collect():
        assert str(r.low) in amounts and str(r.high) in amounts
        assert r.n == (4 if r.channel else 1)


def test_delays_of_one_busy_participant(spark):
    """Every transfer goes to one institution, most within the same second."""
    rows = []
    for i in range(500):
        at = START + timedelta(minutes=i)
        delay = timedelta(microseconds=i * 997) if i % 10 else timedelta(seconds=i)
        leg = [{"meio_pagamento": {"dados": {"dados_conta": {"id_sistema_pagamento_brasileiro": "1"}}}}]
        rows += [(f"t{i}", "FINALIZACAO_DEBITO_PROCESSADA", at, {"creditos": leg}), (f"t{i}", "FINALIZACAO_CREDITO_PROCESSADA", at + delay, None)]
    schema = (
        "cod_idef_trsf_spi string, cod_situ_trsf_spi string, dat_hor_evnt timestamp_ntz, txt_mens_trsf_spi struct<creditos: array<struct<"
        "meio_pagamento: struct<dados: struct<dados_conta: struct<id_sistema_pagamento_brasileiro: string>>>>>>"
    )
    (found,) = credit_delay_by_participant(spark.createDataFrame(rows, schema)).collect()
    delays = sorted((b[2] - a[2]).total_seconds() for a, b in zip(rows[::2], rows[1::2]))
    assert (found.n_transfers, found.median_seconds, found.p99_seconds, found.max_seconds) == (500, delays[249], delays[494], delays[-1])


def test_stream_reports_debits_before_it_ends(spark):
    """Made-up transfers: settled, settled late, never settled, and credited before the debit arrives."""
    from pixflat.streaming.jobs import raw_event_stream, read_unsettled_debits, stream_unsettled_debits

    debit, credit = "FINALIZACAO_DEBITO_PROCESSADA", "FINALIZACAO_CREDITO_PROCESSADA"
    minute = timedelta(minutes=1)
    first = [("in time", debit, START), ("in time", credit, START + 30 * minute), ("late", debit, START), ("late", credit, START + 31 * minute), ("never", debit, START), ("never", debit, START), ("early credit", credit, START + minute)]
    second = [("early credit", debit, START), ("never", debit, START), ("new", debit, START + timedelta(days=9))]
    last = [("open", debit, START + timedelta(days=10)), ("new", credit, START + timedelta(days=9))]
    landing, sink, checkpoint = (scratch_path(spark, label) for label in ("landing", "sink", "checkpoint"))
    schema = "cod_idef_trsf_spi string, cod_situ_trsf_spi string, dat_hor_evnt timestamp_ntz"
    reported = []
    for rows in (first, second, last):
        landed = spark.createDataFrame(rows, schema)
        landed.coalesce(1).write.mode("append").parquet(landing)
        stream_unsettled_debits(raw_event_stream(spark, landing, landed.schema), sink, checkpoint).awaitTermination()
        reported.append(sorted(r[0] for r in spark.read.parquet(sink).collect()))
    assert reported == [[], ["late", "never"], ["late", "never"]]
    every = read_unsettled_debits(spark, sink, spark.read.parquet(landing)).collect()
    assert sorted((r[0], r[1]) for r in every) == [("late", START), ("never", START), ("open", START + timedelta(days=10))]


def test_streams_keep_few_state_partitions(spark):
    from pixflat.session import list_children, setting
    from pixflat.streaming.jobs import raw_event_stream, stream_unsettled_debits

    landed = spark.createDataFrame([("made up", "FINALIZACAO_DEBITO_PROCESSADA", START)], "cod_idef_trsf_spi string, cod_situ_trsf_spi string, dat_hor_evnt timestamp_ntz")
    landing, sink, checkpoint = (scratch_path(spark, label) for label in ("landing", "sink", "checkpoint"))
    landed.write.parquet(landing)
    most = 2 * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.shuffle.partitions", most + 5):
        stream_unsettled_debits(raw_event_stream(spark, landing, landed.schema), sink, checkpoint).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 5)
    partitions = [name for name in list_children(spark, f"{checkpoint}/state/0") if name.isdigit()]
    assert len(partitions) == most
