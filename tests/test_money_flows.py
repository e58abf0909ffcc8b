"""Rings, ranks and traced payments against direct computations on small payments, which are
made up for the test."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from pixflat.operators.graph import flow_rank
from pixflat.plans.flows import DAY, payment_rings, trace_fraud_funds
from pixflat.session import setting


def _rings(payments: set[tuple[str, str, int]], width: int) -> dict[tuple, float]:
    """Every way over three or four payments that comes back to its start."""
    found: dict[tuple, int] = {}

    def follow(way: list[tuple[str, str, int]]) -> None:
        for a, b, t in payments:
            if a != way[-1][1] or t <= way[-1][2] or t - way[0][2] > width:
                continue
            accounts = [p[0] for p in way] + [a]
            if b == accounts[0] and len(accounts) >= 3:
                i = accounts.index(min(accounts))
                ring = tuple(accounts[i:] + accounts[:i])
                found[ring] = min(found.get(ring, width), t - way[0][2])
            elif b not in accounts and len(accounts) < 4:
                follow([*way, (a, b, t)])

    for p in payments:
        follow([p])
    return {ring: took / 1e6 for ring, took in found.items()}


def test_rings_with_a_hub_ties_and_repeated_payments(spark):
    draw = random.Random(4)
    accounts = ["hub"] * 6 + list("abcdefghij")
    # few distinct times, so that many payments share one or lie exactly seven days apart
    drawn = [(draw.choice(accounts), draw.choice(accounts), draw.randrange(60) * DAY // 2) for _ in range(220)]
    payments = [p for p in drawn if p[0] != p[1]]
    expected = _rings(set(payments), 7 * DAY)
    assert {len(r) for r in expected} == {3, 4} and any("hub" in r for r in expected)
    rows = payment_rings(spark.createDataFrame(payments + payments[:50], "payer string, payee string, t long")).collect()
    got = {tuple(a for a in r[:4] if a is not None): r.fastest_seconds for r in rows}
    assert len(rows) == len(got) and got == expected


def test_exactly_seven_days_is_in_time(spark):
    def rings(last: int) -> int:
        rows = [("a", "b", 5), ("b", "c", 6), ("c", "a", last)]
        return payment_rings(spark.createDataFrame(rows, "payer string, payee string, t long")).count()

    assert (rings(5 + 7 * DAY), rings(6 + 7 * DAY), rings(6)) == (1, 0, 0)


def test_rank_solves_its_equation(spark):
    draw = random.Random(2)
    weights = {(f"n{draw.randrange(12)}", "hub"): draw.randrange(1, 9) for _ in range(20)}
    weights |= {(f"n{draw.randrange(30)}", f"n{draw.randrange(30, 40)}"): draw.randrange(1, 4) for _ in range(40)}
    weights |= {("hub", "n1"): 5, ("x", "y"): 1, ("y", "x"): 2}  # x and y keep everything to themselves
    nodes = sorted({n for edge in weights for n in edge})
    step = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weights.items():
        step[nodes.index(b), nodes.index(a)] = w
    step = np.where(step.sum(0) > 0, step / np.maximum(step.sum(0), 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.node: r["rank"] for r in flow_rank(spark.createDataFrame([(*e, w) for e, w in weights.items()], "src string, dst string, weight long")).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[n] - r) <= 0.001 * r for n, r in zip(nodes, exact, strict=True))
    assert flow_rank(spark.createDataFrame([], "src string, dst string, weight long")).count() == 0


def test_ranking_deals_out_the_edges_once(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 2), ("b", "c", 1)], "src string, dst string, weight long")
    plans, checkpoint = [], type(edges).checkpoint

    def spy(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args)

    monkeypatch.setattr(type(edges), "checkpoint", spy)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        flow_rank(edges)
    assert "hashpartitioning(src" in plans[0]
    assert len(plans) > 2 and not any("hashpartitioning(src" in plan for plan in plans[1:])


LEGS = "array<struct<meio_pagamento: struct<dados: struct<dados_conta: struct<codigo_conta: string>>>>>"
EVENTS = f"""cod_idef_trsf_spi string, cod_idef_orig_trsf_finn_insn string, cod_situ_trsf_spi string, dat_hor_evnt timestamp_ntz,
txt_mens_trsf_spi struct<debitos: {LEGS}, creditos: {LEGS}, dados_med: struct<id_fim_a_fim_med_devolucao_original: string>>"""


def test_traced_money(spark):
    draw = random.Random(6)
    transfers = [(f"T{i}", draw.sample("abcdefghijklmnopq", 2), draw.sample("abcdefghijklmnopq", 1), draw.randrange(240) * DAY // 8) for i in range(60)]
    transfers += [("from", ["p"], ["q1"], 0), ("same", ["q1"], ["q2"], 0), ("last", ["q1"], ["q3"], 7 * DAY), ("late", ["q1"], ["q4"], 7 * DAY + 1)]

    def legs(accounts):
        return [((((a,),),),) for a in [*accounts, None]]

    start = F.lit("2024-01-01").cast("timestamp_ntz")
    rows = [(i, None, "FINALIZACAO_CREDITO_PROCESSADA", t, (legs(a), legs(b), None)) for i, a, b, t in transfers]
    disputed = {"T0", "T7", "from"}
    rows += [(f"R{i}", i, "FINALIZACAO_DEVOLUCAO_CREDITO_PROCESSADA", 0, (legs("a"), None, ("claim",))) for i in disputed]
    raw = spark.createDataFrame(rows + rows[:9], EVENTS.replace("dat_hor_evnt timestamp_ntz", "t long"))
    at = F.timestamp_add("MICROSECOND", F.col("t"), start).cast("timestamp_ntz")
    got = {r.cod_idef_trsf_spi: r.hops for r in trace_fraud_funds(raw.withColumn("dat_hor_evnt", at)).collect()}

    expected = dict.fromkeys(disputed, 0)
    while True:
        after = dict(expected)
        for (i, _, paid, t), (j, payers, _, u) in product(transfers, transfers):
            if i in expected and set(paid) & set(payers) and 0 < u - t <= 7 * DAY:
                after[j] = min(after.get(j, 99), expected[i] + 1)
        if after == expected:
            break
        expected = after
    assert got == expected and max(got.values()) > 2
    assert "last" in got and "late" not in got and "same" not in got
