"""Jobs whose output has no single SQL statement, checked against brute force or bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pixflat import jobs
from tests.compare import duck

PAIR_COUNT = """
SELECT coalesce(sum(greatest(1, coalesce(len(txt_mens_trsf_spi.debitos), 0))
                    * greatest(1, coalesce(len(txt_mens_trsf_spi.creditos), 0))), 0)
FROM transfer_events
"""


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_wide_table_shape_and_rows(spark, folder):
    wide = jobs.build_wide_table(spark, folder)
    assert len(wide.columns) == 69 and wide.columns[-6:] == ["cod_idef_trsf_spi", "dat_trsf_pix", "year", "month", "day", "hour"]
    assert dict(wide.dtypes)["vlr_trsf_finn_insn"] == "string"
    assert dict(wide.dtypes)["vlr_devo_trsf_finn_insn"] == "decimal(18,2)"
    expected = duck(folder).sql(PAIR_COUNT).fetchall()[0][0]
    assert wide.count() == expected
    assert jobs.expand_leg_pairs(spark, folder).count() == expected
    assert jobs.amount_to_string(spark, folder).count() == expected


def test_flatten_and_explode(spark, folder):
    flat = jobs.flatten_structs(spark, folder)
    n = duck(folder).sql("SELECT count(*) FROM transfer_events").fetchall()[0][0]
    assert flat.count() == n
    assert "txt_mens_trsf_spi_valor" in flat.columns and "txt_mens_trsf_spi_prioridade" in flat.columns
    assert "txt_mens_trsf_spi_versao_layout" not in flat.columns
    d = duck(folder).sql(
        "SELECT sum(greatest(1, coalesce(len(txt_mens_trsf_spi.debitos), 0))) FROM transfer_events"
    ).fetchall()[0][0]
    assert jobs.explode_keep_empty(spark, folder).count() == d


def test_rename_feeds_both_targets(spark, folder):
    renamed = jobs.rename_by_mapping(spark, folder)
    row = renamed.select("cod_tipo_trsf_pix", "nom_tipo_trsf", "cod_tipo_iniz_pix", "cod_iniz_trsf_pix").where(
        F.col("cod_tipo_iniz_pix").isNotNull()
    ).first()
    assert row.cod_tipo_trsf_pix == row.nom_tipo_trsf and row.cod_tipo_iniz_pix == row.cod_iniz_trsf_pix
    assert len(jobs.select_present(spark, folder).columns) == 69


def test_schema_drift_report(spark, folder):
    got = {r.path: r for r in jobs.schema_drift_report(spark, folder).collect()}
    assert got["txt_mens_trsf_spi.prioridade"].status == "catalog_only"
    assert got["txt_mens_trsf_spi.versao_layout"].status == "file_only"
    assert got["txt_orig_sist"].status == "file_only"
    assert got["txt_mens_trsf_spi.valor"].status == "type_differs"
    assert got["txt_mens_trsf_spi.valor"].catalog_type == "decimal(18,2)"
    assert got["txt_mens_trsf_spi.debitos.literal"].status == "match"
    assert got["year"].status == "match"


def test_distinct_payers_within_ten_percent(spark, folder):
    est = {r.dat_trsf_pix: r.payers_estimate for r in jobs.distinct_payers_approx(spark, folder).collect()}
    exact = duck(folder).sql(
        """SELECT d, count(DISTINCT acc) FROM (
             SELECT TRY_CAST(dat_trsf_pix AS DATE) AS d,
                    unnest(txt_mens_trsf_spi.debitos).meio_pagamento.dados.dados_conta.codigo_conta AS acc
             FROM transfer_events) WHERE d IS NOT NULL AND acc IS NOT NULL GROUP BY d"""
    ).fetchall()
    assert len(exact) == len(est)
    for d, n in exact:
        assert abs(est[d] - n) <= 0.1 * n


def test_percentiles_within_rank_bound(spark, folder):
    got = {r.codigo_canal: r for r in jobs.amount_percentiles_approx(spark, folder).collect()}
    rows = duck(folder).sql(
        """SELECT DISTINCT txt_mens_trsf_spi.codigo_canal, cod_idef_trsf_spi, TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS a
           FROM transfer_events WHERE TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) IS NOT NULL"""
    ).fetchall()
    groups = defaultdict(list)
    for ch, _, a in rows:
        groups[ch].append(a)
    assert set(groups) == set(got)
    for ch, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        r = got[ch]
        assert r.n_transfers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = next(i for i, x in enumerate(amounts) if x == v) + 1
            hi = max(i for i, x in enumerate(amounts) if x == v) + 1
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (ch, q)


def test_components_match_union_find(spark, folder):
    got = {r.account: (r.component_id, r.component_size) for r in jobs.account_flow_components(spark, folder).collect()}
    edges = duck(folder).sql(
        """WITH credited AS (
             SELECT DISTINCT cod_idef_trsf_spi FROM transfer_events
             WHERE cod_situ_trsf_spi LIKE 'FINALIZACAO\\_CREDITO\\_PROCESSADA%' ESCAPE '\\'
                OR cod_situ_trsf_spi LIKE 'FINALIZACAO\\_DEVOLUCAO\\_CREDITO\\_PROCESSADA%' ESCAPE '\\'
                OR cod_situ_trsf_spi LIKE 'FINALIZACAO\\_CREDITO\\_PAGAMENTO\\_INDIRETO\\_PROCESSADA%' ESCAPE '\\'
                OR cod_situ_trsf_spi LIKE 'FINALIZACAO\\_CREDITO\\_DEVOLUCAO\\_INDIRETO\\_PROCESSADA%' ESCAPE '\\'),
           d AS (SELECT cod_idef_trsf_spi, txt_mens_trsf_spi.creditos AS cr,
                        unnest(txt_mens_trsf_spi.debitos).meio_pagamento.dados.dados_conta.codigo_conta AS payer
                 FROM transfer_events WHERE cod_idef_trsf_spi IN (SELECT * FROM credited))
           SELECT payer, unnest(cr).meio_pagamento.dados.dados_conta.codigo_conta AS payee FROM d"""
    ).fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in parent}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    expected = {x: (c, sizes[c]) for x, c in comp.items()}
    assert got == expected
