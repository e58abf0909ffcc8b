WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
times AS (
  SELECT e.cod_idef_trsf_spi AS id, epoch_us(min(e.dat_hor_evnt)) AS t
  FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix) WHERE r.code = 'ACCC' GROUP BY ALL
),
payers AS (
  SELECT DISTINCT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.debitos).meio_pagamento.dados.dados_conta.codigo_conta AS a FROM transfer_events
),
payees AS (
  SELECT DISTINCT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.dados_conta.codigo_conta AS b FROM transfer_events
),
p AS MATERIALIZED (SELECT DISTINCT a, b, t FROM times JOIN payers USING (id) JOIN payees USING (id) WHERE a <> b),
found AS (
  SELECT [p1.a, p2.a, p3.a] AS ring, p3.t - p1.t AS took
  FROM p p1 JOIN p p2 ON p2.a = p1.b AND p2.t > p1.t JOIN p p3 ON p3.a = p2.b AND p3.t > p2.t AND p3.b = p1.a
  UNION ALL
  SELECT [p1.a, p2.a, p3.a, p4.a], p4.t - p1.t
  FROM p p1 JOIN p p2 ON p2.a = p1.b AND p2.t > p1.t JOIN p p3 ON p3.a = p2.b AND p3.t > p2.t AND p3.b <> p1.a
  JOIN p p4 ON p4.a = p3.b AND p4.t > p3.t AND p4.b = p1.a
  WHERE p3.a <> p1.a AND p4.a <> p2.a
),
turned AS (
  SELECT ring[list_position(ring, list_min(ring)):] || ring[:list_position(ring, list_min(ring)) - 1] AS ring, took
  FROM found WHERE took <= 7 * 86400000000::BIGINT
)
SELECT ring[1] AS account_1, ring[2] AS account_2, ring[3] AS account_3, ring[4] AS account_4, min(took) / 1e6 AS fastest_seconds
FROM turned GROUP BY ring
