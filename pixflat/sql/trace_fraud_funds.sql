WITH RECURSIVE rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
refunds AS (SELECT DISTINCT cod_idef_trsf_spi AS id FROM transfer_events WHERE cod_idef_orig_trsf_finn_insn IS NOT NULL),
times AS (
  SELECT e.cod_idef_trsf_spi AS id, min(e.dat_hor_evnt) AS t
  FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
  WHERE r.code = 'ACCC' AND e.cod_idef_trsf_spi NOT IN (SELECT id FROM refunds) GROUP BY ALL
),
sent AS (
  SELECT DISTINCT id, t, a FROM times JOIN (
    SELECT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.debitos).meio_pagamento.dados.dados_conta.codigo_conta AS a
    FROM transfer_events) USING (id) WHERE a IS NOT NULL
),
received AS (
  SELECT DISTINCT id, t, a FROM times JOIN (
    SELECT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.dados_conta.codigo_conta AS a
    FROM transfer_events) USING (id) WHERE a IS NOT NULL
),
follows AS MATERIALIZED (
  SELECT DISTINCT r.id AS id, s.id AS next FROM received r JOIN sent s ON s.a = r.a AND s.t > r.t AND s.t <= r.t + INTERVAL 7 DAY
),
traced(id, hops) AS (
  SELECT id, 0 FROM times WHERE id IN (
    SELECT cod_idef_orig_trsf_finn_insn FROM transfer_events
    WHERE txt_mens_trsf_spi.dados_med.id_fim_a_fim_med_devolucao_original IS NOT NULL)
  UNION
  SELECT f.next, traced.hops + 1 FROM traced JOIN follows f ON f.id = traced.id
)
SELECT id AS cod_idef_trsf_spi, t AS traced_at, min(hops)::INT AS hops FROM traced JOIN times USING (id) GROUP BY ALL
