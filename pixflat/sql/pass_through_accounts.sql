WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
times AS (
  SELECT e.cod_idef_trsf_spi AS id, epoch_us(min(e.dat_hor_evnt)) AS t
  FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix) WHERE r.code = 'ACCC' GROUP BY ALL
),
received AS (
  SELECT DISTINCT id, t, account FROM times JOIN (
    SELECT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.dados_conta.codigo_conta AS account
    FROM transfer_events) USING (id) WHERE account IS NOT NULL
),
sent AS (
  SELECT DISTINCT id, t, account FROM times JOIN (
    SELECT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.debitos).meio_pagamento.dados.dados_conta.codigo_conta AS account
    FROM transfer_events) USING (id) WHERE account IS NOT NULL
),
waits AS (
  SELECT r.account, r.id, min(s.t - r.t) AS wait FROM received r
  LEFT JOIN sent s ON s.account = r.account AND s.t > r.t AND s.t <= r.t + 3600000000 GROUP BY r.account, r.id
)
SELECT account, count(*) AS n_received, count(wait) AS n_passed_on, min(wait) / 1e6 AS fastest_seconds
FROM waits GROUP BY account HAVING count(wait) > 0
