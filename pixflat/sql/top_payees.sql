WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
credited AS (
  SELECT DISTINCT e.cod_idef_trsf_spi FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
  WHERE r.code = 'ACCC'
),
legs AS (
  SELECT cod_idef_trsf_spi, TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS amount,
         unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.dados_conta.codigo_conta AS payee_account
  FROM transfer_events WHERE cod_idef_trsf_spi IN (SELECT cod_idef_trsf_spi FROM credited)
),
d AS (SELECT DISTINCT payee_account, cod_idef_trsf_spi, amount FROM legs WHERE payee_account IS NOT NULL),
g AS (
  SELECT payee_account, count(DISTINCT cod_idef_trsf_spi) AS n_transfers,
         coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
  FROM d GROUP BY payee_account
),
r AS (SELECT (row_number() OVER (ORDER BY n_transfers DESC, payee_account ASC))::INT AS rank, * FROM g)
SELECT rank, payee_account, n_transfers, total_amount FROM r WHERE rank <= 100
