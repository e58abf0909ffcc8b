WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
credited AS (
  SELECT DISTINCT e.cod_idef_trsf_spi FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
  WHERE r.code = 'ACCC'
),
{PAIRS},
f AS (
  SELECT DISTINCT dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS debit_code,
         cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS credit_code,
         cod_idef_trsf_spi, TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS amount
  FROM pairs WHERE cod_idef_trsf_spi IN (SELECT cod_idef_trsf_spi FROM credited)
)
SELECT debit_code, credit_code, count(DISTINCT cod_idef_trsf_spi) AS n_transfers,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM f GROUP BY debit_code, credit_code
