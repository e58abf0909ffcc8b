WITH {PAIRS},
missing AS (
  SELECT year, month, day, hour, TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) IS NULL AS no_amount,
         dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro IS NULL
         OR cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro IS NULL AS no_scope
  FROM pairs
)
SELECT year, month, day, hour, count(*) AS n_rows, count(*) FILTER (no_amount) AS n_no_amount, count(*) FILTER (no_scope) AS n_no_scope,
       100 * count(*) FILTER (no_amount) <= 2 * count(*) AND 100 * count(*) FILTER (no_scope) <= 12 * count(*) AS published
FROM missing GROUP BY year, month, day, hour
