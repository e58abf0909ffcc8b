WITH {PAIRS},
f AS (
  SELECT cl.meio_pagamento.dados.dados_conta.codigo_conta AS payee_account,
         date_trunc('hour', TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP))::TIMESTAMP AS created_hour,
         dl.meio_pagamento.dados.dados_conta.codigo_conta AS payer, cod_idef_trsf_spi
  FROM pairs
)
SELECT payee_account, created_hour, count(DISTINCT payer) AS n_payers, count(DISTINCT cod_idef_trsf_spi) AS n_transfers
FROM f WHERE payee_account IS NOT NULL AND created_hour IS NOT NULL
GROUP BY payee_account, created_hour
