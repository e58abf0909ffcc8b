WITH {MEMBERS}, {PAIRS},
f AS (
  SELECT cod_idef_trsf_spi,
         TRY_CAST(dat_trsf_pix AS DATE) AS dat_trsf_pix,
         TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS amount,
         dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS debit_code,
         cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS credit_code
  FROM pairs
),
s AS (
  SELECT DISTINCT dat_trsf_pix, cod_idef_trsf_spi, amount,
         CASE WHEN debit_code IS NULL OR credit_code IS NULL THEN NULL
              WHEN (debit_code = '{HOME_CODE}' OR debit_code IN (SELECT member_code FROM members))
               AND (credit_code = '{HOME_CODE}' OR credit_code IN (SELECT member_code FROM members)) THEN 'intrabancario'
              ELSE 'interbancario' END AS scope
  FROM f
)
SELECT dat_trsf_pix, scope, count(DISTINCT cod_idef_trsf_spi) AS n_transfers,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
FROM s GROUP BY dat_trsf_pix, scope
