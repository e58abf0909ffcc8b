WITH {MEMBERS}, {PAIRS},
f AS (
  SELECT cod_idef_trsf_spi,
         dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS debit_code,
         cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS credit_code
  FROM pairs
)
SELECT cod_idef_trsf_spi, debit_code, credit_code,
       CASE WHEN debit_code IS NULL OR credit_code IS NULL THEN NULL
            WHEN (debit_code = '{HOME_CODE}' OR debit_code IN (SELECT member_code FROM members))
             AND (credit_code = '{HOME_CODE}' OR credit_code IN (SELECT member_code FROM members)) THEN 'intrabancario'
            ELSE 'interbancario' END AS scope
FROM f
