WITH legs AS (
  SELECT cod_idef_trsf_spi, unnest(txt_mens_trsf_spi.debitos).meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS code
  FROM transfer_events
  UNION ALL
  SELECT cod_idef_trsf_spi, unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS code
  FROM transfer_events
)
SELECT code AS participant_code, count(*) AS n_legs, count(DISTINCT cod_idef_trsf_spi) AS n_transfers
FROM legs
WHERE code IS NOT NULL
  AND code NOT IN (SELECT cod_pati_spi.S FROM participant_registry WHERE cod_pati_spi.S IS NOT NULL)
GROUP BY 1
