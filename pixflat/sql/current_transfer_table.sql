WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}), {MEMBERS},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY cod_idef_trsf_spi ORDER BY dat_hor_evnt, cod_situ_trsf_spi NULLS FIRST, year, month, day, hour, minute) AS place
  FROM transfer_events
),
latest AS (
  SELECT cod_idef_trsf_spi,
         arg_max_null(cod_situ_trsf_spi, place) AS status,
         arg_max(dat_trsf_pix, place) AS transfer_date,
         arg_max(txt_mens_trsf_spi, place) FILTER (txt_mens_trsf_spi IS NOT NULL) AS message,
         arg_max(txt_mens_itgr_trsf_spi, place) FILTER (txt_mens_itgr_trsf_spi IS NOT NULL) AS integration
  FROM ordered GROUP BY cod_idef_trsf_spi
),
debits AS (
  SELECT *, unnest(CASE WHEN coalesce(len(message.debitos), 0) = 0 THEN [NULL] ELSE range(1, len(message.debitos) + 1) END) AS debit_pos
  FROM latest
),
pairs AS (
  SELECT *, unnest(CASE WHEN coalesce(len(message.creditos), 0) = 0 THEN [NULL] ELSE range(1, len(message.creditos) + 1) END) AS credit_pos
  FROM debits
),
accounts AS (
  SELECT *, message.debitos[debit_pos].meio_pagamento.dados.dados_conta AS payer,
         message.creditos[credit_pos].meio_pagamento.dados.dados_conta AS payee
  FROM pairs
),
scoped AS (
  SELECT *, CASE WHEN payer.id_sistema_pagamento_brasileiro IS NULL OR payee.id_sistema_pagamento_brasileiro IS NULL THEN NULL
                 WHEN payer.id_sistema_pagamento_brasileiro IN (SELECT member_code FROM members UNION ALL SELECT '{HOME_CODE}')
                  AND payee.id_sistema_pagamento_brasileiro IN (SELECT member_code FROM members UNION ALL SELECT '{HOME_CODE}') THEN 'intrabancario'
                 ELSE 'interbancario' END AS scope
  FROM accounts
)
SELECT cod_idef_trsf_spi, debit_pos::INT AS debit_pos, credit_pos::INT AS credit_pos,
       coalesce(r.code, '') AS nom_situ_trsf_pix, scope AS nom_tipo_oper_finn,
       coalesce(CASE WHEN scope = 'intrabancario' THEN integration.dados_cadastro_conta_credito.codigo_conta_transferida
                     ELSE integration.dados_cadastro_conta.codigo_conta_transferida END, '') AS ind_cont_trnd,
       CAST(TRY_CAST(message.valor AS DECIMAL(18,2)) AS VARCHAR) AS vlr_trsf_finn_insn,
       TRY_CAST(transfer_date AS DATE) AS dat_trsf_pix,
       payer.id_sistema_pagamento_brasileiro AS cod_pati_spi_emio, payer.codigo_conta AS num_unic_cont_emio,
       payee.id_sistema_pagamento_brasileiro AS cod_pati_spi_favo, payee.codigo_conta AS num_unic_cont_favo
FROM scoped s LEFT JOIN rules r ON starts_with(s.status, r.prefix)
