WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}), {MEMBERS}, {PAIRS},
f AS (
  SELECT cod_idef_trsf_spi, cod_situ_trsf_spi,
         TRY_CAST(dat_trsf_pix AS DATE) AS dat_trsf_pix,
         TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS txt_mens_trsf_spi_valor,
         dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS debit_code,
         cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS credit_code,
         txt_mens_itgr_trsf_spi.dados_cadastro_conta_credito.codigo_conta_transferida AS credit_value,
         txt_mens_itgr_trsf_spi.dados_cadastro_conta.codigo_conta_transferida AS debit_value
  FROM pairs
),
s AS (
  SELECT *, CASE WHEN debit_code IS NULL OR credit_code IS NULL THEN NULL
                 WHEN (debit_code = '{HOME_CODE}' OR debit_code IN (SELECT member_code FROM members))
                  AND (credit_code = '{HOME_CODE}' OR credit_code IN (SELECT member_code FROM members)) THEN 'intrabancario'
                 ELSE 'interbancario' END AS scope
  FROM f
)
SELECT s.cod_idef_trsf_spi, s.cod_situ_trsf_spi, s.dat_trsf_pix, s.txt_mens_trsf_spi_valor,
       s.scope AS txt_mens_trsf_spi_nom_tipo_oper_finn,
       coalesce(CASE WHEN s.scope = 'intrabancario' THEN s.credit_value ELSE s.debit_value END, '') AS txt_mens_itgr_trsf_spi_ind_cont_trnd,
       coalesce(r.code, '') AS nom_situ_trsf_pix
FROM s LEFT JOIN rules r ON starts_with(s.cod_situ_trsf_spi, r.prefix)
