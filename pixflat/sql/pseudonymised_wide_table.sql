WITH {PAIRS},
fields AS (
  SELECT cod_idef_trsf_spi,
         nullif(regexp_replace(dl.identificacao.numero_documento, '[^0-9]', '', 'g'), '') AS payer_tax_id,
         nullif(regexp_replace(cl.identificacao.numero_documento, '[^0-9]', '', 'g'), '') AS payee_tax_id,
         nullif(regexp_replace(txt_mens_trsf_spi.iniciacao.iniciador.documento, '[^0-9]', '', 'g'), '') AS initiator_tax_id,
         dl.meio_pagamento.dados.dados_conta.codigo_conta AS payer_account,
         cl.meio_pagamento.dados.dados_conta.codigo_conta AS payee_account,
         cl.meio_pagamento.dados.chave_dict AS payment_key,
         CAST(TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS VARCHAR) AS amount
  FROM pairs
)
SELECT cod_idef_trsf_spi,
       sha256('k1' || payer_tax_id) AS num_docm_cpf_cnpj_emio,
       sha256('k1' || payee_tax_id) AS num_docm_cpf_cnpj_favo,
       sha256('k1' || initiator_tax_id) AS num_cpf_cnpj_orig_iniz,
       sha256('k1' || payer_account) AS num_unic_cont_emio,
       sha256('k1' || payee_account) AS num_unic_cont_favo,
       sha256('k1' || payment_key) AS cod_chav_dict,
       amount AS vlr_trsf_finn_insn
FROM fields
