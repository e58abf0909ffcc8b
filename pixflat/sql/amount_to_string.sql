WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}), {MEMBERS}, {PAIRS},
f AS (
  SELECT cod_idef_agem_spi AS cod_idef_agem_spi,
         cod_idef_orig_trsf_finn_insn AS cod_idef_orig_trsf_finn_insn,
         cod_idef_trsf_spi AS cod_idef_trsf_spi,
         cod_situ_trsf_spi AS cod_situ_trsf_spi,
         TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP) AS dat_hor_cria_trsf_finn_insn,
         TRY_CAST(dat_trsf_pix AS DATE) AS dat_trsf_pix,
         txt_mens_itgr_trsf_spi.dados_bloqueio_cautelar.id AS txt_mens_itgr_trsf_spi_dados_bloqueio_cautelar_id,
         txt_mens_itgr_trsf_spi.dados_cadastro_conta_credito.numero_unico_cliente AS txt_mens_itgr_trsf_spi_dados_cadastro_conta_credito_numero_unico_cliente,
         txt_mens_itgr_trsf_spi.dados_cadastro_conta.numero_unico_cliente AS txt_mens_itgr_trsf_spi_dados_cadastro_conta_numero_unico_cliente,
         txt_mens_itgr_trsf_spi.dados_comprovante_emitido.chancela_comprovante AS txt_mens_itgr_trsf_spi_dados_comprovante_emitido_chancela_comprovante,
         TRY_CAST(txt_mens_itgr_trsf_spi.dados_devolucao.data_evento AS TIMESTAMP) AS txt_mens_itgr_trsf_spi_dados_devolucao_data_evento,
         txt_mens_itgr_trsf_spi.dados_devolucao.id_devolucao AS txt_mens_itgr_trsf_spi_dados_devolucao_id_devolucao,
         txt_mens_itgr_trsf_spi.dados_devolucao.motivo.motivo AS txt_mens_itgr_trsf_spi_dados_devolucao_motivo_motivo,
         txt_mens_itgr_trsf_spi.dados_devolucao.motivo.motivo_descricao AS txt_mens_itgr_trsf_spi_dados_devolucao_motivo_motivo_descricao,
         txt_mens_itgr_trsf_spi.dados_devolucao.motivo.tipo_med AS txt_mens_itgr_trsf_spi_dados_devolucao_motivo_tipo_med,
         TRY_CAST(txt_mens_itgr_trsf_spi.dados_devolucao.valor AS DECIMAL(18,2)) AS txt_mens_itgr_trsf_spi_dados_devolucao_valor,
         txt_mens_itgr_trsf_spi.dados_indireto.dados_debito.agencia AS txt_mens_itgr_trsf_spi_dados_indireto_dados_debito_agencia,
         txt_mens_itgr_trsf_spi.dados_indireto.dados_debito.conta AS txt_mens_itgr_trsf_spi_dados_indireto_dados_debito_conta,
         txt_mens_itgr_trsf_spi.dados_recorrencia.codigo_recorrencia AS txt_mens_itgr_trsf_spi_dados_recorrencia_codigo_recorrencia,
         txt_mens_trsf_spi.codigo_canal AS txt_mens_trsf_spi_codigo_canal,
         cl.identificacao.nome AS txt_mens_trsf_spi_creditos_identificacao_nome,
         cl.identificacao.numero_documento AS txt_mens_trsf_spi_creditos_identificacao_numero_documento,
         cl.identificacao.tipo_pessoa AS txt_mens_trsf_spi_creditos_identificacao_tipo_pessoa,
         cl.literal AS txt_mens_trsf_spi_creditos_literal,
         cl.meio_pagamento.dados.chave_dict AS txt_mens_trsf_spi_creditos_meio_pagamento_dados_chave_dict,
         cl.meio_pagamento.dados.dados_conta.agencia AS txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_agencia,
         cl.meio_pagamento.dados.dados_conta.codigo_conta AS txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_codigo_conta,
         cl.meio_pagamento.dados.dados_conta.complemento AS txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_complemento,
         cl.meio_pagamento.dados.dados_conta.conta AS txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_conta,
         cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_id_sistema_pagamento_brasileiro,
         cl.meio_pagamento.tipo AS txt_mens_trsf_spi_creditos_meio_pagamento_tipo,
         cl.meio_pagamento.tipo_chave AS txt_mens_trsf_spi_creditos_meio_pagamento_tipo_chave,
         txt_mens_trsf_spi.dados_lote.informacao_entre_usuarios AS txt_mens_trsf_spi_dados_lote_informacao_entre_usuarios,
         txt_mens_trsf_spi.dados_med.id_fim_a_fim_med_devolucao_original AS txt_mens_trsf_spi_dados_med_id_fim_a_fim_med_devolucao_original,
         txt_mens_trsf_spi.dados_saque_troco.ispb_agente AS txt_mens_trsf_spi_dados_saque_troco_ispb_agente,
         txt_mens_trsf_spi.dados_saque_troco.tipo_agente AS txt_mens_trsf_spi_dados_saque_troco_tipo_agente,
         TRY_CAST(txt_mens_trsf_spi.dados_saque_troco.valor_compra AS DECIMAL(18,2)) AS txt_mens_trsf_spi_dados_saque_troco_valor_compra,
         TRY_CAST(txt_mens_trsf_spi.dados_saque_troco.valor_saque AS DECIMAL(18,2)) AS txt_mens_trsf_spi_dados_saque_troco_valor_saque,
         dl.identificacao.nome AS txt_mens_trsf_spi_debitos_identificacao_nome,
         dl.identificacao.numero_documento AS txt_mens_trsf_spi_debitos_identificacao_numero_documento,
         dl.identificacao.tipo_pessoa AS txt_mens_trsf_spi_debitos_identificacao_tipo_pessoa,
         dl.literal AS txt_mens_trsf_spi_debitos_literal,
         dl.meio_pagamento.dados.dados_conta.agencia AS txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_agencia,
         dl.meio_pagamento.dados.dados_conta.codigo_conta AS txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_codigo_conta,
         dl.meio_pagamento.dados.dados_conta.complemento AS txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_complemento,
         dl.meio_pagamento.dados.dados_conta.conta AS txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_conta,
         dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_id_sistema_pagamento_brasileiro,
         dl.meio_pagamento.tipo AS txt_mens_trsf_spi_debitos_meio_pagamento_tipo,
         txt_mens_trsf_spi.id_qrcode AS txt_mens_trsf_spi_id_qrcode,
         txt_mens_trsf_spi.iniciacao.iniciador.documento AS txt_mens_trsf_spi_iniciacao_iniciador_documento,
         txt_mens_trsf_spi.iniciacao.iniciador.id AS txt_mens_trsf_spi_iniciacao_iniciador_id,
         txt_mens_trsf_spi.iniciacao.iniciador.id_conciliacao AS txt_mens_trsf_spi_iniciacao_iniciador_id_conciliacao,
         txt_mens_trsf_spi.iniciacao.iniciador.nome AS txt_mens_trsf_spi_iniciacao_iniciador_nome,
         txt_mens_trsf_spi.iniciacao.tipo AS txt_mens_trsf_spi_iniciacao_tipo,
         txt_mens_trsf_spi.moeda AS txt_mens_trsf_spi_moeda,
         txt_mens_trsf_spi.status_retencao AS txt_mens_trsf_spi_status_retencao,
         txt_mens_trsf_spi.tipo_transferencia AS txt_mens_trsf_spi_tipo_transferencia,
         txt_mens_trsf_spi.transacao_error.codigo AS txt_mens_trsf_spi_transacao_error_codigo,
         txt_mens_trsf_spi.transacao_error.mensagem AS txt_mens_trsf_spi_transacao_error_mensagem,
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
SELECT s.cod_idef_orig_trsf_finn_insn AS cod_idef_orig_trsf_finn_insn,
       s.cod_situ_trsf_spi AS cod_situ_trsf_spi,
       s.txt_mens_itgr_trsf_spi_dados_comprovante_emitido_chancela_comprovante AS num_idef_cpvt,
       s.txt_mens_itgr_trsf_spi_dados_devolucao_motivo_motivo AS cod_moti_devo_trsf_pix,
       s.txt_mens_itgr_trsf_spi_dados_devolucao_motivo_motivo_descricao AS txt_outr_moti_devo_trsf_pix,
       s.txt_mens_trsf_spi_transacao_error_codigo AS cod_moti_trsf_pix_rjtd,
       s.txt_mens_trsf_spi_transacao_error_mensagem AS txt_moti_trsf_pix_rjtd,
       s.txt_mens_trsf_spi_moeda AS cod_moed,
       s.txt_mens_trsf_spi_codigo_canal AS cod_cana_dtbc,
       s.txt_mens_itgr_trsf_spi_dados_devolucao_id_devolucao AS cod_idef_devo_trsf_pix,
       CAST(s.txt_mens_trsf_spi_valor AS VARCHAR) AS vlr_trsf_finn_insn,
       s.cod_idef_agem_spi AS cod_idef_agem_pix,
       s.txt_mens_trsf_spi_status_retencao AS nom_situ_rete_trsf_pix,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_dados_chave_dict AS cod_chav_dict,
       s.txt_mens_trsf_spi_id_qrcode AS cod_idef_img_pgto_insn,
       s.txt_mens_trsf_spi_iniciacao_tipo AS cod_tipo_iniz_pix,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_tipo_chave AS nom_tipo_chav_dict,
       s.dat_hor_cria_trsf_finn_insn AS dat_hor_cria_trsf_pix,
       s.txt_mens_trsf_spi_dados_med_id_fim_a_fim_med_devolucao_original AS cod_idt_devo_pix_oril,
       coalesce(r.code, '') AS nom_situ_trsf_pix,
       coalesce(CASE WHEN s.scope = 'intrabancario' THEN s.credit_value ELSE s.debit_value END, '') AS ind_cont_trnd,
       s.txt_mens_trsf_spi_creditos_literal AS cod_moti_lanc_cred_trsf,
       s.txt_mens_trsf_spi_debitos_literal AS cod_moti_lanc_debt_trsf,
       s.scope AS nom_tipo_oper_finn,
       s.txt_mens_itgr_trsf_spi_dados_recorrencia_codigo_recorrencia AS cod_idt_rcra_agem_pgto,
       s.txt_mens_trsf_spi_dados_saque_troco_valor_saque AS vlr_saqu_trsf_finn_insn,
       s.txt_mens_trsf_spi_dados_saque_troco_valor_compra AS vlr_trco_trsf_finn_insn,
       s.txt_mens_trsf_spi_dados_saque_troco_tipo_agente AS cod_tipo_aget_pix_saqu_trco,
       s.txt_mens_trsf_spi_dados_saque_troco_ispb_agente AS cod_idef_estb,
       s.txt_mens_trsf_spi_iniciacao_iniciador_documento AS num_cpf_cnpj_orig_iniz,
       s.txt_mens_trsf_spi_iniciacao_iniciador_id_conciliacao AS cod_idt_ccli_rcbr_iniz,
       s.txt_mens_trsf_spi_iniciacao_iniciador_nome AS nom_solt_iniz,
       s.txt_mens_trsf_spi_iniciacao_iniciador_id AS cod_crdl_solt_iniz,
       s.txt_mens_itgr_trsf_spi_dados_devolucao_motivo_tipo_med AS nom_tipo_devo,
       s.txt_mens_trsf_spi_tipo_transferencia AS cod_tipo_trsf_pix,
       s.txt_mens_trsf_spi_dados_lote_informacao_entre_usuarios AS txt_info_trsf_pix,
       s.txt_mens_itgr_trsf_spi_dados_bloqueio_cautelar_id AS cod_idef_bloq_cutr_trsf_finn,
       s.txt_mens_trsf_spi_tipo_transferencia AS nom_tipo_trsf,
       s.txt_mens_itgr_trsf_spi_dados_indireto_dados_debito_agencia AS num_agen_pati_idir,
       s.txt_mens_itgr_trsf_spi_dados_indireto_dados_debito_conta AS num_cont_pati_idir,
       s.txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_id_sistema_pagamento_brasileiro AS cod_pati_spi_emio,
       s.txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_agencia AS num_agen_emio,
       s.txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_conta AS num_cont_emio,
       s.txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_complemento AS num_cmpl_cont_emio,
       s.txt_mens_trsf_spi_debitos_identificacao_numero_documento AS num_docm_cpf_cnpj_emio,
       s.txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_codigo_conta AS num_unic_cont_emio,
       s.txt_mens_trsf_spi_debitos_meio_pagamento_tipo AS cod_tipo_cont_emio,
       s.txt_mens_trsf_spi_debitos_identificacao_tipo_pessoa AS cod_tipo_pess_emio,
       s.txt_mens_trsf_spi_debitos_identificacao_nome AS nom_pess_emio,
       s.txt_mens_itgr_trsf_spi_dados_cadastro_conta_numero_unico_cliente AS cod_idef_pess_emio,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_id_sistema_pagamento_brasileiro AS cod_pati_spi_favo,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_agencia AS num_agen_favo,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_conta AS num_cont_favo,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_complemento AS num_cmpl_cont_favo,
       s.txt_mens_trsf_spi_creditos_identificacao_numero_documento AS num_docm_cpf_cnpj_favo,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_codigo_conta AS num_unic_cont_favo,
       s.txt_mens_trsf_spi_creditos_meio_pagamento_tipo AS cod_tipo_cont_favo,
       s.txt_mens_trsf_spi_creditos_identificacao_tipo_pessoa AS cod_tipo_pess_favo,
       s.txt_mens_trsf_spi_creditos_identificacao_nome AS nom_pess_favo,
       s.txt_mens_itgr_trsf_spi_dados_cadastro_conta_credito_numero_unico_cliente AS cod_idef_pess_favo,
       s.txt_mens_itgr_trsf_spi_dados_devolucao_data_evento AS dat_hor_cria_devo_trsf_pix,
       s.txt_mens_itgr_trsf_spi_dados_devolucao_valor AS vlr_devo_trsf_finn_insn,
       s.txt_mens_trsf_spi_iniciacao_tipo AS cod_iniz_trsf_pix,
       s.cod_idef_trsf_spi AS cod_idef_trsf_spi,
       s.dat_trsf_pix AS dat_trsf_pix,
       2024::INT AS year,
       1::INT AS month,
       11::INT AS day,
       10::INT AS hour
FROM s LEFT JOIN rules r ON starts_with(s.cod_situ_trsf_spi, r.prefix)
