WITH v(path, declared_type, raw, conformed) AS (
  SELECT 'dat_hor_cria_trsf_finn_insn', 'timestamp_ntz', dat_hor_cria_trsf_finn_insn, TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP)::VARCHAR FROM transfer_events
  UNION ALL SELECT 'dat_trsf_pix', 'date', dat_trsf_pix, TRY_CAST(dat_trsf_pix AS DATE)::VARCHAR FROM transfer_events
  UNION ALL SELECT 'txt_mens_trsf_spi.valor', 'decimal(18,2)', txt_mens_trsf_spi.valor, TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2))::VARCHAR FROM transfer_events
  UNION ALL SELECT 'txt_mens_trsf_spi.dados_saque_troco.valor_saque', 'decimal(18,2)', txt_mens_trsf_spi.dados_saque_troco.valor_saque,
                   TRY_CAST(txt_mens_trsf_spi.dados_saque_troco.valor_saque AS DECIMAL(18,2))::VARCHAR FROM transfer_events
  UNION ALL SELECT 'txt_mens_trsf_spi.dados_saque_troco.valor_compra', 'decimal(18,2)', txt_mens_trsf_spi.dados_saque_troco.valor_compra,
                   TRY_CAST(txt_mens_trsf_spi.dados_saque_troco.valor_compra AS DECIMAL(18,2))::VARCHAR FROM transfer_events
  UNION ALL SELECT 'txt_mens_itgr_trsf_spi.dados_devolucao.data_evento', 'timestamp_ntz', txt_mens_itgr_trsf_spi.dados_devolucao.data_evento,
                   TRY_CAST(txt_mens_itgr_trsf_spi.dados_devolucao.data_evento AS TIMESTAMP)::VARCHAR FROM transfer_events
  UNION ALL SELECT 'txt_mens_itgr_trsf_spi.dados_devolucao.valor', 'decimal(18,2)', txt_mens_itgr_trsf_spi.dados_devolucao.valor,
                   TRY_CAST(txt_mens_itgr_trsf_spi.dados_devolucao.valor AS DECIMAL(18,2))::VARCHAR FROM transfer_events
)
SELECT path, declared_type, count(raw)::BIGINT AS n_present, count(raw) FILTER (WHERE conformed IS NULL)::BIGINT AS n_failed
FROM v GROUP BY path, declared_type
