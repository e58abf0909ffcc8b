WITH f AS (
  SELECT txt_mens_trsf_spi.dados_saque_troco.ispb_agente AS ispb_agente,
         txt_mens_trsf_spi.dados_saque_troco.tipo_agente AS tipo_agente, cod_idef_trsf_spi,
         TRY_CAST(txt_mens_trsf_spi.dados_saque_troco.valor_saque AS DECIMAL(18,2)) AS saque,
         TRY_CAST(txt_mens_trsf_spi.dados_saque_troco.valor_compra AS DECIMAL(18,2)) AS compra
  FROM transfer_events WHERE txt_mens_trsf_spi.dados_saque_troco IS NOT NULL
),
s AS (SELECT ispb_agente, tipo_agente, coalesce(sum(saque), 0)::DECIMAL(28,2) AS total_withdrawal
      FROM (SELECT DISTINCT ispb_agente, tipo_agente, cod_idef_trsf_spi, saque FROM f) GROUP BY ALL),
c AS (SELECT ispb_agente, tipo_agente, coalesce(sum(compra), 0)::DECIMAL(28,2) AS total_purchase
      FROM (SELECT DISTINCT ispb_agente, tipo_agente, cod_idef_trsf_spi, compra FROM f) GROUP BY ALL),
n AS (SELECT ispb_agente, tipo_agente, count(DISTINCT cod_idef_trsf_spi) AS n_transfers FROM f GROUP BY ALL)
SELECT n.ispb_agente, n.tipo_agente, n.n_transfers, s.total_withdrawal, c.total_purchase
FROM n JOIN s ON n.ispb_agente IS NOT DISTINCT FROM s.ispb_agente AND n.tipo_agente IS NOT DISTINCT FROM s.tipo_agente
       JOIN c ON n.ispb_agente IS NOT DISTINCT FROM c.ispb_agente AND n.tipo_agente IS NOT DISTINCT FROM c.tipo_agente
