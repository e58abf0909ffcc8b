WITH f AS (
  SELECT txt_mens_itgr_trsf_spi.dados_recorrencia.codigo_recorrencia AS codigo_recorrencia, cod_idef_trsf_spi,
         TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS amount,
         TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP) AS created
  FROM transfer_events WHERE txt_mens_itgr_trsf_spi.dados_recorrencia.codigo_recorrencia IS NOT NULL
),
amounts AS (SELECT codigo_recorrencia, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount
            FROM (SELECT DISTINCT codigo_recorrencia, cod_idef_trsf_spi, amount FROM f) GROUP BY 1)
SELECT f.codigo_recorrencia, count(DISTINCT cod_idef_trsf_spi) AS n_transfers, min(created) AS first_created,
       max(created) AS last_created, any_value(a.total_amount) AS total_amount
FROM f JOIN amounts a USING (codigo_recorrencia) GROUP BY 1
