WITH ref AS (
  SELECT cod_idef_trsf_spi AS refund_id, max(cod_idef_orig_trsf_finn_insn) AS original_id,
         max(TRY_CAST(txt_mens_itgr_trsf_spi.dados_devolucao.valor AS DECIMAL(18,2))) AS refund_amount,
         min(TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP)) AS refund_created
  FROM transfer_events WHERE cod_idef_orig_trsf_finn_insn IS NOT NULL GROUP BY 1
),
orig AS (
  SELECT cod_idef_trsf_spi AS o_id, max(TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2))) AS original_amount,
         min(TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP)) AS original_created
  FROM transfer_events GROUP BY 1
),
tot AS (SELECT original_id AS t_id, sum(refund_amount)::DECIMAL(28,2) AS refunded_total FROM ref GROUP BY 1)
SELECT ref.refund_id, ref.original_id, orig.o_id IS NOT NULL AS original_found,
       ref.refund_amount, orig.original_amount, tot.refunded_total,
       tot.refunded_total > orig.original_amount AS exceeds,
       date_diff('microsecond', orig.original_created, ref.refund_created) / 3.6e9 AS hours_to_refund
FROM ref LEFT JOIN orig ON ref.original_id = orig.o_id LEFT JOIN tot ON ref.original_id = tot.t_id
