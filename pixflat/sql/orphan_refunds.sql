SELECT cod_idef_trsf_spi AS refund_id, cod_idef_orig_trsf_finn_insn AS original_id,
       min(TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP)) AS refund_created, count(*) AS n_rows
FROM transfer_events
WHERE cod_idef_orig_trsf_finn_insn IS NOT NULL
  AND cod_idef_orig_trsf_finn_insn NOT IN (SELECT cod_idef_trsf_spi FROM transfer_events)
GROUP BY 1, 2
