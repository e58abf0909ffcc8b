WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES})
SELECT TRY_CAST(e.dat_trsf_pix AS DATE) AS dat_trsf_pix, e.txt_mens_trsf_spi.transacao_error.codigo AS reason_code,
       count(DISTINCT e.cod_idef_trsf_spi) AS n_transfers
FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
WHERE r.code = 'RJCT'
GROUP BY 1, 2
