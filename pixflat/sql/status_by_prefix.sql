WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES})
SELECT e.cod_idef_trsf_spi, e.cod_situ_trsf_spi, coalesce(r.code, '') AS nom_situ_trsf_pix
FROM transfer_events e LEFT JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
