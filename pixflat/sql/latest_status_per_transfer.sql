WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
ranked AS (
  SELECT cod_idef_trsf_spi, cod_situ_trsf_spi, dat_hor_evnt,
         row_number() OVER (PARTITION BY cod_idef_trsf_spi
                            ORDER BY dat_hor_evnt DESC, cod_situ_trsf_spi DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY cod_idef_trsf_spi) AS n_rows
  FROM transfer_events
)
SELECT k.cod_idef_trsf_spi, k.cod_situ_trsf_spi, coalesce(r.code, '') AS nom_situ_trsf_pix, k.dat_hor_evnt, k.n_rows
FROM ranked k LEFT JOIN rules r ON starts_with(k.cod_situ_trsf_spi, r.prefix)
WHERE k.rn = 1
