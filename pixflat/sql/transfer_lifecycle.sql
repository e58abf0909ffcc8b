WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
ev AS (
  SELECT e.cod_idef_trsf_spi, e.cod_situ_trsf_spi, e.dat_hor_evnt, coalesce(r.code, '') AS code
  FROM transfer_events e LEFT JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
),
g AS (
  SELECT cod_idef_trsf_spi, min(dat_hor_evnt) AS first_event_at, max(dat_hor_evnt) AS last_event_at,
         count(DISTINCT (cod_situ_trsf_spi, dat_hor_evnt)) AS n_events,
         bool_or(code = 'ACSC') AS has_acsc, bool_or(code = 'ACCC') AS has_accc, bool_or(code = 'RJCT') AS has_rjct
  FROM ev GROUP BY cod_idef_trsf_spi
)
SELECT *, CASE WHEN has_rjct THEN 'RJCT' WHEN has_accc THEN 'ACCC' WHEN has_acsc THEN 'ACSC' ELSE 'PENDING' END AS outcome
FROM g
