WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
ev AS (
  SELECT e.cod_idef_trsf_spi, e.cod_situ_trsf_spi, e.dat_hor_evnt, coalesce(r.code, '') AS code
  FROM transfer_events e LEFT JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
),
g AS (
  SELECT cod_idef_trsf_spi, max(dat_hor_evnt) AS last_event_at, bool_or(code IN ('ACSC', 'ACCC', 'RJCT')) AS settled,
         arg_max_null(cod_situ_trsf_spi, (dat_hor_evnt, coalesce(cod_situ_trsf_spi, ''), cod_situ_trsf_spi IS NOT NULL)) AS last_status
  FROM ev GROUP BY cod_idef_trsf_spi
)
SELECT cod_idef_trsf_spi, last_status, last_event_at,
       date_diff('microsecond', last_event_at, TIMESTAMP '2024-01-31 23:59:59') / 3.6e9 AS hours_waiting
FROM g
WHERE NOT settled AND last_event_at <= TIMESTAMP '2024-01-31 23:59:59' - INTERVAL 24 HOUR
