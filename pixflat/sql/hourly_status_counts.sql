WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
ev AS (
  SELECT date_trunc('hour', e.dat_hor_evnt)::TIMESTAMP AS event_hour, coalesce(r.code, '') AS status_code,
         e.cod_idef_trsf_spi, e.cod_situ_trsf_spi, e.dat_hor_evnt
  FROM transfer_events e LEFT JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix)
),
distinct_events AS (SELECT DISTINCT * FROM ev)
SELECT event_hour, status_code, count(*) AS n_events, count(DISTINCT cod_idef_trsf_spi) AS n_transfers
FROM distinct_events GROUP BY event_hour, status_code
