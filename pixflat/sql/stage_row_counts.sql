WITH h AS (
  SELECT greatest(1, coalesce(len(txt_mens_trsf_spi.debitos), 0))
         * greatest(1, coalesce(len(txt_mens_trsf_spi.creditos), 0)) AS p
  FROM transfer_events WHERE year = 2024 AND month = 1 AND day = 11 AND hour = 10
),
t AS (SELECT count(*)::BIGINT AS n_read, coalesce(sum(p), 0)::BIGINT AS n_pairs FROM h)
SELECT 'read' AS stage, n_read AS n_rows FROM t
UNION ALL SELECT 'enriched', n_pairs FROM t
UNION ALL SELECT 'projected', n_pairs FROM t
UNION ALL SELECT 'written', n_pairs FROM t
