WITH hours AS (SELECT 2024 AS year, 1 AS month, 10 AS day, unnest([5, 6, 7, 8]) AS hour),
exp AS (
  SELECT year, month, day, hour,
         sum(greatest(1, coalesce(len(txt_mens_trsf_spi.debitos), 0))
             * greatest(1, coalesce(len(txt_mens_trsf_spi.creditos), 0)))::BIGINT AS e
  FROM transfer_events WHERE year = 2024 AND month = 1 AND day = 10 GROUP BY ALL
),
j AS (
  SELECT h.year::INT AS year, h.month::INT AS month, h.day::INT AS day, h.hour::INT AS hour,
         coalesce(exp.e, 0)::BIGINT AS expected_rows,
         (coalesce(exp.e, 0) * CASE h.hour WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END)::BIGINT AS published_rows
  FROM hours h LEFT JOIN exp USING (year, month, day, hour)
)
SELECT *, CASE WHEN published_rows = expected_rows THEN 'ok'
               WHEN expected_rows > 0 AND published_rows >= 2 * expected_rows AND published_rows % expected_rows = 0 THEN 'duplicated'
               WHEN published_rows = 0 AND expected_rows > 0 THEN 'missing'
               ELSE 'mismatch' END AS status
FROM j
