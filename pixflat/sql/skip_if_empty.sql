WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR)) AS h
),
grid AS (SELECT year(h)::INT AS year, month(h)::INT AS month, day(h)::INT AS day, hour(h)::INT AS hour FROM hours),
counts AS (SELECT year, month, day, hour, count(*) AS n FROM transfer_events GROUP BY ALL)
SELECT g.year, g.month, g.day, g.hour, coalesce(c.n, 0)::BIGINT AS n_rows, coalesce(c.n, 0) > 0 AS has_rows
FROM grid g LEFT JOIN counts c USING (year, month, day, hour)
