WITH d AS (
  SELECT year, month, day, hour,
         date_diff('microsecond', dat_hor_evnt, make_timestamp(year, month, day, hour, minute, 0)) / 6e7 AS delay
  FROM transfer_events
)
SELECT year, month, day, hour, count(*) AS n_rows, count(*) FILTER (WHERE delay > 60) AS n_late,
       max(delay)::DOUBLE AS max_delay_minutes
FROM d GROUP BY year, month, day, hour
