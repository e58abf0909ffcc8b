WITH runs AS (SELECT DISTINCT dat_hor_evnt AS run_ts FROM transfer_events),
k AS (SELECT run_ts, run_ts - INTERVAL 4 HOUR AS lagged FROM runs)
SELECT run_ts,
       year(lagged)::INT AS year, month(lagged)::INT AS month, day(lagged)::INT AS day, hour(lagged)::INT AS hour,
       'year=' || year(lagged) || '/month=' || month(lagged) || '/day=' || day(lagged) || '/hour=' || hour(lagged) AS folder,
       strftime(run_ts, '%Y-%m') AS cache_month,
       year(run_ts)::INT AS pred_year, month(run_ts)::INT AS pred_month, day(run_ts)::INT AS pred_day,
       hour(run_ts)::INT AS pred_hour, minute(run_ts)::INT AS pred_minute
FROM k
