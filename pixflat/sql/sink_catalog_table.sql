SELECT cod_idef_trsf_spi, year, month, day, hour, CASE WHEN hour = 7 THEN txt_orig_sist END AS txt_orig_sist,
       sum(greatest(1, coalesce(len(txt_mens_trsf_spi.debitos), 0))
           * greatest(1, coalesce(len(txt_mens_trsf_spi.creditos), 0)))::BIGINT AS n_rows
FROM transfer_events
WHERE year = 2024 AND month = 1 AND day = 10 AND hour IN (6, 7)
GROUP BY ALL
