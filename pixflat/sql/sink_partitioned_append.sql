SELECT cod_idef_trsf_spi, 2024 AS year, 1 AS month, 10 AS day, 6 AS hour,
       (2 * sum(greatest(1, coalesce(len(txt_mens_trsf_spi.debitos), 0))
                * greatest(1, coalesce(len(txt_mens_trsf_spi.creditos), 0))))::BIGINT AS n_rows
FROM transfer_events
WHERE year = 2024 AND month = 1 AND day = 10 AND hour = 6
GROUP BY cod_idef_trsf_spi
