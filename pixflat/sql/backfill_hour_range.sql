SELECT cod_idef_trsf_spi, year, month, day, hour,
       sum(greatest(1, coalesce(len(txt_mens_trsf_spi.debitos), 0))
           * greatest(1, coalesce(len(txt_mens_trsf_spi.creditos), 0)))::BIGINT AS n_rows
FROM transfer_events
WHERE make_timestamp(year, month, day, hour, 0, 0) BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:00:00'
GROUP BY ALL
