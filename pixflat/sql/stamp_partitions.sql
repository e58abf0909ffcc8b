SELECT cod_idef_trsf_spi, dat_hor_evnt, 2024::INT AS year, 1::INT AS month, 11::INT AS day, 10::INT AS hour, minute FROM transfer_events
