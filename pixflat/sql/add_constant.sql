SELECT cod_idef_trsf_spi, dat_hor_evnt, '{HOME_CODE}' AS cod_idef_trsf_spi_liqa FROM transfer_events
