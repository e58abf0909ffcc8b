SELECT cod_pati_spi.S AS cod_pati_spi, cod_spb.S AS cod_spb, ind_pati_spi_ativ.S AS ind_pati_spi_ativ,
       nom_pati_spi.S AS nom_pati_spi, cod_tipo_pati.S AS cod_tipo_pati, num_versao.N AS num_versao,
       dat_hor_atlz.S AS dat_hor_atlz
FROM participant_registry
