SELECT cod_idef_trsf_spi, cod_situ_trsf_spi, dat_hor_evnt, year, month, day, hour, minute,
       list_filter([
         CASE WHEN cod_situ_trsf_spi IS NULL OR regexp_full_match(cod_situ_trsf_spi, '\s*') THEN 'status_missing' END,
         CASE WHEN TRY_CAST(dat_hor_cria_trsf_finn_insn AS TIMESTAMP) IS NULL THEN 'bad_created' END,
         CASE WHEN TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) IS NULL THEN 'bad_amount' END,
         CASE WHEN txt_mens_trsf_spi.debitos IS NULL OR txt_mens_trsf_spi.creditos IS NULL THEN 'legs_missing' END,
         CASE WHEN len(list_filter(list_concat(coalesce(txt_mens_trsf_spi.debitos, []), coalesce(txt_mens_trsf_spi.creditos, [])),
                   lambda l: NOT coalesce(regexp_full_match(l.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro, '[0-9]{8}'), false))) > 0
              THEN 'bad_participant' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM transfer_events
