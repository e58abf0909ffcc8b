WITH k AS (SELECT unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.chave_dict AS chave_dict FROM transfer_events),
c AS (SELECT chave_dict, count(*) AS n FROM k WHERE chave_dict IS NOT NULL GROUP BY 1)
SELECT chave_dict, n / (SELECT sum(n) FROM c) AS est_share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01
