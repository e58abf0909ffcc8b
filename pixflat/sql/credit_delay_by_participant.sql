WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
times AS (
  SELECT e.cod_idef_trsf_spi AS id,
         epoch_us(min(e.dat_hor_evnt) FILTER (r.code = 'ACSC')) AS debited,
         epoch_us(min(e.dat_hor_evnt) FILTER (r.code = 'ACCC')) AS credited
  FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix) GROUP BY ALL
),
codes AS (
  SELECT DISTINCT cod_idef_trsf_spi AS id,
         unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS participant_code
  FROM transfer_events
),
delays AS (SELECT participant_code, (credited - debited) / 1e6 AS d FROM codes JOIN times USING (id)
           WHERE credited - debited IS NOT NULL AND participant_code IS NOT NULL)
SELECT participant_code, count(*) AS n_transfers, quantile_disc(d, 0.5) AS median_seconds,
       quantile_disc(d, 0.99) AS p99_seconds, max(d) AS max_seconds
FROM delays GROUP BY participant_code
