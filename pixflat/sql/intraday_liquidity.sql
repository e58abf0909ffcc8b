WITH rules(prefix, code) AS (VALUES {SETTLEMENT_RULES}),
times AS (
  SELECT e.cod_idef_trsf_spi AS id, min(e.dat_hor_evnt) AS t
  FROM transfer_events e JOIN rules r ON starts_with(e.cod_situ_trsf_spi, r.prefix) WHERE r.code = 'ACCC' GROUP BY ALL
),
amounts AS (
  SELECT cod_idef_trsf_spi AS id, max(TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2))) AS amount FROM transfer_events GROUP BY ALL
),
payers AS (
  SELECT id, any_value(code) AS payer FROM (
    SELECT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.debitos).meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS code
    FROM transfer_events) WHERE code IS NOT NULL GROUP BY id HAVING count(DISTINCT code) = 1
),
payees AS (
  SELECT id, any_value(code) AS payee FROM (
    SELECT cod_idef_trsf_spi AS id, unnest(txt_mens_trsf_spi.creditos).meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS code
    FROM transfer_events) WHERE code IS NOT NULL GROUP BY id HAVING count(DISTINCT code) = 1
),
settled AS (
  SELECT * FROM times JOIN amounts USING (id) JOIN payers USING (id) JOIN payees USING (id) WHERE amount IS NOT NULL AND payer <> payee
),
moves AS (
  SELECT payer AS code, t, amount AS sent, 0 AS received FROM settled
  UNION ALL SELECT payee, t, 0, amount FROM settled
),
positions AS (
  SELECT *, sum(received - sent) OVER (PARTITION BY code, t::DATE ORDER BY t RANGE UNBOUNDED PRECEDING) AS position FROM moves
)
SELECT code AS participant_code, t::DATE AS settlement_date, sum(sent)::DECIMAL(28,2) AS sent_amount,
       sum(received)::DECIMAL(28,2) AS received_amount, least(min(position), 0)::DECIMAL(28,2) AS lowest_position,
       CASE WHEN min(position) < 0 THEN arg_min(t, (position, t)) END AS lowest_at
FROM positions GROUP BY ALL
