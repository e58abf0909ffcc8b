WITH {MEMBERS},
base AS (SELECT cod_idef_trsf_spi, TRY_CAST(txt_mens_trsf_spi.valor AS DECIMAL(18,2)) AS amount, txt_mens_trsf_spi AS m
         FROM transfer_events),
deb AS (SELECT DISTINCT unnest(m.debitos).meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS member_code,
               cod_idef_trsf_spi, amount FROM base),
cre AS (SELECT DISTINCT unnest(m.creditos).meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS member_code,
               cod_idef_trsf_spi, amount FROM base),
d AS (SELECT member_code, count(DISTINCT cod_idef_trsf_spi) AS n, coalesce(sum(amount), 0) AS a FROM deb GROUP BY 1),
c AS (SELECT member_code, count(DISTINCT cod_idef_trsf_spi) AS n, coalesce(sum(amount), 0) AS a FROM cre GROUP BY 1)
SELECT m.member_code, coalesce(d.n, 0)::BIGINT AS n_debit_transfers, coalesce(c.n, 0)::BIGINT AS n_credit_transfers,
       coalesce(d.a, 0)::DECIMAL(28,2) AS debit_amount, coalesce(c.a, 0)::DECIMAL(28,2) AS credit_amount
FROM members m LEFT JOIN d USING (member_code) LEFT JOIN c USING (member_code)
