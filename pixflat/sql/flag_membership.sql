WITH {MEMBERS}, {PAIRS}
SELECT cod_idef_trsf_spi,
       dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS debit_code,
       cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro AS credit_code,
       coalesce(dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro = '{HOME_CODE}'
                OR dl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro IN (SELECT member_code FROM members), false) AS debit_inside,
       coalesce(cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro = '{HOME_CODE}'
                OR cl.meio_pagamento.dados.dados_conta.id_sistema_pagamento_brasileiro IN (SELECT member_code FROM members), false) AS credit_inside
FROM pairs
