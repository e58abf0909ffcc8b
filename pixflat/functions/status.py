"""Settlement code of a raw status name, by ordered prefix rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status-name prefix -> settlement code, in rule order; the first matching prefix wins.
# RJCT = rejected, ACSC = settled on the debit side, ACCC = settled on the credit side.
SETTLEMENT_RULES: tuple[tuple[str, str], ...] = (
    ("SIMULACAO_PAGAMENTO_ERRO", "RJCT"),
    ("AUTORIZACAO_PAGAMENTO_ERRO", "RJCT"),
    ("EFETIVACAO_PAGAMENTO_ERRO", "RJCT"),
    ("EFETIVACAO_PAGAMENTO_ANALISE_FRAUDE_CANCELADA", "RJCT"),
    ("EFETIVACAO_PAGAMENTO_ANALISE_FRAUDE_REJEITADA", "RJCT"),
    ("CONFIRMACAO_PAGAMENTO_ERRO", "RJCT"),
    ("ENRIQUECIMENTO_PAGAMENTO_REJEITADO", "RJCT"),
    ("FINALIZACAO_DEBITO_PROCESSADA", "ACSC"),
    ("FINALIZACAO_DEBITO_REJEICAO_PROCESSADA", "RJCT"),
    ("FINALIZACAO_CREDITO_PROCESSADA", "ACCC"),
    ("SIMULACAO_DEVOLUCAO_ERRO", "RJCT"),
    ("AUTORIZACAO_DEVOLUCAO_ERRO", "RJCT"),
    ("EFETIVACAO_DEVOLUCAO_ERRO", "RJCT"),
    ("CONFIRMACAO_DEVOLUCAO_ERRO", "RJCT"),
    ("ENRIQUECIMENTO_DEVOLUCAO_REJEITADA", "RJCT"),
    ("FINALIZACAO_DEVOLUCAO_DEBITO_PROCESSADA", "ACSC"),
    ("FINALIZACAO_DEVOLUCAO_DEBITO_REJEICAO_PROCESSADA", "RJCT"),
    ("FINALIZACAO_DEVOLUCAO_CREDITO_PROCESSADA", "ACCC"),
    ("FINALIZACAO_DEBITO_REJEICAO_ERRO", "RJCT"),
    ("FINALIZACAO_DEVOLUCAO_DEBITO_REJEICAO_ERRO", "RJCT"),
    ("EFETIVACAO_PAGAMENTO_INDIRETO_ERRO", "RJCT"),
    ("ENRIQUECIMENTO_PAGAMENTO_INDIRETO_REJEITADO", "RJCT"),
    ("FINALIZACAO_DEBITO_PAGAMENTO_INDIRETO_PROCESSADA", "ACSC"),
    ("FINALIZACAO_CREDITO_PAGAMENTO_INDIRETO_PROCESSADA", "ACCC"),
    ("EFETIVACAO_DEVOLUCAO_INDIRETO_ERRO", "RJCT"),
    ("ENRIQUECIMENTO_DEVOLUCAO_INDIRETO_REJEITADA", "RJCT"),
    ("FINALIZACAO_DEBITO_DEVOLUCAO_INDIRETO_PROCESSADA", "ACSC"),
    ("FINALIZACAO_CREDITO_DEVOLUCAO_INDIRETO_PROCESSADA", "ACCC"),
    ("FINALIZACAO_DEVOLUCAO_FRAUDE_PROCESSADA", "ACSC"),
)


def settlement_code(status: Column | str, rules: Sequence[tuple[str, str]] = SETTLEMENT_RULES) -> Column:
    """RJCT, ACSC or ACCC for the first rule whose prefix ``status`` starts with, else ''.

    The match is a literal, case-sensitive prefix test (``StartsWith``, not ``LIKE``), so
    ``_`` is no wildcard and a leading blank prevents a match. A NULL status gives ''.
    Compiles to one ``CASE WHEN`` that stays inside whole-stage codegen.
    """
    if not rules:
        return F.lit("")
    if isinstance(status, str):
        subject = "`" + status.replace("`", "``") + "`"
        return F.expr(settlement_case_sql(subject, rules))
    expr = None
    for prefix, code in rules:
        cond = status.startswith(prefix)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(""))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def settlement_case_sql(subject: str, rules: Sequence[tuple[str, str]] = SETTLEMENT_RULES) -> str:
    """The same rule chain as SQL text over the SQL expression ``subject``."""
    whens = " ".join(f"WHEN startswith({subject}, {_sql_string(p)}) THEN {_sql_string(c)}" for p, c in rules)
    return f"CASE {whens} ELSE '' END"
