"""Business rules of a debit-leg by credit-leg pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTRA = "intrabancario"
INTER = "interbancario"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_scope(debit_code, credit_code, debit_inside, credit_inside) -> Column:
    """NULL if either code is NULL; 'intrabancario' if both sides are inside the home
    institution (home code or member); otherwise 'interbancario'. Symmetric in the sides."""
    dc, cc = _c(debit_code), _c(credit_code)
    di, ci = F.coalesce(_c(debit_inside), F.lit(False)), F.coalesce(_c(credit_inside), F.lit(False))
    return (
        F.when(dc.isNull() | cc.isNull(), F.lit(None).cast("string"))
        .when(di & ci, F.lit(INTRA))
        .otherwise(F.lit(INTER))
    )


def pick_transferred_account(scope, credit_value, debit_value) -> Column:
    """Credit-side value for intra-institution pairs, else the debit-side value (a NULL
    scope included). A NULL choice gives '' and never falls back to the other side."""
    chosen = F.when(_c(scope) == F.lit(INTRA), _c(credit_value).cast("string")).otherwise(
        _c(debit_value).cast("string")
    )
    return F.coalesce(chosen, F.lit(""))
