"""Derive scope, transferred account and settlement code on expanded pair rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.functions.scope import classify_scope, pick_transferred_account
from pixflat.functions.status import settlement_code
from pixflat.operators.members import flag_membership, member_lookup
from pixflat.operators.reshape import CREDITS, DEBITS, leg_field

DEBIT_CODE = leg_field(DEBITS, "meio_pagamento", "dados", "dados_conta", "id_sistema_pagamento_brasileiro")
CREDIT_CODE = leg_field(CREDITS, "meio_pagamento", "dados", "dados_conta", "id_sistema_pagamento_brasileiro")
DEBIT_TRANSFERRED = "txt_mens_itgr_trsf_spi_dados_cadastro_conta_codigo_conta_transferida"
CREDIT_TRANSFERRED = "txt_mens_itgr_trsf_spi_dados_cadastro_conta_credito_codigo_conta_transferida"
STATUS = "cod_situ_trsf_spi"

SCOPE = "txt_mens_trsf_spi_nom_tipo_oper_finn"
TRANSFERRED = "txt_mens_itgr_trsf_spi_ind_cont_trnd"
SETTLEMENT = "nom_situ_trsf_pix"


def add_membership_flags(pairs: DataFrame, members: DataFrame, home_code: str) -> DataFrame:
    """Add ``debit_inside`` and ``credit_inside`` to pair rows with two lookups of one
    size-checked (normally broadcast) member table; the event rows are never shuffled."""
    lookup = member_lookup(members)
    out = flag_membership(pairs, DEBIT_CODE, members, home_code, "debit_inside", lookup=lookup)
    return flag_membership(out, CREDIT_CODE, members, home_code, "credit_inside", lookup=lookup)


def enrich_transfers(pairs: DataFrame, members: DataFrame, home_code: str) -> DataFrame:
    """Add the scope, the transferred account and the settlement code to each pair row of
    :func:`~pixflat.operators.reshape.expand_leg_pairs`; the row count is unchanged."""
    flagged = add_membership_flags(pairs, members, home_code)
    scope = classify_scope(DEBIT_CODE, CREDIT_CODE, "debit_inside", "credit_inside")
    flagged = flagged.withColumn(SCOPE, scope)
    return flagged.withColumns(
        {
            TRANSFERRED: pick_transferred_account(SCOPE, CREDIT_TRANSFERRED, DEBIT_TRANSFERRED),
            SETTLEMENT: settlement_code(STATUS),
        }
    ).drop("debit_inside", "credit_inside")


def stamp_partitions(df: DataFrame, partition: dict[str, int]) -> DataFrame:
    """Set integer output partition columns (from the run clock, not event time) on every
    row, replacing same-named columns."""
    return df.withColumns({k: F.lit(int(v)).cast("int") for k, v in partition.items()})
