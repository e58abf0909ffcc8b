"""Keyed tokens in place of personal values, so that rows still link but name nobody."""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAX_IDS = ("num_docm_cpf_cnpj_emio", "num_docm_cpf_cnpj_favo", "num_cpf_cnpj_orig_iniz")
"""Tax ids, which are written with and without punctuation."""

IDENTIFIERS = ("cod_chav_dict", "num_cont_*", "num_unic_cont_*", "cod_idef_pess_*")
"""Payment keys, account numbers and ids, and customer ids (patterns of column names)."""

LEFT_OUT = ("nom_pess_emio", "nom_pess_favo", "nom_solt_iniz", "txt_info_trsf_pix")
"""Names, and the users' free text, which may hold anything."""


def token(value: Column, secret: str) -> Column:
    """The SHA-256 of ``secret`` and the value, in lower-case hexadecimal; NULL stays NULL.
    Equal values give equal tokens wherever the secret is the same."""
    return F.sha2(F.concat(F.lit(secret), value.cast("string")).cast("binary"), 256)


def pseudonymise(wide: DataFrame, secret: str) -> DataFrame:
    """The rows of the wide table with tokens for people and accounts, without names and notes.

    Tax ids are reduced to their digits first; one without any digit becomes NULL. All other
    columns stay as they are. Only built-in expressions on each row: nothing is shuffled.
    """

    def published(name: str) -> Column:
        value = F.col(f"`{name}`")
        if name in TAX_IDS:
            digits = F.regexp_replace(value, "[^0-9]", "")
            return token(F.when(digits != "", digits), secret).alias(name)
        if any(fnmatchcase(name, pattern) for pattern in IDENTIFIERS):
            return token(value, secret).alias(name)
        return value

    return wide.select(*[published(c) for c in wide.columns if c not in LEFT_OUT])
