"""The published column contract of the wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.operators.conform import quote

# Published name <- flat source column, in published order (positions 1-63 of the contract).
# nom_tipo_trsf and cod_iniz_trsf_pix reuse a source already mapped above them.
WIDE_MAPPING: tuple[tuple[str, str], ...] = (
    ("cod_idef_orig_trsf_finn_insn", "cod_idef_orig_trsf_finn_insn"),
    ("cod_situ_trsf_spi", "cod_situ_trsf_spi"),
    ("num_idef_cpvt", "txt_mens_itgr_trsf_spi_dados_comprovante_emitido_chancela_comprovante"),
    ("cod_moti_devo_trsf_pix", "txt_mens_itgr_trsf_spi_dados_devolucao_motivo_motivo"),
    ("txt_outr_moti_devo_trsf_pix", "txt_mens_itgr_trsf_spi_dados_devolucao_motivo_motivo_descricao"),
    ("cod_moti_trsf_pix_rjtd", "txt_mens_trsf_spi_transacao_error_codigo"),
    ("txt_moti_trsf_pix_rjtd", "txt_mens_trsf_spi_transacao_error_mensagem"),
    ("cod_moed", "txt_mens_trsf_spi_moeda"),
    ("cod_cana_dtbc", "txt_mens_trsf_spi_codigo_canal"),
    ("cod_idef_devo_trsf_pix", "txt_mens_itgr_trsf_spi_dados_devolucao_id_devolucao"),
    ("vlr_trsf_finn_insn", "txt_mens_trsf_spi_valor"),
    ("cod_idef_agem_pix", "cod_idef_agem_spi"),
    ("nom_situ_rete_trsf_pix", "txt_mens_trsf_spi_status_retencao"),
    ("cod_chav_dict", "txt_mens_trsf_spi_creditos_meio_pagamento_dados_chave_dict"),
    ("cod_idef_img_pgto_insn", "txt_mens_trsf_spi_id_qrcode"),
    ("cod_tipo_iniz_pix", "txt_mens_trsf_spi_iniciacao_tipo"),
    ("nom_tipo_chav_dict", "txt_mens_trsf_spi_creditos_meio_pagamento_tipo_chave"),
    ("dat_hor_cria_trsf_pix", "dat_hor_cria_trsf_finn_insn"),
    ("cod_idt_devo_pix_oril", "txt_mens_trsf_spi_dados_med_id_fim_a_fim_med_devolucao_original"),
    ("nom_situ_trsf_pix", "nom_situ_trsf_pix"),
    ("ind_cont_trnd", "txt_mens_itgr_trsf_spi_ind_cont_trnd"),
    ("cod_moti_lanc_cred_trsf", "txt_mens_trsf_spi_creditos_literal"),
    ("cod_moti_lanc_debt_trsf", "txt_mens_trsf_spi_debitos_literal"),
    ("nom_tipo_oper_finn", "txt_mens_trsf_spi_nom_tipo_oper_finn"),
    ("cod_idt_rcra_agem_pgto", "txt_mens_itgr_trsf_spi_dados_recorrencia_codigo_recorrencia"),
    ("vlr_saqu_trsf_finn_insn", "txt_mens_trsf_spi_dados_saque_troco_valor_saque"),
    ("vlr_trco_trsf_finn_insn", "txt_mens_trsf_spi_dados_saque_troco_valor_compra"),
    ("cod_tipo_aget_pix_saqu_trco", "txt_mens_trsf_spi_dados_saque_troco_tipo_agente"),
    ("cod_idef_estb", "txt_mens_trsf_spi_dados_saque_troco_ispb_agente"),
    ("num_cpf_cnpj_orig_iniz", "txt_mens_trsf_spi_iniciacao_iniciador_documento"),
    ("cod_idt_ccli_rcbr_iniz", "txt_mens_trsf_spi_iniciacao_iniciador_id_conciliacao"),
    ("nom_solt_iniz", "txt_mens_trsf_spi_iniciacao_iniciador_nome"),
    ("cod_crdl_solt_iniz", "txt_mens_trsf_spi_iniciacao_iniciador_id"),
    ("nom_tipo_devo", "txt_mens_itgr_trsf_spi_dados_devolucao_motivo_tipo_med"),
    ("cod_tipo_trsf_pix", "txt_mens_trsf_spi_tipo_transferencia"),
    ("txt_info_trsf_pix", "txt_mens_trsf_spi_dados_lote_informacao_entre_usuarios"),
    ("cod_idef_bloq_cutr_trsf_finn", "txt_mens_itgr_trsf_spi_dados_bloqueio_cautelar_id"),
    ("nom_tipo_trsf", "txt_mens_trsf_spi_tipo_transferencia"),
    ("num_agen_pati_idir", "txt_mens_itgr_trsf_spi_dados_indireto_dados_debito_agencia"),
    ("num_cont_pati_idir", "txt_mens_itgr_trsf_spi_dados_indireto_dados_debito_conta"),
    ("cod_pati_spi_emio", "txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_id_sistema_pagamento_brasileiro"),
    ("num_agen_emio", "txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_agencia"),
    ("num_cont_emio", "txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_conta"),
    ("num_cmpl_cont_emio", "txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_complemento"),
    ("num_docm_cpf_cnpj_emio", "txt_mens_trsf_spi_debitos_identificacao_numero_documento"),
    ("num_unic_cont_emio", "txt_mens_trsf_spi_debitos_meio_pagamento_dados_dados_conta_codigo_conta"),
    ("cod_tipo_cont_emio", "txt_mens_trsf_spi_debitos_meio_pagamento_tipo"),
    ("cod_tipo_pess_emio", "txt_mens_trsf_spi_debitos_identificacao_tipo_pessoa"),
    ("nom_pess_emio", "txt_mens_trsf_spi_debitos_identificacao_nome"),
    ("cod_idef_pess_emio", "txt_mens_itgr_trsf_spi_dados_cadastro_conta_numero_unico_cliente"),
    ("cod_pati_spi_favo", "txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_id_sistema_pagamento_brasileiro"),
    ("num_agen_favo", "txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_agencia"),
    ("num_cont_favo", "txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_conta"),
    ("num_cmpl_cont_favo", "txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_complemento"),
    ("num_docm_cpf_cnpj_favo", "txt_mens_trsf_spi_creditos_identificacao_numero_documento"),
    ("num_unic_cont_favo", "txt_mens_trsf_spi_creditos_meio_pagamento_dados_dados_conta_codigo_conta"),
    ("cod_tipo_cont_favo", "txt_mens_trsf_spi_creditos_meio_pagamento_tipo"),
    ("cod_tipo_pess_favo", "txt_mens_trsf_spi_creditos_identificacao_tipo_pessoa"),
    ("nom_pess_favo", "txt_mens_trsf_spi_creditos_identificacao_nome"),
    ("cod_idef_pess_favo", "txt_mens_itgr_trsf_spi_dados_cadastro_conta_credito_numero_unico_cliente"),
    ("dat_hor_cria_devo_trsf_pix", "txt_mens_itgr_trsf_spi_dados_devolucao_data_evento"),
    ("vlr_devo_trsf_finn_insn", "txt_mens_itgr_trsf_spi_dados_devolucao_valor"),
    ("cod_iniz_trsf_pix", "txt_mens_trsf_spi_iniciacao_tipo"),
)

# Columns published under their own name after the mapped ones (positions 64-69).
WIDE_PASSTHROUGH: tuple[str, ...] = ("cod_idef_trsf_spi", "dat_trsf_pix", "year", "month", "day", "hour")

CONSTANT_COLUMN = "cod_idef_trsf_spi_liqa"
"""Column holding the home code, added before expansion and not published."""

AMOUNT_COLUMN = "vlr_trsf_finn_insn"
"""The published amount, which is published as text."""


def _lookup(columns: Sequence[str]) -> dict[str, str]:
    out: dict[str, str] = {}
    for c in columns:
        out.setdefault(c.lower(), c)
    return out


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add (or replace) column ``name`` holding the literal ``value``."""
    return df.withColumns({name: F.lit(value)})


def rename_by_mapping(df: DataFrame, mapping: Sequence[tuple[str, str]] = WIDE_MAPPING, fan_out: bool = True) -> DataFrame:
    """Apply ``target <- source`` renames in one ``select``; unmapped columns are kept.

    Names match case-insensitively and an absent source is skipped. With ``fan_out`` a
    source named twice feeds every target; without it only its first target, as when the
    rename consumes its source.
    """
    present = _lookup(df.columns)
    used: set[str] = set()
    produced: set[str] = set()
    renamed = []
    for target, source in mapping:
        actual = present.get(source.lower())
        if actual is None or (not fan_out and actual in used):
            continue
        used.add(actual)
        produced.add(target.lower())
        renamed.append(f"{quote(actual)} AS {quote(target)}")
    kept = [quote(c) for c in df.columns if c not in used and c.lower() not in produced]
    return df.selectExpr(*renamed, *kept)


def select_present(df: DataFrame, mapping: Sequence[tuple[str, str]] = WIDE_MAPPING, passthrough: Sequence[str] = WIDE_PASSTHROUGH) -> DataFrame:
    """Keep the mapping targets, then the pass-through names, in that order, skipping names
    the input lacks (matched case-insensitively)."""
    present = _lookup(df.columns)
    out, seen = [], set()
    for name in [t for t, _ in mapping] + list(passthrough):
        actual = present.get(name.lower())
        if actual is not None and actual not in seen:
            seen.add(actual)
            out.append(f"{quote(actual)} AS {quote(name)}")
    return df.selectExpr(*out)


def amount_to_string(df: DataFrame, column: str = AMOUNT_COLUMN) -> DataFrame:
    """Publish ``column`` as text (a decimal prints with its scale, e.g. ``'12.50'``)."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.col(column).cast("string"))
