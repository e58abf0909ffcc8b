"""Row-level rules: settlement code by prefix, scope, transferred account."""

import pytest
from pyspark.sql import functions as F

from pixflat.functions.status import settlement_code
from pixflat.operators import enrich as E

# made-up participant codes for the test: home 00000000, members 00000001 and 00000002
HOME = "00000000"


@pytest.mark.parametrize(
    "status, code",
    [
        ("FINALIZACAO_DEBITO_PROCESSADA", "ACSC"),
        ("FINALIZACAO_CREDITO_PROCESSADA_V2", "ACCC"),
        ("FINALIZACAO_DEBITO_REJEICAO_PROCESSADA", "RJCT"),
        ("finalizacao_debito_processada", ""),
        ("X_FINALIZACAO_DEBITO_PROCESSADA", ""),
        ("FINALIZACAO-DEBITO-PROCESSADA", ""),
        (" FINALIZACAO_DEBITO_PROCESSADA", ""),
        (None, ""),
    ],
)
def test_settlement_code(spark, status, code):
    df = spark.createDataFrame([(status,)], "s string")
    assert df.select(settlement_code("s")).first()[0] == code
    assert df.select(settlement_code(F.col("s"))).first()[0] == code


def _pairs(spark, rows):
    schema = f"cod_idef_trsf_spi string, cod_situ_trsf_spi string, {E.DEBIT_CODE} string, {E.CREDIT_CODE} string, {E.DEBIT_TRANSFERRED} string, {E.CREDIT_TRANSFERRED} string"
    return spark.createDataFrame([(str(i), "X") + tuple(r) for i, r in enumerate(rows)], schema)


SCOPE_CASES = [
    ("00000000", "00000000", "D", "C", "intrabancario", "C"),
    ("00000001", "00000002", "D", "C", "intrabancario", "C"),
    ("00000000", "00000001", "D", None, "intrabancario", ""),
    ("00000000", "77777777", "D", "C", "interbancario", "D"),
    ("77777777", "77777777", None, "C", "interbancario", ""),
    (None, "77777777", "D", "C", None, "D"),
    ("00000000", None, "D", "C", None, "D"),
    ("0001", "00000000", "D", "C", "interbancario", "D"),
    ("", "00000000", "D", "C", "interbancario", "D"),
]


def test_scope_and_transferred_account(spark):
    pairs = _pairs(spark, [c[:4] for c in SCOPE_CASES])
    # a member listed twice and a NULL code must not add rows
    members = spark.createDataFrame([("00000001",), ("00000002",), ("00000001",), (None,)], "member_code string")
    out = E.enrich_transfers(pairs, members, HOME).orderBy(F.col("cod_idef_trsf_spi").cast("int")).collect()
    assert len(out) == len(SCOPE_CASES)
    for row, case in zip(out, SCOPE_CASES):
        assert row[E.SCOPE] == case[4], case
        assert row[E.TRANSFERRED] == case[5], case


def test_scope_is_symmetric(spark):
    rows = [(a, b, "D", "C") for a, b, *_ in SCOPE_CASES]
    swapped = [(b, a, "D", "C") for a, b, *_ in SCOPE_CASES]
    members = spark.createDataFrame([("00000001",), ("00000002",)], "member_code string")
    one = [r[E.SCOPE] for r in E.enrich_transfers(_pairs(spark, rows), members, HOME).orderBy(F.col("cod_idef_trsf_spi").cast("int")).collect()]
    two = [r[E.SCOPE] for r in E.enrich_transfers(_pairs(spark, swapped), members, HOME).orderBy(F.col("cod_idef_trsf_spi").cast("int")).collect()]
    assert one == two
