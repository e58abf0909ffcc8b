"""Requests to be forgotten, carried out in the published wide table."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixflat import HOUR_KEYS
from pixflat.operators.members import bounded_broadcast
from pixflat.plans.compact import replace_by_copy, restore_lost_hours
from pixflat.plans.repair import HOURS, by_hour, of_hours
from pixflat.sinks.parquet import sink_overwrite_partitions

ERASED = f"{HOURS}, n_rows bigint, n_erased bigint, rewritten boolean"

PEOPLE = (
    (("num_docm_cpf_cnpj_emio",), ("num_docm_cpf_cnpj_emio", "nom_pess_emio")),
    (("num_docm_cpf_cnpj_favo", "cod_chav_dict"), ("num_docm_cpf_cnpj_favo", "cod_chav_dict", "nom_pess_favo")),
    (("num_cpf_cnpj_orig_iniz",), ("num_cpf_cnpj_orig_iniz", "nom_solt_iniz")),
)
"""Payer, payee and initiator: the columns that may hold their tax id, and those that tell who they are."""

NOTE = "txt_info_trsf_pix"
"""Free text between users, which may name either."""


def bare_tax_id(value: Column | str) -> Column:
    """A tax id without the punctuation and blanks that some systems put into it."""
    return F.translate(value, ".-/ ", "")


def _with_matches(table: DataFrame, requests: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``table`` with helper columns, and for each of ``PEOPLE`` whether a row names someone requested."""
    people = []
    for ids, _ in PEOPLE:
        for column in ids:
            found = requests.withColumnRenamed("tax_id", f"_requested_{column}")
            table = table.join(found, bare_tax_id(column) == F.col(f"_requested_{column}"), "left")
        people.append(reduce(or_, [F.col(f"_requested_{column}").isNotNull() for column in ids]))
    return table, people


def erase_personal_data(spark: SparkSession, path: str, tax_ids: DataFrame | Collection[str]) -> DataFrame:
    """Take the people with these tax ids (a collection, or a frame with a column ``tax_id``)
    out of the wide table at ``path``: their ids, names and payment keys become NULL, and so do
    the notes of those transfers. No row is lost, and everything else stays.

    One pass over the four columns with tax ids finds the hours in which they occur. Only
    those are rewritten, by way of a copy that no longer holds the data, so that a run that was
    stopped is simply run again. Returns one row for each hour: its rows, those with a match, and
    whether it was ``rewritten``.
    """
    path = path.rstrip("/")
    restore_lost_hours(spark, path)
    if not isinstance(tax_ids, DataFrame):
        tax_ids = spark.createDataFrame([(i,) for i in tax_ids], "tax_id string")
    requests = tax_ids.select(bare_tax_id("tax_id").alias("tax_id")).where("tax_id != ''").distinct()
    requests = bounded_broadcast(requests.checkpoint())

    table = spark.read.parquet(path)
    matched, people = _with_matches(table, requests)
    any_match = reduce(or_, people)
    report = by_hour(matched, F.count("*").alias("n"), F.count_if(any_match).alias("erased"))
    concerned = {h for h, r in report.items() if r["erased"]}
    if concerned:
        rows, people = _with_matches(of_hours(table, concerned), requests)
        gone = {NOTE: any_match} | {c: match for match, (_, columns) in zip(people, PEOPLE, strict=True) for c in columns}
        rows = rows.select(*[F.when(~gone[c], F.col(c)).alias(c) if c in gone else F.col(c) for c in table.columns])
        replace_by_copy(rows, path, lambda copy: sink_overwrite_partitions(copy.hint("rebalance", *HOUR_KEYS), path))
    return spark.createDataFrame([(*h, r["n"], r["erased"], h in concerned) for h, r in report.items()], ERASED)
