"""The monthly member snapshot: one JSON file with one row per month folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.operators.members import collect_json_array


def snapshot_folder(store: str, cache_month: str) -> str:
    return f"{store.rstrip('/')}/cache_month={cache_month}"


def sink_json_snapshot(members: DataFrame, store: str, cache_month: str, replace: bool = False) -> str:
    """Write ``members`` (column ``member_code``) as one JSON row
    ``{"ispb_participante": "[...]"}`` in a folder named for the month; returns the folder.

    The row comes from one global aggregate, so the write has exactly one task and one
    file. An existing folder is an error unless ``replace`` is set.
    """
    folder = snapshot_folder(store, cache_month)
    row = collect_json_array(members).select(F.col("members_json").alias("ispb_participante"))
    row.coalesce(1).write.mode("overwrite" if replace else "errorifexists").json(folder)
    return folder
