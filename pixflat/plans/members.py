"""The member list a run uses: the month's cached snapshot, or a rebuild from the registry."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixflat.operators.members import filter_active_members
from pixflat.sinks.snapshot import sink_json_snapshot, snapshot_folder
from pixflat.sources.snapshots import read_snapshot_store, scan_json_snapshot, snapshot_health


@dataclass
class MemberList:
    """Members of one cache month and where they came from."""

    members: DataFrame
    cache_month: str
    hit: bool
    saved_to: str | None = None


def monthly_snapshot_cache(
    snapshots: DataFrame,
    registry: DataFrame,
    run_ts: datetime,
    home_code: str,
    store: str | None = None,
) -> MemberList:
    """Members for ``run_ts``'s month (not lagged), read through the snapshot cache.

    A hit is a snapshot row of that month that parses as a non-empty JSON array; its
    members are the distinct elements of every usable row, and the registry is not read.
    On a miss the members are rebuilt from the registry and, when non-empty, saved to
    ``store`` for the month, replacing a bad snapshot; snapshots saved there count like those
    of ``snapshots``, so later runs of the month use the same list. The hit test is a one-row
    action on the tiny snapshot table.
    """
    month = run_ts.strftime("%Y-%m")
    if store is not None:
        saved_at = F.lit(None).cast(snapshots.schema["dat_hor_grav"].dataType)
        earlier = read_snapshot_store(snapshots.sparkSession, store).withColumn("dat_hor_grav", saved_at)
        snapshots = snapshots.select("cache_month", "ispb_participante", "dat_hor_grav").unionByName(earlier)
    usable = snapshot_health(snapshots.where(F.col("cache_month") == month)).where("usable")
    if not usable.isEmpty():
        members = scan_json_snapshot(usable).select("member_code")
        return MemberList(members, month, True)
    members = filter_active_members(registry, home_code)
    saved = None
    if store is not None and not members.isEmpty():
        saved = sink_json_snapshot(members, store, month, replace=True)
        members = members.sparkSession.read.schema("ispb_participante string").json(snapshot_folder(store, month))
        members = members.select(F.explode(F.from_json("ispb_participante", "array<string>")).alias("member_code")).distinct()
    return MemberList(members, month, False, saved)


def member_list_changes(snapshot_members: DataFrame, registry_members: DataFrame) -> DataFrame:
    """Codes of either list with ``in_snapshot`` and ``in_registry`` flags (full outer join
    of two small, distinct lists)."""
    s = snapshot_members.select(F.col("member_code").alias("s_code")).distinct().withColumn("s", F.lit(True))
    r = registry_members.select(F.col("member_code").alias("r_code")).distinct().withColumn("r", F.lit(True))
    j = s.join(r, F.col("s_code") == F.col("r_code"), "full_outer")
    return j.select(
        F.coalesce("s_code", "r_code").alias("member_code"),
        F.coalesce("s", F.lit(False)).alias("in_snapshot"),
        F.coalesce("r", F.lit(False)).alias("in_registry"),
    )
