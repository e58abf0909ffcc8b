"""Plan shape of the flagship job: native expressions only, no shuffle of event rows,
pruned scans."""

import json
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from pixflat import HOME_CODE, jobs
from pixflat.functions.clock import RunClock
from pixflat.operators.members import filter_active_members
from pixflat.plans.wide_table import build_wide_table
from pixflat.sources.tables import TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_plan(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    members = filter_active_members(t.registry, HOME_CODE)
    wide = build_wide_table(t.events, t.event_schema, members, HOME_CODE, RunClock(datetime(2024, 1, 11, 14, 15)).partition)
    plan = _plan(wide)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # the only exchanges belong to the small member list, never to the event rows
    event_scan_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in event_scan_side


def _read_leaves(df) -> int:
    """Leaf columns that the plan's file scans read."""
    from pixflat.plans.quality import leaf_types

    plan, total = df._jdf.queryExecution().sparkPlan(), 0
    leaves = plan.collectLeaves()
    for i in range(leaves.size()):
        if "FileScan" in leaves.apply(i).simpleString(50):
            schema = StructType.fromJson(json.loads(leaves.apply(i).requiredSchema().json()))
            total = max(total, len(leaf_types(schema)))
    return total


@pytest.mark.parametrize(
    ("job", "most"),
    [
        ("participant_flow_matrix", 4),
        ("top_payees", 4),
        ("scope_daily_volume", 5),
        ("withdrawal_agent_summary", 5),
        ("amount_percentiles_approx", 3),
        ("member_activity", 4),
        ("rejection_reason_counts", 4),
        ("payee_hourly_fan_in", 4),
        ("intraday_liquidity", 6),
    ],
)
def test_reports_read_only_their_leaves(spark, data_dir, job, most):
    assert 0 < _read_leaves(getattr(jobs, job)(spark, f"{data_dir}/sf0.001")) <= most
