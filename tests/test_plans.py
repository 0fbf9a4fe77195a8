"""The reports plan as they should at scale (no nested-loop or Cartesian join, no Python in the plan),
and the tracker keeps one row per bill number with no gaps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from billtrail import jobs
from billtrail.operators import quality
from billtrail.sources.tables import read_table

REPORTS = ["tracker", "bills_by_hearing_date", "call_to_action", "member_votes", "bills_past_committee",
           "coauthor_counts", "current_actions", "bill_status"]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def physical_plan(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, small_dir, capsys, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir), capsys)
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plans {found}"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tracker_is_unique_and_gap_free(spark, request, folder):
    tracker = jobs.tracker(spark, request.getfixturevalue(folder))
    assert quality.check_unique(tracker, ["bill_id", "leg_id"]).count() == 0
    assert quality.check_contiguous(tracker.select("bill_id", "leg_id")).count() == 0
    assert tracker.where(F.col("bill_id").isNull() | F.col("leg_id").isNull()).count() == 0


@pytest.mark.parametrize("name", ["current_actions", "current_authors", "current_bill_stages"])
def test_session_filter_reaches_the_scan(spark, small_dir, capsys, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir).where(F.col("leg_id") == "89R"), capsys, "formatted")
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert scans and all("EqualTo(leg_id,89R)" in line for line in scans)
