"""Published worksheets: their rows, order, header and configuration."""

from __future__ import annotations

import datetime as dt

import pytest

from billtrail import jobs


def test_worksheets_of_a_session(spark, small_dir):
    counts = {r["worksheet"]: r["count"] for r in jobs.publish_worksheets(spark, small_dir).groupBy("worksheet").count().collect()}
    report = jobs.tracker(spark, small_dir).where("leg_id = '89R'")
    assert counts.get("All House Bills", 0) == report.where("bill_id LIKE 'HB%'").count() > 0
    assert counts.get("Committee Meetings For Tagging", 0) == jobs.meetings_without_bills(spark, small_dir).count()


def test_weekly_calendar_of_a_session(spark, small_dir):
    rows = jobs.publish_weekly_calendar(spark, small_dir)
    assert rows.columns == ["worksheet", "cells"]
    assert rows.select("worksheet").distinct().count() == 8
