"""Hand-worked cases for the column rules and per-bill operators, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billtrail.functions.dates import meeting_clock_and_label, meeting_datetime, pad_mdy, parse_us_timestamp
from billtrail.functions.ids import session_code_from_name, split_bill_attribute
from billtrail.functions.names import committee_key, hyperlink, split_names, video_program
from billtrail.plans import staging
from billtrail.plans.shred import split_subject

T1, T2, T3 = dt.datetime(2025, 1, 1, 2), dt.datetime(2025, 1, 2, 2), dt.datetime(2025, 1, 3, 2)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_bill_attribute(spark):
    df = spark.createDataFrame([("89(R) HB 1",), ("89(2) SJR 14",), ("HB 1",), ("8(R) ) HB 1",)], "a string")
    bill, leg = split_bill_attribute("a")
    assert [tuple(r) for r in df.select(bill, leg).collect()] == [
        ("HB1", "89R"), ("SJR14", "892"), (None, None), (None, None)]


def test_session_names(spark):
    df = spark.createDataFrame([("89th Legislature Regular Session",), ("89th Legislature 2 Special Session",),
                                ("88th Legislature 1st Special Session",), ("Unknown",)], "n string")
    assert [r[0] for r in df.select(session_code_from_name("n")).collect()] == ["89R", "892", "881", None]


@pytest.mark.parametrize("subject,expected", [
    ("Tax (Local) (I0002)", ("Tax (Local)", "I0002")),
    ("Water--Rates (I0001)", ("Water--Rates", "I0001")),
    ("No code", ("No code", None)),
])
def test_subject_split(spark, subject, expected):
    title, sid = split_subject(F.col("v"))
    row = spark.createDataFrame([(subject,)], "v string").select(title, sid).first()
    assert tuple(row) == expected


@pytest.mark.parametrize("time,clock,label", [
    ("30 minutes", dt.datetime(2025, 3, 5, 12, 0), "3/5/2025 30 minutes after session"),
    ("upon final adjourn.", dt.datetime(2025, 3, 5, 18, 0), "3/5/2025 Upon final adjournment"),
    ("Upon final", dt.datetime(2025, 3, 5, 13, 0), "3/5/2025 Upon final"),
    ("8:00 AM(Canceled/see", dt.datetime(2025, 3, 5, 8, 0), "3/5/2025 Canceled - 8:00 AM"),
    ("Upon lunch recess", dt.datetime(2025, 3, 5, 13, 0), "3/5/2025 Upon lunch"),
    (" 1:30 PM", dt.datetime(2025, 3, 5, 13, 30), "3/5/2025  1:30 PM"),
    ("TBA", None, "3/5/2025 TBA"),
])
def test_meeting_times(spark, time, clock, label):
    c, lab = meeting_clock_and_label(F.col("time"))
    row = (spark.createDataFrame([("3/5/2025", time)], "date string, time string")
           .select(meeting_datetime(F.col("date"), c).alias("ts"),
                   F.concat(F.col("date"), F.lit(" "), lab).alias("label")).first())
    assert (row["ts"], row["label"]) == (clock, label)


def test_dates(spark):
    assert one(spark, pad_mdy("v"), "3/5/2025") == "03/05/2025"
    assert one(spark, pad_mdy("v"), "2/30/2025") == "2/30/2025"
    assert one(spark, pad_mdy("v"), ". . .") == ". . ."
    assert one(spark, parse_us_timestamp("v", True), "3/5/2025 9:01:02 PM") == dt.datetime(2025, 3, 5, 21, 1, 2)
    assert one(spark, parse_us_timestamp("v", True), "3/5/2025 12:01:02 AM") == dt.datetime(2025, 3, 5, 0, 1, 2)
    assert one(spark, parse_us_timestamp("v", True), "") is None
    assert one(spark, parse_us_timestamp("v", True), "3/5/2025 13:01:02 PM") is None


def test_names_and_links(spark):
    assert one(spark, committee_key("v"), "Ways & Means ") == "waysandmeans"
    program, part = video_program(F.col("p"), F.col("c"))
    row = (spark.createDataFrame([("Senate Committee on Health & Care (Part II)", "Senate")], "p string, c string")
           .select(program, part).first())
    assert tuple(row) == ("Health and Care", "II")
    assert one(spark, split_names("v"), " Ash |  | Birch|") == ["Ash", "Birch"]
    assert one(spark, split_names("v"), None) == []
    assert one(spark, hyperlink(F.lit(None).cast("string"), F.col("v")), "x") is None
    assert one(spark, hyperlink(F.lit("u"), F.col("v")), 'say "hi"') == '=HYPERLINK("u", "say ""hi""")'


def tags(spark, positions):
    rows = [("HB 1", "89R", "t", p, None, None, None) for p in positions]
    return spark.createDataFrame(rows, "bill_id string, leg_id string, topic_tag string, position string, "
                                       "reason string, talking_points string, note string")


def stage_rows(spark, rows):
    return spark.createDataFrame(
        [(b, "89R", s, t, d, c, a, "x", T1, T1) for b, s, t, d, c, a in rows],
        "bill_id string, leg_id string, stage string, stage_title string, stage_date string, div_class string, "
        "after_status string, stage_text string, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz")


def action_rows(spark, rows):
    return spark.createDataFrame(
        [(b, "89R", "H001", "3/5/2025", d, "", "", T1, T1) for b, d in rows],
        "bill_id string, leg_id string, action_number string, action_date string, description string, "
        "comment string, action_timestamp string, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz")


def test_latest_snapshot_drops_children_and_keeps_silent_bills(spark):
    rows = [("HB1", "89R", "Ash", "Author", T1, T1), ("HB1", "89R", "Birch", "Author", T1, T1),
            ("HB1", "89R", "Ash", "Author", T2, T2), ("HB2", "89R", "Cedar", "Author", T1, T1),
            (None, "89R", "Nobody", "Author", T3, T3)]
    df = spark.createDataFrame(rows, "bill_id string, leg_id string, author string, author_type string, "
                                     "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz")
    got = sorted(tuple(r) for r in staging.current_authors(df).collect())
    assert got == [("HB1", "89R", "Ash", "Author"), ("HB2", "89R", "Cedar", "Author")]
