"""Bulk-data children, catalogues, feeds, archives, CSV exports, directory JSON, advocacy tags and
report slices, on inputs built here.

Every document, name, number and hash below is made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import types as T
from billtrail.plans import advocacy, datasets, upcoming
from billtrail.sources import bulk_json, feeds, files


def docs(spark, *contents):
    return spark.createDataFrame([(c,) for c in contents], "content string")


def test_bulk_children(spark):
    doc = json.dumps({"bill": {"bill_id": 7, "progress": [{"date": "2025-01-02", "event": 1}, {"date": "2025-02-01"}],
                               "history": [{"date": "2025-01-02", "action": "Filed", "chamber": "H"}]}})
    rows = bulk_json.read_bulk_children(docs(spark, doc), "progress").orderBy("position").collect()
    assert [(r["legiscan_bill_id"], r["position"], r["fields"]) for r in rows] == [
        (7, 0, {"date": "2025-01-02", "event": "1"}), (7, 1, {"date": "2025-02-01"})]
    typed = bulk_json.read_bulk_children(docs(spark, doc), "history",
                                         T.StructType([T.StructField("action", T.StringType())]))
    assert [tuple(r) for r in typed.collect()] == [(7, 0, "Filed")]
    with pytest.raises(ValueError):
        bulk_json.read_bulk_children(docs(spark, doc), "unknown")


def test_sessions_and_changed_datasets(spark):
    catalog = bulk_json.read_dataset_list(docs(spark, json.dumps({"datasetlist": [
        {"session_id": 1, "session_tag": "Regular Session", "session_name": "89th Legislature Regular Session",
         "dataset_hash": "h1"},
        {"session_id": 2, "session_tag": "Special Session", "session_name": "89th Legislature 2nd Special Session",
         "dataset_hash": "h2"},
        {"session_id": 3, "session_tag": "Special Session", "session_name": "89th Legislature 1st Special Session",
         "dataset_hash": "h3"}]})))
    resolved = {r["leg_id"]: (r["session_id"], r["n_matches"])
                for r in datasets.resolve_sessions(catalog, ["89R", "892", "88R"]).collect()}
    assert resolved == {"89R": (1, 1), "892": (2, 1), "88R": (None, 0)}

    log = spark.createDataFrame([(dt.datetime(2025, 1, 1), "h1"), (dt.datetime(2025, 2, 1), "h2")],
                                "upload_time timestamp_ntz, legiscan_hash string")
    assert [r["legiscan_hash"] for r in datasets.latest_pull(log).collect()] == ["h2"]
    assert sorted(r["dataset_hash"] for r in datasets.changed_datasets(catalog, log).collect()) == ["h1", "h3"]
    empty = log.limit(0)
    assert datasets.changed_datasets(catalog, empty).count() == 3


RSS = """<rss><channel><title>Upcoming</title>
<item><title>State Affairs - 3/10/2025</title><link>https://capitol.example/n1.HTM</link>
<description>Time: 8:00 AM</description></item>
<item><title>No committee meetings scheduled.</title><link>x</link></item>
</channel></rss>"""


def test_feeds_and_upcoming(spark):
    landed = spark.createDataFrame([
        ("u1", RSS, dt.datetime(2025, 3, 1, 2, 0, 31), "meetings_house"),
        ("u2", RSS, dt.datetime(2025, 3, 1, 2, 0, 40), "bills_filed"),
        ("u3", "<rss><channel>", dt.datetime(2025, 3, 1, 2, 0), "meetings_senate"),
    ], "url string, content string, fetched_at timestamp_ntz, feed string")
    items = feeds.read_feed_items(landed)
    assert items.count() == 4
    meetings = upcoming.upcoming_meetings(items).collect()
    assert [(m["committee"], m["chamber"], m["date"], m["time"], m["meeting_url"], m["seen_at"]) for m in meetings] == [
        ("State Affairs", "House", "3/10/2025", "8:00 AM", "https://capitol.example/n1.HTM",
         dt.datetime(2025, 3, 1, 2, 0))]
    notices = spark.createDataFrame([("https://capitol.example/n1.HTM", "E2.012", "Rep. Ash")],
                                    "meeting_url string, place string, chair string")
    joined = upcoming.upcoming_meetings(items, notices).collect()
    assert (joined[0]["location"], joined[0]["chair"]) == ("E2.012", "Rep. Ash")

    log = spark.createDataFrame([
        ("A", dt.datetime(2025, 3, 1)), ("B", dt.datetime(2025, 3, 2)), ("C", dt.datetime(2025, 3, 2))],
        "committee string, seen_at timestamp_ntz")
    assert sorted(r["committee"] for r in upcoming.current_upcoming_meetings(log).collect()) == ["B", "C"]
    agenda = spark.createDataFrame([("HB 5", "3/10/2025", "8:00 AM"), ("HB 6", "3/10/2025", "upon adjournment")],
                                   "bill_id string, date string, time string")
    out = upcoming.upcoming_agenda_log(agenda).orderBy("bill_id").collect()
    assert [(r["bill_id"], r["meeting_ts"]) for r in out] == [("HB5", dt.datetime(2025, 3, 10, 8, 0)), ("HB6", None)]


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_archives(spark):
    raw = _zip({"TX/2025/bill/HB1.json": "{}", "TX/2025/people/1.json": "{}", "TX/2025/readme.txt": "hi"})
    as_text = spark.createDataFrame([("a.zip", base64.b64encode(raw).decode())], "archive string, data string")
    rows = sorted((r["member"], r["kind"], r["content"]) for r in files.read_archives(as_text).collect())
    assert rows == [("TX/2025/bill/HB1.json", "bill", "{}"), ("TX/2025/people/1.json", "people", "{}"),
                    ("TX/2025/readme.txt", None, "hi")]
    as_bytes = spark.createDataFrame([("a.zip", bytearray(raw))], "archive string, data binary")
    assert files.read_archives(as_bytes).count() == 3


def test_csv_exports(spark, tmp_path):
    (tmp_path / "contribs_01.csv").write_text('name,amount\n"Ash, A",5\n')
    (tmp_path / "contribs_02.csv").write_text("name,amount\nBirch,7\n")
    (tmp_path / "filers.csv").write_text("id\n1\n")
    tables = files.read_sharded_csv(spark, [str(p) for p in sorted(tmp_path.glob("*.csv"))])
    assert sorted(tables) == ["contribs", "filers"]
    assert sorted(tuple(r) for r in tables["contribs"].collect()) == [("Ash, A", "5"), ("Birch", "7")]

    returns = tmp_path / "returns"
    returns.mkdir()
    (returns / "2022_General_Election_Returns.csv").write_text("precinct,votes\n101,5\n")
    (returns / "2024_General_Election_Returns.csv").write_text("precinct,votes,party\n101,9,D\n")
    (returns / "2024_Primary_Election_Returns.csv").write_text("precinct,votes\n1,1\n")
    out = sorted(tuple(r) for r in files.read_precinct_returns(spark, str(returns)).select(
        "precinct", "votes", "party", "year", "election_type").collect())
    assert out == [("101", "5", None, 2022, "General"), ("101", "9", "D", 2024, "General")]


def test_race_results_and_officials(spark, tmp_path):
    doc = json.dumps({"Races": [{"id": 1, "N": "Governor", "Candidates": [
        {"ID": 10, "N": "Ann Oak", "P": "D", "V": 100, "PE": 55.5}, {"ID": 11, "N": "Bo Elm", "P": "R", "V": 80}]}]})
    rows = sorted(tuple(r) for r in files.read_race_results(docs(spark, doc)).collect())
    assert rows == [(1, "Governor", 10, "Ann Oak", "D", 100, 55.5), (1, "Governor", 11, "Bo Elm", "R", 80, None)]

    person = {c: f"{c}-1" for c in files.OFFICIAL_COLUMNS}
    person["salary"] = 7200
    (tmp_path / "a.json").write_text(json.dumps({"results": [person]}))
    (tmp_path / "b.json").write_text(json.dumps({"results": [dict(person, id="id-2")]}))
    officials = files.read_officials(spark, [str(tmp_path / "a.json"), str(tmp_path / "b.json")])
    assert officials.columns == files.OFFICIAL_COLUMNS
    assert sorted(r["id"] for r in officials.collect()) == ["id-1", "id-2"]
    assert officials.first()["salary"] == "7200"
    (tmp_path / "c.json").write_text(json.dumps({"count": 0}))
    with pytest.raises(ValueError):
        files.read_officials(spark, [str(tmp_path / "a.json"), str(tmp_path / "c.json")])
    with pytest.raises(ValueError, match="district_phone"):
        files.require_columns(officials.drop("district_phone"), files.OFFICIAL_COLUMNS)


def test_advocacy_tags(spark):
    bills = json.dumps({"data": [
        {"state": "TX", "legtype": "H", "bill_number": "12", "tags": {
            "-Impact": [{"tag": "Anti-voter"}], "-Topic": [{"tag": "mail_voting"}, {"tag": "Voter ID"},
                                                           {"tag": "Stage"}, {"tag": "Voter ID"}],
            "-Note": "not a list"}},
        {"state": "TX", "legtype": "HJR", "bill_number": "3", "tags": {"-Impact": [{"tag": "Pro-voter"}],
                                                                      "-Topic": [{"tag": "Early voting"}]}},
        {"state": "CA", "legtype": "A", "bill_number": "1", "tags": {"-Impact": [{"tag": "Pro-voter"}],
                                                                    "-Topic": [{"tag": "Mail voting"}]}}]})
    dim = advocacy.read_tag_dimension(docs(spark, json.dumps({"data": [
        {"name": "mail_voting", "label": "Mail", "group": "-Topic", "group_label": "Mail voting"}]})))
    rows = sorted(tuple(r) for r in advocacy.advocacy_tags(docs(spark, bills), dim).collect())
    assert rows == [("HB12", "Against", "Voting Rights Lab", "Mail voting"),
                    ("HB12", "Against", "Voting Rights Lab", "Voter ID"),
                    ("HJR3", "For", "Voting Rights Lab", "Early voting")]

    a = spark.createDataFrame([("HB1",), ("HB2",)], "bill_id string")
    b = spark.createDataFrame([("HB2",), ("HB2",)], "bill_id string")
    both = sorted(tuple(r) for r in advocacy.labelled_union({"For": a, "Against": b}).collect())
    assert both == [("HB1", "For"), ("HB2", "Against"), ("HB2", "For")]
