"""Page readers and meeting assembly on pages written here.

Every page, name, address and link below is made up for the tests.
"""

from __future__ import annotations

from billtrail.plans import meetings as mt
from billtrail.sources import pages as pg

BASE = "https://capitol.example/Committees/"

INDEX = """<html><body><ul>
<li><a id="CmteList" href="MeetingsByCmte.aspx?CmteCode=C450">State Affairs</a></li>
<li><a href="/other">Not a committee</a></li>
<li><a href='MeetingsByCmte.aspx?CmteCode=C200&amp;x=1' id="CmteList">Ways &amp; Means</a></li>
</ul></body></html>"""

LISTING = """<table id="tblMeetings" class="grid">
<tr><th>Date</th><th>Time</th><th>Sub</th><th>Notice</th><th>Minutes</th><th>Witnesses</th><th>Comments</th></tr>
<tr><td>3/10/2025</td><td>8:00 AM (Room)</td><td></td>
<td><a href="/docs/n1.HTM">HTML</a> <a href="/docs/n1.PDF">PDF</a></td>
<td><a href="/docs/m1.pdf">PDF</a></td><td></td><td>Revised&nbsp;notice</td></tr>
<tr><td>only</td><td>two</td></tr>
</table>"""

NOTICE = """<html><table class=MsoNormalTable><tr><td>
<p class=MsoNormal>COMMITTEE:   State Affairs</p>
<p class=MsoNormal>TIME &amp; DATE: 8:00 AM, Monday, March 10, 2025</p>
<p class="MsoNormal">PLACE: E2.012 CHAIR: Rep. Ash</p></td></tr></table>
<table class=MsoNormalTable>
<tr style="page-break-inside:avoid"><td><a href="https://capitol.example/BillLookup/History.aspx?LegSess=89R&amp;Bill=HB5">HB 5</a> Birch | Cedar<br>Relating to water &amp; land.<br></td></tr>
<tr style="page-break-inside: avoid"><td><a href="https://capitol.example/BillLookup/History.aspx?LegSess=891&amp;Bill=HB9">HB 9</a> Oak<br>Relating to roads.<br></td></tr>
</table>
<p>Bills deleted after last posting:</p><a href="https://capitol.example/BillLookup/History.aspx?LegSess=89R&amp;Bill=HB7">HB 7</a>
<p>Bills added after last posting:</p><a href="https://capitol.example/BillLookup/History.aspx?LegSess=89R&amp;Bill=SB3">SB 3</a>
</html>"""

STAGES = """<div class="bill-status">
<div class="stage-box complete">Stage 1<br>Filed<br>03/21/2025</div><img src="/images/pass.png">
<div class="stage-box failed">Stage 2<br>Out of House Committee<br>*See below.</div><img src="/images/fail.png">
<div class="stage-box pending">Stage 3<br>Voted on by House</div>
</div>
<div class="stageLabel">Stage 1</div><div class="stageText">Filed on 03/21/2025</div>
<div class="stageLabel">Stage 3</div><div class="stageText">Not reached</div>"""


def _pages(spark, *rows, labels=""):
    schema = "url string, content string" + (", " + labels if labels else "")
    return spark.createDataFrame(list(rows), schema)


def test_index_and_listing(spark):
    index = pg.read_committee_index(_pages(spark, (BASE + "Committees.aspx", INDEX, "House", "89"),
                                           labels="chamber string, leg_id string"))
    rows = sorted(tuple(r) for r in index.collect())
    assert rows == [("State Affairs", BASE + "MeetingsByCmte.aspx?CmteCode=C450", "House", "89"),
                    ("Ways & Means", BASE + "MeetingsByCmte.aspx?CmteCode=C200&x=1", "House", "89")]

    listing = pg.read_meeting_listings(_pages(spark, (BASE + "MeetingsByCmte.aspx?CmteCode=C450", LISTING))).collect()
    assert len(listing) == 1
    row = listing[0]
    assert (row["date"], row["time"], row["subcommittee"], row["comments"]) == ("3/10/2025", "8:00 AM (Room)", "",
                                                                                 "Revised notice")
    assert row["hearing_notice_html"] == "https://capitol.example/docs/n1.HTM"
    assert row["hearing_notice_pdf"] == "https://capitol.example/docs/n1.PDF"
    assert (row["minutes_html"], row["minutes_pdf"]) == (None, "https://capitol.example/docs/m1.pdf")
    assert row["witness_list_pdf"] is None


def test_notice_and_assembly(spark):
    notices = pg.read_hearing_notices(_pages(spark, ("https://capitol.example/docs/n1.HTM", NOTICE),
                                             ("https://capitol.example/docs/x.HTM", "<p class=MsoNormal>COMMITTEE: X</p>")))
    rows = notices.collect()
    assert len(rows) == 1
    n = rows[0]
    assert (n["committee"], n["time_date"], n["place"], n["chair"]) == (
        "State Affairs", "8:00 AM, Monday, March 10, 2025", "E2.012", "Rep. Ash")
    items = [tuple(i) for i in n["items"]]
    assert items[0] == ("HB 5", "https://capitol.example/BillLookup/History.aspx?LegSess=89R&Bill=HB5",
                        "Birch | Cedar", "Relating to water & land.", "scheduled")
    assert [(i[0], i[4]) for i in items] == [("HB 5", "scheduled"), ("HB 9", "scheduled"), ("HB 7", "deleted"),
                                             ("SB 3", "added")]

    index = pg.read_committee_index(_pages(spark, (BASE + "Committees.aspx", INDEX, "House", "89"),
                                           labels="chamber string, leg_id string"))
    listings = pg.read_meeting_listings(_pages(spark, (BASE + "MeetingsByCmte.aspx?CmteCode=C450", LISTING)))
    meetings = mt.assemble_meetings(index, listings, notices)
    m = meetings.collect()
    assert len(m) == 1
    assert (m[0]["committee"], m[0]["time"], m[0]["location"], m[0]["meeting_url"]) == (
        "State Affairs", "8:00 AM", "E2.012", "https://capitol.example/docs/n1.HTM")
    agenda = sorted((r["bill_id"], r["leg_id"], r["status"], r["date"]) for r in mt.agenda_items(meetings).collect())
    assert agenda == [("HB 5", "89", "scheduled", "3/10/2025"), ("HB 7", "89", "deleted", "3/10/2025"),
                      ("HB 9", "891", "scheduled", "3/10/2025"), ("SB 3", "89", "added", "3/10/2025")]


def test_stage_page(spark):
    rows = pg.read_stage_pages(_pages(spark, ("u", STAGES, "HB1", "89R"),
                                      labels="bill_id string, leg_id string")).collect()
    assert [tuple(r) for r in rows] == [
        ("HB1", "89R", "Stage 1", "Filed", "03/21/2025", "stage-box complete", "pass", "Filed on 03/21/2025"),
        ("HB1", "89R", "Stage 2", "Out of House Committee", "*See below.", "stage-box failed", "fail", None),
        ("HB1", "89R", "Stage 3", "Voted on by House", None, "stage-box pending", None, "Not reached"),
    ]


def test_hearing_videos(spark):
    house = spark.createDataFrame([(
        "h", '[{"date": "03/10/2025", "time": "8:00 AM", "name": "State Affairs (Part I)", "EventUrl": "https://v/1"}]',
        "89R")], "url string, content string, leg_id string")
    senate = spark.createDataFrame([(
        "https://senate.example/av/archive.htm",
        "<table><tr><th>Date</th><th>Program</th><th>Link</th></tr>"
        "<tr><td>03/11/2025</td><td>Senate Committee on Health &amp; Care</td><td><a href='v2.mp4'>Video</a></td></tr>"
        "</table>", "89R")], "url string, content string, leg_id string")
    rows = sorted(tuple(r) for r in pg.read_hearing_videos(house, senate).collect())
    assert rows == [
        ("03/10/2025", "8:00 AM", "State Affairs (Part I)", "https://v/1", "House", "89R"),
        ("03/11/2025", None, "Senate Committee on Health & Care", "https://senate.example/av/v2.mp4", "Senate", "89R"),
    ]


def test_rosters_and_member_index(spark):
    tables = "".join("<table><tr><td>x</td></tr></table>" for _ in range(6))
    roster = tables + ("<table><tr><th>Position</th><th>Member</th><th>Start</th><th>End</th></tr>"
                       "<tr><td>Chair:</td><td>Rep. Ash</td><td>1/14/2025</td><td></td></tr>"
                       "<tr><td> </td><td>Rep. Birch</td><td>1/14/2025</td><td>3/1/2025</td></tr></table>")
    rows = pg.read_committee_rosters(_pages(spark, ("u", roster, "C450"), labels="committee_code string")).collect()
    assert [tuple(r) for r in rows] == [("C450", "Chair", "Rep. Ash", "1/14/2025", ""),
                                        ("C450", "Member", "Rep. Birch", "1/14/2025", "3/1/2025")]

    senate = _pages(spark, ("https://senate.example/members.php",
                            '<div class="mempicdiv"><a href="member.php?d=5"><img src="p.jpg" alt=" Ann Oak "></a></div>'))
    house = _pages(spark, ("https://house.example/members/",
                           "<get-members :members='[{&quot;id&quot;: &quot;12&quot;, &quot;member_name&quot;: "
                           "&quot;Bo Elm&quot;, &quot;link&quot;: &quot;/members/12&quot;}]'></get-members>"))
    rows = sorted(tuple(r) for r in pg.read_member_index(senate, house).collect())
    assert rows == [("Ann Oak", "https://senate.example/member.php?d=5", "SD-5"),
                    ("Bo Elm", "https://house.example/members/12", "HD-12")]


def test_offices(spark):
    senate = ('<div id="mem_addrs" class="ui-corner-all"><table><tr>'
              "<td>Capitol Office<br>P.O. Box 1<br>(512) 555-0100<br>(TEL)<br>(512) 555-0101 (FAX)</td>"
              "<td> </td>"
              "<td>District Office<br>1 Main St<br>(800) 555-0199 (TOLL-FREE)</td></tr></table></div>")
    rows = pg.read_senate_offices(_pages(spark, ("u", senate, "SD-5"), labels="District string")).collect()
    assert [tuple(r) for r in rows] == [
        ("SD-5", 0, "Capitol", "Capitol Office\nP.O. Box 1", "(512) 555-0100", "(512) 555-0101", None),
        # The line before a marked line counts as that number too, so "1 Main St" leaves the address.
        ("SD-5", 1, "District", "District Office", None, None, "(800) 555-0199"),
    ]
    house = ('<section class="grid-container"><div><p>Capitol Address:</p><p>Room E2.1</p><p>(512) 555-0102</p>'
             "<p>District Address:</p><p>(512) 555-0103</p><p>District Address:</p><p>2 Oak Ln</p></div></section>")
    rows = pg.read_house_offices(_pages(spark, ("u", house, "HD-12"), labels="District string")).collect()
    assert [tuple(r) for r in rows] == [("HD-12", 1, "Capitol", "Room E2.1", "(512) 555-0102"),
                                        ("HD-12", 3, "District", "2 Oak Ln", None)]


def test_stage_images_in_their_own_div_and_repeated_labels(spark):
    page = (STAGES.replace('<img src="/images/pass.png">', '\n<div class="status-image"> <img src="/images/pass.png"></div>')
            + '<div class="stageLabel">Stage 1</div><div class="stageText">Again</div>')
    pages = _pages(spark, ("u", page, "HB1", "89R"), labels="bill_id string, leg_id string")
    rows = pg.read_stage_pages(pages).select("stage", "after_status", "stage_text")
    assert [tuple(r) for r in rows.collect()] == [
        ("Stage 1", "pass", "Filed on 03/21/2025"), ("Stage 2", "fail", None), ("Stage 3", None, "Not reached")]
