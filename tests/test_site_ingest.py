"""Landed site pages merged into stored histories; all pages are made up for the tests."""

import datetime as dt

from billtrail.plans import upcoming
from billtrail.sources import pages as site
from billtrail.sources.feeds import read_feed_items

LANDED = dt.datetime(2025, 3, 2, 15, 4, 59)
MINUTE = dt.datetime(2025, 3, 2, 15, 4)


def roster(spark, content):
    pages = spark.createDataFrame([("https://site.example/m", content)], "url string, content string")
    return [tuple(row) for row in site.read_committee_rosters(pages).collect()]


def test_roster_in_nested_tables(spark):
    menu = "<table><tr><td><table><tr><td>Menu</td></tr></table></td></tr></table>"
    members = ("<TABLE class='grid'><tr><th>Position</th><th>Member</th><th>Start</th><th>End</th></tr>"
               "<tr><td><table><tr><td>Vice</td><td>Chair:</td></tr></table></td><td> O'Elm,  Zoë \"Zo\" </td>"
               "<td>01/14/2025</td><td></td></tr>"
               "<tr><td></td><td>Ash &amp; Oak</td><td>01/15/2025</td><td></td></tr></TABLE>")
    expected = [("Vice Chair", "O'Elm,  Zoë \"Zo\"", "01/14/2025", ""), ("Member", "Ash & Oak", "01/15/2025", "")]
    layout = f"{menu}{menu}<table><tr><td>{{}}</td></tr></table><table><tr><td>a</td><td>b</td></tr></table>"
    assert roster(spark, layout.format("<table></table>" + members)) == expected
    assert roster(spark, menu * 3 + members.replace("</TABLE>", "")) == expected  # the end tag is missing
    assert roster(spark, menu * 3) == roster(spark, "") == roster(spark, None) == []


def stage_page(*boxes):
    shown = "".join(f"<div class='x'></div>{start}{stage}<br>{title}<br>{date}</div><div><img src='/i/pass.png'></div>"
                    for start, stage, title, date, _ in boxes)
    texts = "".join(f'<div class="stageLabel">{stage}</div><div class="stageText">{text}</div>'
                    for _, stage, _, _, text in boxes)
    return f'<div class="bill-status">{shown}</div>{texts}'


def notice(chair, scheduled="", deleted=""):
    return ("<table class=MsoNormalTable><tr><td><p class=MsoNormal>COMMITTEE: Water &amp; Land</p>"
            f"<p class=MsoNormal>PLACE: E1.010 CHAIR: {chair}</p></td></tr></table>"
            f"<table class=MsoNormalTable>{scheduled}</table><p>Bills deleted after last posting:</p>{deleted}")


BILL = ('<tr style="page-break-inside:avoid"><td><a href="/h?LegSess=89R&amp;Bill=HB5">HB 5</a> Ash<br>Relating to '
        'water.<br></td></tr>')


def test_newest_poll(spark, tmp_path):
    def feed(date, guid):
        return (f"<rss><channel><item><title>Water - {date}</title><link>https://site.example/{guid}</link><guid>{guid}</guid>"
                "<description>Time: 9:30 AM(see notes), Location: E1</description></item>"
                "<item><title>No committee meetings scheduled.</title><guid>a</guid></item></channel></rss>")
    earlier = dt.datetime(2025, 3, 1, 15)
    spark.createDataFrame(
        [(feed("3/4/2025", "a"), LANDED, "meetings_joint"), (feed("soon", "b"), MINUTE, "meetings_senate"),
         (feed("3/1/2025", "a"), earlier, "meetings_house"), (feed("3/4/2025", "a"), LANDED, "bills_filed")],
        "content string, fetched_at timestamp_ntz, feed string").write.parquet(str(tmp_path / "feeds"))
    landed = spark.read.parquet(str(tmp_path / "feeds"))
    newest = upcoming.newest_poll(landed, "fetched_at")
    assert "GreaterThanOrEqual(fetched_at" in newest._jdf.queryExecution().toString()
    notices = site.read_hearing_notices(spark.createDataFrame(
        [("u", notice("Ash", BILL), "a"), ("u", notice(""), "b")], "url string, content string, guid string"))
    meetings = upcoming.announced_meetings(read_feed_items(newest), notices)
    assert sorted((row.chamber, row.date, row.time, row.chair) for row in meetings.collect()) == [
        ("House", "3/4/2025", "9:30 AM", "Ash"), ("Senate", None, "9:30 AM", None)]
    every = upcoming.announced_bills(upcoming.announced_meetings(read_feed_items(landed), notices)).collect()
    assert sorted((row.seen_at, row.bill_id, row.leg_id, row.meeting_datetime) for row in every) == [
        (earlier, "HB5", "89R", dt.datetime(2025, 3, 1, 9, 30)), (MINUTE, "HB5", "89R", dt.datetime(2025, 3, 4, 9, 30))]
    assert upcoming.newest_poll(landed.where("false"), "fetched_at").count() == 0
