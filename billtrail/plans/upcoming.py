"""Upcoming committee meetings from the meetings feeds, and their logs.

Each poll of the feeds is appended to a log with its ``seen_at`` minute, so
the logs keep every poll; the current tables are the rows of the latest
poll.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtrail.functions.dates import meeting_datetime
from billtrail.functions.ids import agenda_session_code, strip_spaces
from billtrail.functions.names import plain_text

MEETING_FEEDS = ["meetings_house", "meetings_senate"]
NO_MEETINGS = "No committee meetings scheduled."
UPCOMING_COLUMNS = ["committee", "chamber", "date", "time", "location", "chair", "meeting_url", "seen_at"]


def upcoming_meetings(items: DataFrame, notices: DataFrame | None = None,
                      feeds: Sequence[str] = tuple(MEETING_FEEDS)) -> DataFrame:
    """Meetings announced in the meetings feeds, one row per item.

    Only the meeting feeds count, and the ``No committee meetings
    scheduled.`` marker item is dropped.  The title is ``<committee> -
    <M/D/YYYY>`` (the committee is the text before the last `` -``, the
    date empty when it is not ``M/D/YYYY``), the description holds ``Time:
    <time>``, and the chamber
    comes from the feed label.  Place and chair come from the meeting's
    hearing notice (``notices`` as read by
    :func:`~billtrail.sources.pages.read_hearing_notices`), joined on the
    item's link; without notices they are NULL.
    """
    rows = items.where(F.col("feed").isin(*feeds) & (F.trim("title") != NO_MEETINGS))
    chamber = F.initcap(F.regexp_extract("feed", r"_([a-z]+)$", 1))
    out = rows.select(
        F.trim(F.regexp_extract("title", r"^(.*)\s-(?:\s[^-]*)?$", 1)).alias("committee"), chamber.alias("chamber"),
        F.trim(F.regexp_extract("title", r" - \s*(\d{1,2}/\d{1,2}/\d{4})\s*$", 1)).alias("date"),
        F.trim(F.regexp_extract("description", r"(?i)Time:\s*([^<\n]*)", 1)).alias("time"),
        F.col("link").alias("meeting_url"), "seen_at")
    if notices is None:
        return out.select("committee", "chamber", "date", "time", F.lit(None).cast("string").alias("location"),
                          F.lit(None).cast("string").alias("chair"), "meeting_url", "seen_at")
    notice = notices.select(F.col("meeting_url"), F.col("place").alias("location"), "chair").dropDuplicates(["meeting_url"])
    return out.join(notice, "meeting_url", "inner").select(*UPCOMING_COLUMNS)


def newest_poll(rows: DataFrame, at: str = "seen_at") -> DataFrame:
    """The rows of the newest minute in column ``at``.

    That minute is looked up first and then stands as a constant in the
    filter, so a scan of a stored table skips the files of earlier polls.
    """
    newest = rows.agg(F.date_format(F.max(at), "yyyy-MM-dd HH:mm:00").alias("minute")).first()["minute"]
    return rows.where(F.col(at) >= F.lit(newest).cast("timestamp_ntz"))


def current_upcoming_meetings(log: DataFrame) -> DataFrame:
    """The meetings of the latest poll of the upcoming-meetings log."""
    return newest_poll(log)


def announced_meetings(items: DataFrame, notices: DataFrame) -> DataFrame:
    """Every poll's announced meetings, each with the bills on its own hearing notice.

    ``items`` are feed items; ``notices`` are hearing notices that were landed
    with the ``guid`` of the item that led to them.  The notice gives
    committee, place and chair; the item gives date, time and link.  The date
    is ``M/D/YYYY`` text and the time the clock that the time text begins
    with; anything else is NULL, as is blank text.  Returns
    :data:`UPCOMING_COLUMNS`, then ``items`` and ``sessions`` as
    :func:`~billtrail.sources.pages.read_hearing_notices` gives them.
    """
    own = notices.select("guid", "committee", F.col("place").alias("location"), "chair", "items", "sessions")
    rows = items.where(F.col("feed").startswith("meetings_") & (F.trim("title") != NO_MEETINGS)).join(
        own.dropDuplicates(["guid"]), "guid")
    date = F.regexp_extract(plain_text("title"), r"- (\d{1,2}/\d{1,2}/\d{4})$", 1)
    clock = F.regexp_extract(plain_text("description"), r"^Time: (\d{1,2}:\d{2} [AP]M)", 1)
    return rows.select(
        plain_text("committee").alias("committee"),
        F.when(F.col("feed") == "meetings_senate", "Senate").otherwise("House").alias("chamber"),
        F.nullif(date, F.lit("")).alias("date"), F.nullif(clock, F.lit("")).alias("time"),
        plain_text("location").alias("location"), plain_text("chair").alias("chair"),
        plain_text("link").alias("meeting_url"), "seen_at", "items", "sessions")


def announced_bills(meetings: DataFrame) -> DataFrame:
    """The bills on the agendas of :func:`announced_meetings`, one row per poll, meeting and listed bill.

    ``leg_id`` is the bill's full session code; ``meeting_datetime`` is NULL
    unless both date and time are known.  Repeated rows are removed.
    """
    listed = meetings.select("*", F.explode(F.arrays_zip("items", "sessions")).alias("listed"))
    bill = F.col("listed")["items"]
    return listed.select(
        strip_spaces(plain_text(bill["bill_id"])).alias("bill_id"),
        agenda_session_code(F.col("listed")["sessions"]).alias("leg_id"), "committee", "chamber",
        meeting_datetime("date", F.col("time")).alias("meeting_datetime"), "meeting_url",
        *[plain_text(bill[name]).alias(name) for name in ("link", "author", "description", "status")],
        "seen_at").distinct()


def upcoming_agenda_log(log: DataFrame) -> DataFrame:
    """Every poll of the upcoming agenda log, with ids cleaned and the meeting time parsed.

    Ids lose their spaces and ``meeting_ts`` parses the date and time (NULL
    when the time has no clock).  The free-text time rules are not applied
    here; every poll is kept.
    """
    return log.withColumn("bill_id", strip_spaces("bill_id")).withColumn(
        "meeting_ts", meeting_datetime(F.col("date"), F.col("time")))
