"""Committee meetings and their agenda items, assembled from the site's pages.

Three page kinds describe a meeting: the committee index (each committee's
name and meetings-page link), each committee's meetings listing (date,
time and document links per meeting) and each meeting's hearing notice
(place, chair and the bills on the agenda).  They are joined on the links
that tie them together, never by position, so pages may be read in any
order and by any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEETING_COLUMNS = ["committee", "chamber", "committee_meetings_link", "leg_id", "date", "time", "location", "chair",
                   "meeting_url", "subcommittee", "hearing_notice_html", "hearing_notice_pdf", "minutes_html",
                   "minutes_pdf", "witness_list_html", "witness_list_pdf", "comments"]
AGENDA_COLUMNS = ["committee", "chamber", "date", "time", "meeting_url", "bill_id", "leg_id", "link", "author",
                  "description", "status"]


def first_words(col, n: int = 2):
    """The first ``n`` space-separated words of a text."""
    return F.array_join(F.slice(F.split(F.trim(col), r"\s+", -1), 1, n), " ")


def assemble_meetings(index: DataFrame, listings: DataFrame, notices: DataFrame) -> DataFrame:
    """Meetings with their committee, listing and notice; ``items`` keeps the notice's bills.

    ``index`` is :func:`~billtrail.sources.pages.read_committee_index`
    output with ``chamber`` and ``leg_id``; ``listings`` is
    :func:`~billtrail.sources.pages.read_meeting_listings` output whose
    ``url`` is a committee's meetings page; ``notices`` is
    :func:`~billtrail.sources.pages.read_hearing_notices` output.  A listing
    joins its committee on the page link and its notice on the notice's
    HTML link; a meeting whose notice did not parse is dropped.  ``time``
    keeps its first two words.
    """
    committees = (index.select(F.col("link").alias("committee_meetings_link"), F.col("name").alias("committee"),
                               "chamber", "leg_id")
                  .dropDuplicates(["committee_meetings_link"]))
    rows = listings.select(F.col("url").alias("committee_meetings_link"), "date", first_words(F.col("time")).alias("time"),
                           "subcommittee", "hearing_notice_html", "hearing_notice_pdf", "minutes_html",
                           "minutes_pdf", "witness_list_html", "witness_list_pdf", "comments")
    notice = notices.select(F.col("meeting_url").alias("hearing_notice_html"), F.col("place").alias("location"),
                            "chair", "items")
    joined = (rows.join(committees, "committee_meetings_link", "inner")
              .join(notice, "hearing_notice_html", "inner")
              .withColumn("meeting_url", F.col("hearing_notice_html")))
    return joined.select(*MEETING_COLUMNS, "items")


def agenda_items(meetings: DataFrame) -> DataFrame:
    """One row per meeting and listed bill, with status ``scheduled``, ``deleted`` or ``added``.

    ``meetings`` is :func:`assemble_meetings` output.  ``leg_id`` is the
    session of the bill's link with only its digits kept (``89R`` gives
    ``89``, ``891`` stays), as the agenda has always stored it; join it to
    bills through :func:`~billtrail.functions.ids.agenda_session_code`.
    """
    items = meetings.select("committee", "chamber", "date", "time", "meeting_url", F.inline("items"))
    session = F.regexp_replace(F.regexp_extract(F.col("link"), r"[?&]LegSess=([^&#]*)", 1), r"[^0-9]", "")
    return items.select("committee", "chamber", "date", "time", "meeting_url", "bill_id",
                        F.nullif(session, F.lit("")).alias("leg_id"), "link", "author", "description", "status")
