"""Landed pages of the legislature's site merged into the stored stage, meeting and agenda histories.

Each ingest reads its pages, stamps every row with the minute in which its
page landed and folds the rows into a stored history (see
:mod:`billtrail.sinks.history_store`).  A merge keeps the earliest and the
latest sighting of each distinct content and deletes nothing, so ingesting
the same pages again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtrail.functions.names import plain_text
from billtrail.operators.history import FIRST, LAST, compact_history, minute_of
from billtrail.plans.meetings import AGENDA_COLUMNS, MEETING_COLUMNS, first_words
from billtrail.sinks.history_store import exists, merge_batch, write_history
from billtrail.sources import pages as site

STAGE_KEYS = ["bill_id", "leg_id"]
STAGE_HISTORY = [*STAGE_KEYS, *site.STAGE_COLUMNS]
# Meetings are stored by a hash of their first column; a committee may hold a third of them, a link only a few.
MEETING_HISTORY = ["meeting_url", *[name for name in MEETING_COLUMNS if name != "meeting_url"]]
NOT_REACHED = "Not reached"


def merge_rows(rows: DataFrame, content: list[str], path: str, stored: DataFrame | None = None) -> int:
    """Fold rows with ``fetched_at`` into the history at ``path``; returns the number of rows written.

    Where no history is yet, it starts with ``stored``, rows with both
    sightings that need not be compacted.
    """
    seen = minute_of("fetched_at")
    batch = rows.select(*content, seen.alias(FIRST), seen.alias(LAST))
    if stored is not None and not exists(rows.sparkSession, path):
        return write_history(compact_history(stored.select(*content, FIRST, LAST).unionByName(batch), content), path)
    return merge_batch(batch, path)


def read_stages(pages: DataFrame) -> DataFrame:
    """Stage rows of landed stage pages ``(url, content, bill_id, leg_id, fetched_at)``.

    Text is plain (blank as NULL); stages titled ``Not reached`` are left out.
    """
    rows = site.read_stage_pages(pages).select(
        *STAGE_KEYS, *[plain_text(name).alias(name) for name in site.STAGE_COLUMNS], "fetched_at")
    return rows.where(~F.coalesce(F.col("stage_title").contains(NOT_REACHED), F.lit(False)))


def refresh_stages(pages: DataFrame, path: str, stored: DataFrame | None = None) -> int:
    """Merge landed stage pages into the stage history at ``path``."""
    return merge_rows(read_stages(pages), STAGE_HISTORY, path, stored)


def read_listed_meetings(index: DataFrame, lists: DataFrame, notices: DataFrame) -> DataFrame:
    """Meetings of landed committee pages, each with the bills on its own notice.

    ``index`` pages carry ``chamber`` and ``leg_id``.  ``lists`` are meeting
    lists with the same labels, a ``page_id`` and ``fetched_at``; a committee
    may have any number of them.  ``notices`` are hearing notices that were
    landed with the ``page_id`` and ``row_number`` of the list row that led to
    them, so two rows that share a link keep their own notice.  Meetings of
    committees that the index does not name, or without a notice, are left out.
    """
    of_session = ["committee_meetings_link", "chamber", "leg_id"]
    committees = (site.read_committee_index(index).withColumnRenamed("link", "committee_meetings_link")
                  .select(of_session).distinct())
    listed = site.read_meeting_listings(lists).withColumnRenamed("url", "committee_meetings_link")
    own = site.read_hearing_notices(notices).select(
        "page_id", "row_number", "meeting_url", "committee", F.col("place").alias("location"), "chair", "items", "sessions")
    rows = listed.join(committees, of_session, "left_semi").join(own, ["page_id", "row_number"])
    return (rows.withColumn("time", first_words(F.col("time")))
            .select(*[plain_text(name).alias(name) for name in MEETING_COLUMNS], "fetched_at", "items", "sessions"))


def listed_bills(meetings: DataFrame) -> DataFrame:
    """Agenda rows of :func:`read_listed_meetings`; ``leg_id`` holds the digits of the bill's session."""
    rows = meetings.drop("leg_id").select("*", F.explode(F.arrays_zip("items", "sessions")).alias("listed"))
    bill = F.col("listed")["items"]
    return (rows.select("committee", "chamber", "date", "time", "meeting_url", "fetched_at",
                        F.col("listed")["sessions"].alias("leg_id"),
                        *[plain_text(bill[name]).alias(name)
                          for name in ("bill_id", "link", "author", "description", "status")])
            .select(*AGENDA_COLUMNS, "fetched_at"))


def refresh_hearings(meetings: DataFrame, meetings_path: str, agenda_path: str, stored_meetings: DataFrame | None = None,
                     stored_agenda: DataFrame | None = None) -> tuple[int, int]:
    """Merge :func:`read_listed_meetings` into the meeting history and their bills into the agenda history."""
    return (merge_rows(meetings, MEETING_HISTORY, meetings_path, stored_meetings),
            merge_rows(listed_bills(meetings), AGENDA_COLUMNS, agenda_path, stored_agenda))
