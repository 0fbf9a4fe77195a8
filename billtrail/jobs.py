"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named as in
:mod:`billtrail.schemas` (``bill_xml.parquet``, ``bill_actions.parquet`` …).
Most jobs are lazy: they return a plan that the caller writes or collects.
Jobs that produce files (the ingest run, the stream, the text export) write
under a fresh folder inside the session's shared folder and return the
written result read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtrail.functions.ids import agenda_session_code
from billtrail.operators import coauthors as coauthor_ops
from billtrail.operators import quality, rollups, spine
from billtrail.operators.history import compact_history, reconcile_snapshot
from billtrail.plans import call_to_action as cta
from billtrail.plans import document_state, documents, features, ingest, reports, shred, staging, votes, worksheets
from billtrail.session import checkpointed, new_output_dir
from billtrail.sinks.tables import export_text_table as write_text_table
from billtrail.sinks.tables import write_table
from billtrail.sources import bill_xml
from billtrail.sources.sheets import read_curated_sheet
from billtrail.schemas import TABLES
from billtrail.sources.tables import read_table, table_path
from billtrail.streaming import author_history
from billtrail.streaming import history as history_stream


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Tag roll-ups ---------------------------------------------------------------

def resolve_stance(spark, tables_dir):
    """Advocacy stance per bill from its hand-kept tags."""
    return rollups.resolve_stance(_t(spark, tables_dir, "bill_tags"))


def max_position(spark, tables_dir):
    """The tracker's stance per bill: greatest tagged position, title-cased."""
    return rollups.max_position(_t(spark, tables_dir, "bill_tags"))


def tag_text_rollup(spark, tables_dir):
    """Distinct reasons, talking points, notes and topics per bill."""
    return rollups.tag_text_rollup(_t(spark, tables_dir, "bill_tags"))


# Authors --------------------------------------------------------------------

def current_authors(spark, tables_dir):
    """Current authors and coauthors per bill."""
    return staging.current_authors(_t(spark, tables_dir, "bill_authors"))


def author_rollup(spark, tables_dir):
    """One report line per bill listing its current authors, then coauthors."""
    return rollups.author_rollup(current_authors(spark, tables_dir))


def party_share(spark, tables_dir):
    """Share of a bill's current authors who are Democrats."""
    return rollups.party_share(current_authors(spark, tables_dir), _t(spark, tables_dir, "member_contacts"))


def coauthor_counts(spark, tables_dir):
    """Bills each pair of legislators wrote together, per session and chamber."""
    return coauthor_ops.coauthor_counts(current_authors(spark, tables_dir))


def ideology_scores(spark, tables_dir, leg_id: str = "89R", chamber: str = "House"):
    """Co-authorship principal-component scores per legislator, scaled 0..100."""
    return coauthor_ops.ideology_scores(current_authors(spark, tables_dir),
                                        _t(spark, tables_dir, "member_contacts"), leg_id, chamber)


# Data-quality checks ----------------------------------------------------------

# Content columns of the action history.
ACTION_CONTENT = ["bill_id", "leg_id", "action_number", "action_date", "description", "comment", "action_timestamp"]

ACTION_REQUIRED = ["bill_id", "leg_id", "action_number", "action_date", "description",
                   "first_seen_at", "last_seen_at"]


def check_required_actions(spark, tables_dir):
    """Action history rows missing a required value."""
    return quality.check_not_null(_t(spark, tables_dir, "bill_actions"), ACTION_REQUIRED, ACTION_REQUIRED)


# Accepted stage values: stage label, image after the box, state of the box.
STAGE_LABELS = ["Stage 1", "Stage 2", "Stage 3", "Stage 4", "Stage 5", "Stage 6", "Stage 7"]
AFTER_STATUSES = ["pass", "fail"]
BOX_STATES = ["complete", "failed", "pending"]


def check_stage_values(spark, tables_dir):
    """Stage rows with values outside the accepted lists, with counts."""
    stages = _t(spark, tables_dir, "bill_stages")
    last_word = F.element_at(F.split(F.col("div_class"), " ", -1), -1)
    return quality.check_accepted_values(stages, {
        "stage": (F.col("stage"), STAGE_LABELS),
        "after_status": (F.col("after_status"), AFTER_STATUSES),
        "div_class": (last_word, BOX_STATES),
    })


def check_spine_contiguous(spark, tables_dir):
    """Sessions and prefixes whose bill numbers are not gap-free from 1."""
    return quality.check_contiguous(_t(spark, tables_dir, "bill_actions"))


def check_unique_contacts(spark, tables_dir):
    """Contact keys that occur more than once."""
    return quality.check_unique(_t(spark, tables_dir, "member_contacts"), ["leg_id", "district_type", "author_id"])


# Meetings and hearings ------------------------------------------------------

def meetings_without_bills(spark, tables_dir):
    """Committee meetings with no agenda item."""
    return features.meetings_without_bills(_t(spark, tables_dir, "committee_meetings"),
                                           _t(spark, tables_dir, "meeting_agenda"))


def current_meetings(spark, tables_dir):
    """Latest observed row per committee meeting."""
    return staging.current_meetings(_t(spark, tables_dir, "committee_meetings"))


def current_agenda(spark, tables_dir):
    """Scheduled bills per committee hearing."""
    return staging.current_agenda(_t(spark, tables_dir, "meeting_agenda"))


def current_hearing_videos(spark, tables_dir):
    """Current hearing videos with cleaned titles and part numbers."""
    return staging.current_hearing_videos(_t(spark, tables_dir, "hearing_videos"))


def latest_committee_meeting(spark, tables_dir):
    """Newest meeting per session, chamber and committee."""
    return features.latest_committee_meeting(_t(spark, tables_dir, "committee_meetings"))


def match_hearing_videos(spark, tables_dir):
    """Scheduled agenda items with their hearing videos."""
    return features.match_hearing_videos(_t(spark, tables_dir, "meeting_agenda"),
                                         _t(spark, tables_dir, "hearing_videos"))


def meeting_time_labels(spark, tables_dir):
    """Free-text meeting times as a clock time and display label."""
    return features.meeting_time_labels(_t(spark, tables_dir, "committee_meetings"))


def first_hearing(spark, tables_dir):
    """Each bill's earliest scheduled hearing per chamber."""
    return features.first_hearing(_t(spark, tables_dir, "meeting_agenda"),
                                  _t(spark, tables_dir, "committee_meetings"))


# Actions and stages -----------------------------------------------------------

def current_actions(spark, tables_dir):
    """Latest snapshot of each bill's actions, dates normalised."""
    return staging.current_actions(_t(spark, tables_dir, "bill_actions"))


def current_bill_stages(spark, tables_dir):
    """Current stages per bill with number, date and status."""
    return staging.current_bill_stages(_t(spark, tables_dir, "bill_stages"))


def bill_status(spark, tables_dir):
    """Status of each bill from its furthest stage and last action."""
    return features.bill_status(_t(spark, tables_dir, "bill_stages"), _t(spark, tables_dir, "bill_actions"))


def current_stage(spark, tables_dir):
    """The stage each bill is currently in."""
    return features.current_stage(_t(spark, tables_dir, "bill_stages"))


def bill_id_spine(spark, tables_dir):
    """Every possible bill number per session and prefix, filed or not."""
    return spine.id_spine(_t(spark, tables_dir, "bill_actions"))


def bill_spine_history(spark, tables_dir):
    """Every bill number possible in any run over the documents, with its first and last such run.

    Merges the runs into the spine table, stored in a new folder, and returns it read back.
    """
    path = new_output_dir(spark, "spine")
    write_table(document_state.document_history(_docs(spark, tables_dir), "spine"), path, "fail",
                partition_by=["leg_id"], allow_empty=True)
    return ingest.read_history(spark, path, "spine")


def compact_action_history(spark, tables_dir):
    """The action history compacted to one row per distinct content."""
    return compact_history(_t(spark, tables_dir, "bill_actions"))


# Landed documents -----------------------------------------------------------

def _docs(spark, tables_dir):
    return _t(spark, tables_dir, "bill_xml")


def read_bill_histories(spark, tables_dir):
    """One header row with list counts per accepted landed document."""
    valid = bill_xml.valid_documents(_docs(spark, tables_dir), [
        "caption", "lastaction", "authors", "coauthors", "actions", "subjects", "billtext"])
    return shred.document_summaries(valid)


def quarantine_bad_documents(spark, tables_dir, budget: int | float = 5):
    """Rejected landed documents with the reason for each.

    Writes the rejects table to a new folder under the shared folder and
    enforces the reject budget (a number of rows, or a fraction of the landed
    rows); returns the written table.
    """
    path = new_output_dir(spark, "rejects")
    ingest.quarantine(_docs(spark, tables_dir), path, budget)
    return spark.read.parquet(path)


def _valid(spark, tables_dir, parts):
    return bill_xml.valid_documents(_docs(spark, tables_dir), parts)


def shred_bill_actions(spark, tables_dir):
    """One row per action element of every accepted document."""
    return shred.shred_actions(_valid(spark, tables_dir, ["actions"]))


def shred_bill_authors(spark, tables_dir):
    """Authors and coauthors of every accepted document."""
    return shred.shred_authors(_valid(spark, tables_dir, ["authors", "coauthors"]))


def shred_bill_subjects(spark, tables_dir):
    """Subjects of every accepted document, split into title and code."""
    return shred.shred_subjects(_valid(spark, tables_dir, ["subjects"]))


def shred_bill_companions(spark, tables_dir):
    """Companion bills named in every accepted document."""
    return shred.shred_companions(_valid(spark, tables_dir, ["companions"]))


def shred_bill_committees(spark, tables_dir):
    """Committee status and vote counts of every accepted document."""
    return shred.shred_committees(_valid(spark, tables_dir, ["committees"]))


def shred_bill_versions(spark, tables_dir):
    """Bill text, analysis and fiscal-note versions of every accepted document."""
    return shred.shred_versions(_valid(spark, tables_dir, ["billtext"]))


def bill_headers(spark, tables_dir):
    """Caption and split last action of every accepted document."""
    return shred.bill_headers(_valid(spark, tables_dir, ["caption", "lastaction"]))


def bill_links(spark, tables_dir):
    """Standard page links for every bill seen in the documents."""
    return shred.bill_links(_valid(spark, tables_dir, []))


def current_bills(spark, tables_dir):
    """Header of each bill from its latest accepted document."""
    return documents.current_bills(_docs(spark, tables_dir))


def current_committee_status(spark, tables_dir):
    """Committee status per bill and chamber from its latest document."""
    return documents.current_committee_status(_docs(spark, tables_dir))


def reconcile_authors(spark, tables_dir, run_at: str = "2026-01-01 02:00:00"):
    """The author history against each bill's latest document: rows matched, absent or new at ``run_at``."""
    latest = documents.latest_document(_docs(spark, tables_dir), ["authors", "coauthors"], documents.by_url())
    snapshot = shred.shred_authors(latest).select("bill_id", "leg_id", "author", "author_type")
    return reconcile_snapshot(_t(spark, tables_dir, "bill_authors"), snapshot,
                              F.lit(run_at).cast("timestamp_ntz"))


def introduced_texts(spark, tables_dir):
    """The text of every bill as introduced (NULL until it is extracted)."""
    links = documents.introduced_links(_docs(spark, tables_dir))
    return (document_state.attach_document_text(links, _t(spark, tables_dir, "bill_texts"))
            .select("bill_id", "leg_id", "pdf_url", "text"))


def latest_documents(spark, tables_dir):
    """Newest bill text, fiscal note and analysis link per bill."""
    return documents.latest_documents(_docs(spark, tables_dir))


def companion_pick(spark, tables_dir):
    """One companion per bill with its history link."""
    return documents.companion_pick(_docs(spark, tables_dir))


def pending_documents(spark, tables_dir):
    """Version PDF links whose text has not been extracted yet."""
    return documents.pending_documents(_docs(spark, tables_dir))


def current_companions(spark, tables_dir):
    """Each bill's companions in its latest sighting, from the landed documents' history."""
    return document_state.current_companions(document_state.document_history(_docs(spark, tables_dir), "companions"))


def current_links(spark, tables_dir):
    """Each bill's latest page links, from the landed documents' history."""
    return document_state.current_links(document_state.document_history(_docs(spark, tables_dir), "links"))


def current_subjects(spark, tables_dir):
    """Each bill's subjects from its latest sighting in the landed documents' subject history.

    Documents here land one by one over many minutes rather than as one
    session-wide snapshot, so the scope is the bill, not the whole table.
    """
    history = document_state.document_history(_docs(spark, tables_dir), "subjects")
    return document_state.current_subjects(history, _t(spark, tables_dir, "topic_crosswalk"),
                                           scope=["bill_id", "leg_id"])


def current_versions(spark, tables_dir):
    """Each bill's text, analysis and fiscal-note versions from its latest sighting (scope as above)."""
    history = document_state.document_history(_docs(spark, tables_dir), "versions")
    return document_state.current_versions(history, _t(spark, tables_dir, "bill_texts"), scope=["bill_id", "leg_id"])


def current_bill_tags(spark, tables_dir):
    """The hand-kept bill tags without repeated rows."""
    return document_state.current_bill_tags(_t(spark, tables_dir, "bill_tags"))


def id_normalisation(spark, tables_dir):
    """Raw bill ids and session labels with their cleaned form."""
    return documents.id_normalisation(_docs(spark, tables_dir), _t(spark, tables_dir, "meeting_agenda"))


def refresh_bill_histories(spark, tables_dir, budget: int | float = 5):
    """The whole ingest run; returns the merged action history it wrote.

    The run folder is new under the shared folder.  ``budget`` is the number
    of landed rows that may be rejected, or their share if it is a fraction.
    """
    out = new_output_dir(spark, "refresh")
    paths = ingest.refresh_bill_histories(
        spark, _docs(spark, tables_dir), out,
        existing={"actions": _t(spark, tables_dir, "bill_actions")},
        budget=budget)
    return ingest.read_history(spark, paths["actions"], "actions")


def author_history_stream(spark, tables_dir):
    """The author-history refresh run as a stream over the landed documents."""
    out = new_output_dir(spark, "author-stream")
    landing, glob = author_history.landing_of(spark, table_path(tables_dir, "bill_xml"))
    query = author_history.start_author_history_stream(
        spark, landing, f"{out}/history", f"{out}/checkpoint", file_glob=glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return author_history.read_author_history(spark, f"{out}/history")


def action_history_stream(spark, tables_dir):
    """The action history folded by a stream over the landed action rows; equals the compacted history.

    Every landed row counts as a sighting at its first and at its last
    observation, so the stream's result is the batch compaction whatever
    order the files arrive in.
    """
    out = new_output_dir(spark, "action-stream")
    landing, glob = author_history.landing_of(spark, table_path(tables_dir, "bill_actions"))
    reader = spark.readStream.schema(TABLES["bill_actions"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    content = ACTION_CONTENT
    observations = history_stream.span_observations(reader.parquet(landing), content)
    query = history_stream.start_history_stream(observations, content, f"{out}/history", f"{out}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return history_stream.read_history_stream(spark, f"{out}/history", content)


# Votes ----------------------------------------------------------------------

def member_votes(spark, tables_dir):
    """Each member's third-reading votes in natural bill order."""
    return votes.member_votes(_t(spark, tables_dir, "roll_call_votes"), _t(spark, tables_dir, "bulk_bills"),
                              _t(spark, tables_dir, "legislators"))


def member_scorecard(spark, tables_dir):
    """How often each legislator voted with the advocates' stance on tagged bills."""
    return votes.member_scorecard(_t(spark, tables_dir, "roll_call_votes"), _t(spark, tables_dir, "bulk_bills"),
                                  _t(spark, tables_dir, "legislators"), resolve_stance(spark, tables_dir))


def votes_per_roll_call(spark, tables_dir):
    """Vote tally per roll call."""
    return votes.votes_per_roll_call(_t(spark, tables_dir, "roll_call_votes"))


def natural_bill_order(spark, tables_dir):
    """Bulk bills in natural order with a position."""
    return votes.natural_bill_order(_t(spark, tables_dir, "bulk_bills"))


# Exports --------------------------------------------------------------------

def export_text_table(spark, tables_dir):
    """The contact sheet as spreadsheet-ready delimited text, read back."""
    path = new_output_dir(spark, "contacts-export")
    write_text_table(_t(spark, tables_dir, "member_contacts"), path)
    return read_curated_sheet(spark, path)


# Reports --------------------------------------------------------------------

def _report_inputs(spark, tables_dir):
    return dict(docs=_docs(spark, tables_dir), actions=_t(spark, tables_dir, "bill_actions"),
                authors=_t(spark, tables_dir, "bill_authors"), stages=_t(spark, tables_dir, "bill_stages"),
                tags=_t(spark, tables_dir, "bill_tags"), contacts=_t(spark, tables_dir, "member_contacts"),
                meetings=_t(spark, tables_dir, "committee_meetings"),
                agenda=_t(spark, tables_dir, "meeting_agenda"), videos=_t(spark, tables_dir, "hearing_videos"))


def _subject_topics(spark, tables_dir):
    return rollups.topic_rollup(current_subjects(spark, tables_dir))


def tracker(spark, tables_dir):
    """The bill tracker: one row per possible bill number with status, authors,
    documents, stage, committees and first hearings, in bill order."""
    return reports.natural_report_order(reports.tracker(**_report_inputs(spark, tables_dir),
                                                        subject_topics=_subject_topics(spark, tables_dir)))


def bills_past_committee(spark, tables_dir, prefix: str = "HB"):
    """Tracker rows of House bills that have left committee."""
    rows = reports.tracker(**_report_inputs(spark, tables_dir), subject_topics=_subject_topics(spark, tables_dir))
    return reports.bills_past_committee(rows, _t(spark, tables_dir, "bill_stages"), prefix)


def _hearing_inputs(spark, tables_dir):
    return dict(docs=_docs(spark, tables_dir), agenda=_t(spark, tables_dir, "meeting_agenda"),
                meetings=_t(spark, tables_dir, "committee_meetings"), videos=_t(spark, tables_dir, "hearing_videos"))


def bills_by_hearing_date(spark, tables_dir):
    """Scheduled agenda items with their documents and videos."""
    return reports.bills_by_hearing_date(**_hearing_inputs(spark, tables_dir))


def call_to_action(spark, tables_dir):
    """Scheduled agenda items with stance, reasons, talking points and comment links."""
    return cta.call_to_action(_docs(spark, tables_dir), _t(spark, tables_dir, "meeting_agenda"),
                              _t(spark, tables_dir, "committee_meetings"), _t(spark, tables_dir, "bill_tags"),
                              contact_filters=_t(spark, tables_dir, "committee_contact_filters"),
                              meeting_tags=_t(spark, tables_dir, "meeting_tags"),
                              subject_topics=_subject_topics(spark, tables_dir))


def hearing_digest(spark, tables_dir):
    """The call-to-action report laid out by day and committee for a printable flyer."""
    return cta.hearing_digest(call_to_action(spark, tables_dir))


def publish_weekly_calendar(spark, tables_dir, leg_id: str = "89R", now: str = "2025-04-07 15:00:00"):
    """The coming week's highlighted hearings, one worksheet per day and an index, written and read back."""
    paths = worksheets.publish_weekly_calendar(call_to_action(spark, tables_dir), new_output_dir(spark, "calendar"),
                                               leg_id, dt.datetime.fromisoformat(now))
    return reduce(DataFrame.unionByName, [worksheets.read_cells(spark, name, path) for name, path in paths.items()])


def publish_worksheets(spark, tables_dir, leg_id: str = "89R"):
    """All worksheets of one session, written as text with a header and read back.

    Reports that feed several worksheets are worked out once.
    """
    tracked = checkpointed(reports.natural_report_order(reports.tracker(
        **_report_inputs(spark, tables_dir), subject_topics=_subject_topics(spark, tables_dir), sessions=[leg_id])))
    past = reports.bills_past_committee(tracked, _t(spark, tables_dir, "bill_stages"))
    hearings = checkpointed(reports.hearing_items(**_hearing_inputs(spark, tables_dir))
                            .withColumn("leg_id", agenda_session_code("leg_id")).where(F.col("leg_id") == leg_id))
    paths = worksheets.publish_worksheets({
        "tracker": tracked,
        "bills_past_committee": reports.natural_report_order(past),
        "bills_by_hearing_date": reports.with_each_video(hearings),
        "call_to_action": call_to_action(spark, tables_dir),
        "meetings_without_bills": meetings_without_bills(spark, tables_dir),
    }, new_output_dir(spark, "worksheets"), leg_id)
    first, *others = [worksheets.read_worksheet(spark, name, path) for name, path in paths.items()]
    for sheet in others:
        first = first.unionByName(sheet)
    return first
