"""Declared schemas of the stored tables.

Every table is read with its schema so no job depends on inference (a session
code such as ``891`` must stay text, and timestamps are zone-less).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SEEN = (("first_seen_at", TS), ("last_seen_at", TS))

BILL_XML = _struct(("doc_url", S), ("leg_id", S), ("fetched_at", TS), ("content", S))

BILL_ACTIONS = _struct(
    ("bill_id", S), ("leg_id", S), ("action_number", S), ("action_date", S),
    ("description", S), ("comment", S), ("action_timestamp", S), *SEEN)

BILL_AUTHORS = _struct(("bill_id", S), ("leg_id", S), ("author", S), ("author_type", S), *SEEN)

BILL_STAGES = _struct(
    ("bill_id", S), ("leg_id", S), ("stage", S), ("stage_title", S), ("stage_date", S),
    ("div_class", S), ("after_status", S), ("stage_text", S), *SEEN)

COMMITTEE_MEETINGS = _struct(
    ("committee", S), ("chamber", S), ("committee_meetings_link", S), ("leg_id", S),
    ("date", S), ("time", S), ("location", S), ("chair", S), ("meeting_url", S),
    ("subcommittee", S), ("hearing_notice_html", S), ("hearing_notice_pdf", S),
    ("minutes_html", S), ("minutes_pdf", S), ("witness_list_html", S),
    ("witness_list_pdf", S), ("comments", S), *SEEN)

MEETING_AGENDA = _struct(
    ("committee", S), ("chamber", S), ("date", S), ("time", S), ("meeting_url", S),
    ("bill_id", S), ("leg_id", S), ("link", S), ("author", S), ("description", S),
    ("status", S), *SEEN)

HEARING_VIDEOS = _struct(
    ("date", S), ("time", S), ("program", S), ("video_link", S), ("chamber", S),
    ("leg_id", S), *SEEN)

ROLL_CALL_VOTES = _struct(
    ("roll_call_id", L), ("legiscan_bill_id", L), ("date", S), ("desc", S),
    ("legiscan_people_id", L), ("vote_id", L), ("vote_text", S))

BULK_BILLS = _struct(
    ("legiscan_bill_id", L), ("change_hash", S), ("session_id", L), ("session_tag", S),
    ("session_title", S), ("session_name", S), ("url", S), ("status", L),
    ("status_date", S), ("bill_number", S), ("bill_type", S), ("body", S),
    ("current_body", S), ("title", S), ("description", S), ("committee_id", L),
    ("committee_name", S))

LEGISLATORS = _struct(
    ("people_id", L), ("person_hash", S), ("party", S), ("role", S), ("name", S),
    ("first_name", S), ("middle_name", S), ("last_name", S), ("suffix", S),
    ("nickname", S), ("district", S), ("votesmart_id", L), ("ballotpedia", S))

MEMBER_CONTACTS = _struct(
    ("author_id", S), ("leg_id", S), ("district_type", S), ("district_num", L),
    ("title", S), ("full_name", S), ("party", S), ("room_num", S), ("phone", S),
    ("email", S), ("website", S), ("first", S), ("middle", S), ("last", S))

BILL_TAGS = _struct(
    ("bill_id", S), ("leg_id", S), ("topic_tag", S), ("position", S), ("reason", S),
    ("talking_points", S), ("note", S))

BILL_TEXTS = _struct(("ftp_pdf_url", S), ("text", S))

MEETING_TAGS = _struct(
    ("meeting_url", S), ("leg_id", S), ("topic_tag", S), ("position", S), ("reason", S),
    ("talking_points", S), ("note", S))

TOPIC_CROSSWALK = _struct(("gsi", S), ("categories", S))

COMMITTEE_CONTACT_FILTERS = _struct(("leg_id", S), ("committee_name", S), ("chamber", S), ("filter_id", S))

TABLES: dict[str, T.StructType] = {
    "bill_xml": BILL_XML,
    "bill_actions": BILL_ACTIONS,
    "bill_authors": BILL_AUTHORS,
    "bill_stages": BILL_STAGES,
    "committee_meetings": COMMITTEE_MEETINGS,
    "meeting_agenda": MEETING_AGENDA,
    "hearing_videos": HEARING_VIDEOS,
    "roll_call_votes": ROLL_CALL_VOTES,
    "bulk_bills": BULK_BILLS,
    "legislators": LEGISLATORS,
    "member_contacts": MEMBER_CONTACTS,
    "bill_tags": BILL_TAGS,
    "bill_texts": BILL_TEXTS,
    "meeting_tags": MEETING_TAGS,
    "topic_crosswalk": TOPIC_CROSSWALK,
    "committee_contact_filters": COMMITTEE_CONTACT_FILTERS,
}
