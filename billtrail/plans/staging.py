"""Current-state tables derived from the observation histories.

Filters always run before the latest row or snapshot is chosen, so a filter
on a partition column (``leg_id``) still reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtrail.functions.dates import pad_mdy, parse_mdy, parse_us_timestamp
from billtrail.functions.ids import strip_spaces
from billtrail.functions.names import committee_display_name, committee_key, video_program
from billtrail.operators.history import LAST, latest_snapshot, pick_one

BILL_KEY = ["bill_id", "leg_id"]


def current_actions(actions: DataFrame) -> DataFrame:
    """Latest snapshot of each bill's actions, with dates normalised.

    ``action_date`` is rewritten ``MM/DD/YYYY`` (unparseable text stays) and
    ``action_ts`` parses ``action_timestamp`` (``''`` or unparseable give NULL).
    """
    snap = latest_snapshot(actions, BILL_KEY)
    return snap.select(
        *BILL_KEY, "action_number",
        pad_mdy("action_date").alias("action_date"),
        "description", "comment",
        parse_us_timestamp("action_timestamp", seconds=True).alias("action_ts"),
        LAST).distinct()


def current_authors(authors: DataFrame) -> DataFrame:
    """Distinct authors and coauthors in each bill's latest snapshot."""
    return latest_snapshot(authors, BILL_KEY).select(*BILL_KEY, "author", "author_type").distinct()


def stage_status(div_class, after_status):
    """``Dead`` when the box failed, or completed into a ``fail`` image; else ``Alive``."""
    dead = div_class.endswith("failed") | (div_class.endswith("complete") & (after_status == "fail"))
    return F.when(F.coalesce(dead, F.lit(False)), "Dead").otherwise("Alive")


def current_stage_rows(stages: DataFrame) -> DataFrame:
    """Reached stages of each bill's latest snapshot, with number, date and status.

    Rows whose text is NULL or says ``Not reached`` are dropped first.
    """
    reached = stages.where(F.col("stage_text").isNotNull() & ~F.col("stage_text").contains("Not reached"))
    snap = latest_snapshot(reached, BILL_KEY)
    return snap.select(
        *BILL_KEY,
        F.right(F.col("stage"), F.lit(1)).try_cast("bigint").alias("stage_num"),
        "stage_title",
        parse_mdy("stage_date").alias("stage_date"),
        stage_status(F.col("div_class"), F.col("after_status")).alias("status"),
        "div_class", "after_status")


def current_bill_stages(stages: DataFrame) -> DataFrame:
    """One row per bill and stage number of the current stages.

    Several rows for one stage resolve to the greatest date, then the
    smallest title.
    """
    rows = current_stage_rows(stages)
    picked = pick_one(rows, [*BILL_KEY, "stage_num"],
                      [F.col("stage_date").desc_nulls_last(), F.col("stage_title").asc_nulls_last(),
                       F.col("status").asc(), F.col("div_class").asc_nulls_last(),
                       F.col("after_status").asc_nulls_last()])
    return picked.select(*BILL_KEY, "stage_num", "stage_title", "stage_date", "status")


def current_meetings(meetings: DataFrame) -> DataFrame:
    """Latest row per meeting key ``(leg_id, chamber, committee_key, date, time)``.

    Ties go to the greatest first sighting, then the smallest meeting URL.
    Cancelled meetings stay.
    """
    keyed = meetings.select(
        "*", committee_display_name("committee").alias("committee_name"),
        committee_key("committee").alias("committee_key"),
        F.right(F.col("committee_meetings_link"), F.lit(4)).alias("committee_code"))
    picked = pick_one(keyed, ["leg_id", "chamber", "committee_key", "date", "time"],
                      [F.col(LAST).desc_nulls_last(), F.col("first_seen_at").desc_nulls_last(),
                       F.col("meeting_url").asc_nulls_last(), F.col("committee").asc_nulls_last(),
                       F.col("location").asc_nulls_last(), F.col("minutes_pdf").asc_nulls_last(),
                       F.col("witness_list_pdf").asc_nulls_last()])
    return picked.select("leg_id", "chamber", "committee_name", "committee_key", "date", "time",
                         "location", "chair", "meeting_url", "minutes_pdf", "witness_list_pdf",
                         "committee_code")


def scheduled_agenda(agenda: DataFrame) -> DataFrame:
    """Agenda rows with status ``scheduled``, ids without spaces and a committee key."""
    return (agenda.where(F.col("status") == "scheduled")
            .withColumn("bill_id", strip_spaces("bill_id"))
            .withColumn("committee_key", committee_key("committee")))


def current_agenda(agenda: DataFrame) -> DataFrame:
    """Latest scheduled row per ``(bill_id, leg_id, chamber, committee_key)``.

    Ties go to the earliest meeting date, then the smallest meeting URL.
    """
    keyed = scheduled_agenda(agenda).withColumn("_day", parse_mdy("date"))
    picked = pick_one(keyed, [*BILL_KEY, "chamber", "committee_key"],
                      [F.col(LAST).desc_nulls_last(), F.col("_day").asc_nulls_last(),
                       F.col("meeting_url").asc_nulls_last(), F.col("committee").asc_nulls_last(),
                       F.col("time").asc_nulls_last(), F.col("author").asc_nulls_last(),
                       F.col("date").asc_nulls_last()])
    return picked.select(*BILL_KEY, "chamber", "committee_key", "committee", "date", "time",
                         "meeting_url", "author")


def current_hearing_videos(videos: DataFrame) -> DataFrame:
    """Latest row per ``(leg_id, date, time, program_clean, chamber, part)``.

    Titles lose ``&``, the Senate prefix and a trailing part marker, whose
    numeral becomes ``part``.  Ties go to the smallest video link.
    """
    program, part = video_program("program", "chamber")
    keyed = videos.select("*", program.alias("program_clean"), part.alias("part"))
    picked = pick_one(keyed, ["leg_id", "date", "time", "program_clean", "chamber", "part"],
                      [F.col(LAST).desc_nulls_last(), F.col("video_link").asc_nulls_last()])
    return picked.select("leg_id", "date", "time", "chamber", "program_clean", "part", "video_link")


# SQL stating the expected result (DuckDB) for the current-state tables, over tables named as stored.

_MDY = r"CASE WHEN regexp_matches({c}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
_KEY = r"regexp_replace(lower(replace({c}, '&', 'and')), '[^a-z0-9]', '', 'g')"


def mdy_sql(column: str) -> str:
    """DuckDB expression parsing an ``M/D/YYYY`` text column to a date."""
    return _MDY.format(c=column)


def key_sql(column: str) -> str:
    """DuckDB expression for the committee name key."""
    return _KEY.format(c=column)


CURRENT_ACTIONS_SQL = r"""
WITH snap AS (
  SELECT a.* FROM bill_actions a
  JOIN (SELECT bill_id, leg_id, max(last_seen_at) AS ts FROM bill_actions
        WHERE bill_id IS NOT NULL AND leg_id IS NOT NULL GROUP BY ALL) m
    ON a.bill_id = m.bill_id AND a.leg_id = m.leg_id AND a.last_seen_at = m.ts)
SELECT DISTINCT bill_id, leg_id, action_number,
       coalesce(strftime(""" + mdy_sql("action_date") + r""", '%m/%d/%Y'), action_date) AS action_date,
       description, comment,
       CASE WHEN regexp_matches(action_timestamp, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$')
            THEN try_strptime(action_timestamp, '%m/%d/%Y %I:%M:%S %p') END AS action_ts,
       last_seen_at
FROM snap
"""

CURRENT_AUTHORS_SQL = """
SELECT DISTINCT a.bill_id, a.leg_id, a.author, a.author_type
FROM bill_authors a
JOIN (SELECT bill_id, leg_id, max(last_seen_at) AS ts FROM bill_authors
      WHERE bill_id IS NOT NULL AND leg_id IS NOT NULL GROUP BY bill_id, leg_id) m
  ON a.bill_id = m.bill_id AND a.leg_id = m.leg_id AND a.last_seen_at = m.ts
"""

CURRENT_STAGE_ROWS_SQL = r"""
WITH reached AS (SELECT * FROM bill_stages WHERE stage_text IS NOT NULL AND NOT contains(stage_text, 'Not reached')),
snap AS (SELECT r.* FROM reached r
         JOIN (SELECT bill_id, leg_id, max(last_seen_at) AS ts FROM reached GROUP BY ALL) m
           ON r.bill_id = m.bill_id AND r.leg_id = m.leg_id AND r.last_seen_at = m.ts)
SELECT bill_id, leg_id, TRY_CAST(right(stage, 1) AS BIGINT) AS stage_num, stage_title,
       """ + mdy_sql("stage_date") + r""" AS stage_date,
       CASE WHEN ends_with(div_class, 'failed') OR (ends_with(div_class, 'complete') AND after_status = 'fail')
            THEN 'Dead' ELSE 'Alive' END AS status
FROM snap
"""

CURRENT_BILL_STAGES_SQL = f"""
SELECT bill_id, leg_id, stage_num, stage_title, stage_date, status FROM ({CURRENT_STAGE_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY bill_id, leg_id, stage_num
                           ORDER BY stage_date DESC NULLS LAST, stage_title ASC NULLS LAST, status) = 1
"""

CURRENT_MEETINGS_SQL = f"""
SELECT leg_id, chamber, committee_name, committee_key, date, time, location, chair, meeting_url,
       minutes_pdf, witness_list_pdf, committee_code
FROM (SELECT *, replace(trim(committee), '&', 'and') AS committee_name, {key_sql('committee')} AS committee_key,
             right(committee_meetings_link, 4) AS committee_code FROM committee_meetings)
QUALIFY row_number() OVER (PARTITION BY leg_id, chamber, committee_key, date, time
                           ORDER BY last_seen_at DESC NULLS LAST, first_seen_at DESC NULLS LAST,
                                    meeting_url ASC NULLS LAST, committee ASC NULLS LAST) = 1
"""

CURRENT_AGENDA_SQL = f"""
SELECT bill_id, leg_id, chamber, committee_key, committee, date, time, meeting_url, author
FROM (SELECT replace(bill_id, ' ', '') AS bill_id, leg_id, chamber, {key_sql('committee')} AS committee_key,
             committee, date, time, meeting_url, author, last_seen_at, {mdy_sql('date')} AS d
      FROM meeting_agenda WHERE status = 'scheduled')
QUALIFY row_number() OVER (PARTITION BY bill_id, leg_id, chamber, committee_key
                           ORDER BY last_seen_at DESC NULLS LAST, d ASC NULLS LAST, meeting_url ASC NULLS LAST,
                                    committee ASC NULLS LAST, time ASC NULLS LAST, author ASC NULLS LAST) = 1
"""

CURRENT_HEARING_VIDEOS_SQL = r"""
WITH v AS (SELECT *, CASE WHEN chamber = 'Senate'
                          THEN regexp_replace(replace(program, '&', 'and'), '^Senate Committee on ', '')
                          ELSE replace(program, '&', 'and') END AS p1
           FROM hearing_videos)
SELECT leg_id, date, time, chamber, program_clean, part, video_link
FROM (SELECT *, regexp_replace(p1, ' \(Part ([IVXLCDM]+)\)$', '') AS program_clean,
             nullif(regexp_extract(p1, ' \(Part ([IVXLCDM]+)\)$', 1), '') AS part FROM v)
QUALIFY row_number() OVER (PARTITION BY leg_id, date, time, program_clean, chamber, part
                           ORDER BY last_seen_at DESC NULLS LAST, video_link ASC NULLS LAST) = 1
"""
