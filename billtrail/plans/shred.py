"""Shred parsed bill documents into flat child tables.

Every function takes the accepted documents of
:func:`billtrail.sources.bill_xml.valid_documents` (parsed with the parts it
needs) and returns one row per nested element.  Exact copies of a document
are removed on the small parsed projection, never on the landed text, so the
only shuffle carries parsed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtrail.functions.ids import strip_spaces
from billtrail.functions.names import BILL_PAGES, DEFAULT_BASE_URL, bill_page_link, split_names

DOC_KEYS = ["doc_url", "fetched_at", "bill_id", "leg_id"]


def _arr(col: Column) -> Column:
    """A possibly missing array as an empty array."""
    return F.coalesce(col, F.array())


def document_summaries(valid: DataFrame) -> DataFrame:
    """One header row per distinct landed document with counts of its lists.

    Needs parts ``caption, lastaction, authors, coauthors, actions, subjects, billtext``.
    """
    d = F.col("doc")
    versions = [d["billtext"]["docTypes"][t]["versions"]["version"] for t in ("bill", "analysis", "fiscalNote")]
    return valid.select(
        *DOC_KEYS,
        d["caption"]["_VALUE"].alias("caption"),
        d["caption"]["_version"].alias("caption_version"),
        d["lastaction"].alias("last_action"),
        F.size(split_names(d["authors"])).cast("bigint").alias("author_count"),
        F.size(split_names(d["coauthors"])).cast("bigint").alias("coauthor_count"),
        F.size(_arr(d["actions"]["action"])).cast("bigint").alias("action_count"),
        F.size(_arr(d["subjects"]["subject"])).cast("bigint").alias("subject_count"),
        sum((F.size(_arr(v)) for v in versions), F.lit(0)).cast("bigint").alias("version_count"),
    ).distinct()


def shred_actions(valid: DataFrame) -> DataFrame:
    """One row per distinct action element per document.  Needs part ``actions``."""
    return (valid.select(*DOC_KEYS, F.explode(F.col("doc.actions.action")).alias("a"))
            .select(*DOC_KEYS,
                    F.col("a.actionNumber").alias("action_number"),
                    F.col("a.date").alias("action_date"),
                    F.col("a.description").alias("description"),
                    F.col("a.comment").alias("comment"),
                    F.col("a.actionTimestamp").alias("action_timestamp"))
            .distinct())


def _name_struct(kind: str):
    """Element function tagging a name with its author type."""
    def tag(name: Column) -> Column:
        return F.struct(name.alias("author"), F.lit(kind).alias("author_type"))
    return tag


def _typed_names(lists: list[tuple[Column, str]]) -> Column:
    """Concatenate name lists into one array of ``(name, type)`` structs."""
    return F.concat(*[F.transform(split_names(col), _name_struct(kind)) for col, kind in lists])


def shred_authors(valid: DataFrame, sponsors: bool = False) -> DataFrame:
    """Authors and coauthors as typed rows; a name listed twice gives two rows.

    Needs parts ``authors, coauthors`` (or ``sponsors, cosponsors`` with
    ``sponsors=True``, which types them ``Sponsor`` and ``cosponsor``).
    """
    if sponsors:
        lists = [(F.col("doc.sponsors"), "Sponsor"), (F.col("doc.cosponsors"), "cosponsor")]
    else:
        lists = [(F.col("doc.authors"), "Author"), (F.col("doc.coauthors"), "Coauthor")]
    per_doc = valid.select(*DOC_KEYS, _typed_names(lists).alias("names")).distinct()
    out = per_doc.select(*DOC_KEYS, F.inline("names"))
    if sponsors:
        out = out.withColumnsRenamed({"author": "sponsor", "author_type": "sponsor_type"})
    return out


def split_subject(subject: Column) -> tuple[Column, Column]:
    """``Tax (Local) (I0002)`` to ``('Tax (Local)', 'I0002')``.

    The title is the text before the last ``(`` without trailing spaces and
    the id is the text inside that last pair of parentheses.  Without any
    ``(`` the whole trimmed text is the title and the id is NULL.
    """
    has_paren = subject.contains("(")
    title = F.when(has_paren, F.rtrim(F.regexp_extract(subject, r"^(.*)\(", 1))).otherwise(F.trim(subject))
    inside = F.substring_index(F.substring_index(subject, "(", -1), ")", 1)
    return title, F.when(has_paren, inside)


def shred_subjects(valid: DataFrame) -> DataFrame:
    """One row per subject element, split into title and code.  Needs part ``subjects``."""
    per_doc = valid.select(*DOC_KEYS, _arr(F.col("doc.subjects.subject")).alias("subjects")).distinct()
    exploded = per_doc.select(*DOC_KEYS, F.explode("subjects").alias("s"))
    title, sid = split_subject(F.col("s"))
    return exploded.select(*DOC_KEYS, title.alias("subject_title"), sid.alias("subject_id"))


def shred_companions(valid: DataFrame) -> DataFrame:
    """Companion lines ``<id> by <author>, <relationship>``.  Needs part ``companions``.

    A line counts only with exactly one `` by ``.  The relationship is the
    text after the last comma (NULL with no comma); the author is the text
    between `` by `` and that comma.
    """
    lines = F.split(F.coalesce(F.col("doc.companions"), F.lit("")), r"\r?\n", -1)
    per_doc = valid.select(*DOC_KEYS, lines.alias("lines")).distinct()
    exploded = per_doc.select(*DOC_KEYS, F.explode("lines").alias("line"))
    pieces = F.split(F.col("line"), " by ", -1)
    rest = F.get(pieces, 1)
    has_comma = rest.contains(",")
    author = F.when(has_comma, F.regexp_extract(rest, r"^(.*),", 1)).otherwise(rest)
    relationship = F.when(has_comma, F.trim(F.substring_index(rest, ",", -1)))
    return (exploded.where(F.size(pieces) == 2)
            .select(*DOC_KEYS,
                    strip_spaces(F.get(pieces, 0)).alias("companion_bill_id"),
                    F.trim(author).alias("author"),
                    relationship.alias("relationship")))


def _vote_count(col: Column) -> Column:
    """A vote attribute as a long; 0 when missing or blank."""
    return F.coalesce(F.nullif(F.trim(col), F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def shred_committees(valid: DataFrame) -> DataFrame:
    """One row per child of ``committees`` with status and votes.  Needs part ``committees``."""
    def tagged(tag: str) -> Column:
        return F.transform(_arr(F.col(f"doc.committees.{tag}")), lambda c: F.struct(
            F.lit(tag).alias("chamber"),
            F.coalesce(c["_name"], F.lit("")).alias("name"),
            F.coalesce(c["_status"], F.lit("")).alias("status"),
            _vote_count(c["_ayeVotes"]).alias("aye_votes"),
            _vote_count(c["_nayVotes"]).alias("nay_votes"),
            _vote_count(c["_presentNotVotingVotes"]).alias("present_votes"),
            _vote_count(c["_absentVotes"]).alias("absent_votes")))
    per_doc = valid.select(*DOC_KEYS, F.concat(tagged("house"), tagged("senate"), tagged("joint")).alias("c")).distinct()
    return per_doc.select(*DOC_KEYS, F.inline("c"))


# Version lists under billtext/docTypes and the type each one reports.
VERSION_TYPES = [("bill", "Bill"), ("analysis", "Analysis"), ("fiscalNote", "Fiscal Note")]


def _version_struct(label: str):
    """Element function turning the i-th version of a list into a row."""
    def row(v: Column, i: Column) -> Column:
        return F.struct(
            F.lit(label).alias("type"),
            (i + 1).cast("bigint").alias("text_order"),
            v["versionDescription"].alias("description"),
            v["WebHTMLURL"].alias("html_url"),
            v["WebPDFURL"].alias("pdf_url"),
            v["FTPHTMLURL"].alias("ftp_html_url"),
            v["FTPPDFURL"].alias("ftp_pdf_url"))
    return row


def version_rows(doc: Column) -> Column:
    """All versions of a parsed document as one array of structs, in list order."""
    return F.concat(*[F.transform(_arr(doc["billtext"]["docTypes"][tag]["versions"]["version"]), _version_struct(label))
                      for tag, label in VERSION_TYPES])


def shred_versions(valid: DataFrame) -> DataFrame:
    """One row per bill text, analysis and fiscal-note version.  Needs part ``billtext``."""
    return (valid.select(*DOC_KEYS, F.inline(version_rows(F.col("doc"))))
            .distinct())


def bill_headers(valid: DataFrame) -> DataFrame:
    """Caption and the last action split into date, chamber letter and text.

    Needs parts ``caption, lastaction``.  A last action of fewer than two
    space-separated parts gives no row.
    """
    parts = F.split(F.col("doc.lastaction"), " ", 3)
    return (valid.where(F.size(parts) >= 2)
            .select(*DOC_KEYS,
                    F.col("doc.caption._VALUE").alias("caption"),
                    F.col("doc.caption._version").alias("caption_version"),
                    F.get(parts, 0).alias("last_action_date"),
                    F.get(parts, 1).alias("last_action_chamber"),
                    F.get(parts, 2).alias("last_action"))
            .distinct())


def bill_links(valid: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The standard page links of every bill seen in the documents."""
    keys = valid.select("bill_id", "leg_id").distinct()
    return keys.select("bill_id", "leg_id", *[
        bill_page_link(base_url, page, "leg_id", "bill_id").alias(name) for name, page in BILL_PAGES])
