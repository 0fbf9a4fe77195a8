"""Readers for the bulk data set's JSON documents.

Input is a DataFrame of documents with a ``content`` text column (one JSON
document per row, as landed).  Parsing is ``from_json`` with a declared
schema; nested lists become rows with ``explode``/``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L = T.StringType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ROLL_CALL_DOC = _struct(("roll_call", _struct(
    ("roll_call_id", L), ("bill_id", L), ("date", S), ("desc", S),
    ("votes", T.ArrayType(_struct(("people_id", L), ("vote_id", L), ("vote_text", S)))))))


def read_roll_calls(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per member vote, with the roll call's bill, date and description.

    ``keep`` names columns of ``docs`` to carry along, here and in the other readers.
    """
    rc = F.from_json(F.col("content"), ROLL_CALL_DOC)["roll_call"]
    calls = docs.select(*keep, rc.alias("rc"))
    return (calls.select(*keep, F.col("rc.roll_call_id").alias("roll_call_id"),
                         F.col("rc.bill_id").alias("legiscan_bill_id"),
                         F.col("rc.date").alias("date"), F.col("rc.desc").alias("desc"),
                         F.explode("rc.votes").alias("v"))
            .select(*keep, "roll_call_id", "legiscan_bill_id", "date", "desc",
                    F.col("v.people_id").alias("legiscan_people_id"),
                    F.col("v.vote_id").alias("vote_id"), F.col("v.vote_text").alias("vote_text")))


BILL_DOC = _struct(("bill", _struct(
    ("bill_id", L), ("change_hash", S),
    ("session", _struct(("session_id", L), ("session_tag", S), ("session_title", S), ("session_name", S))),
    ("url", S), ("status", L), ("status_date", S), ("bill_number", S), ("bill_type", S),
    ("body", S), ("current_body", S), ("title", S), ("description", S),
    ("committee", _struct(("committee_id", L), ("name", S))))))

BULK_BILL_COLUMNS = ["legiscan_bill_id", "change_hash", "session_id", "session_tag", "session_title",
                     "session_name", "url", "status", "status_date", "bill_number", "bill_type", "body",
                     "current_body", "title", "description", "committee_id", "committee_name"]


def read_bulk_bills(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat bill rows; the committee fields are NULL when ``committee`` is empty or missing.

    An empty list where an object is expected parses as a NULL struct, so the
    row is kept.
    """
    b = F.from_json(F.col("content"), BILL_DOC)["bill"]
    parsed = docs.select(*keep, b.alias("b"))
    return parsed.select(
        *keep, F.col("b.bill_id").alias("legiscan_bill_id"), F.col("b.change_hash").alias("change_hash"),
        *[F.col(f"b.session.{c}").alias(c) for c in ("session_id", "session_tag", "session_title", "session_name")],
        *[F.col(f"b.{c}").alias(c) for c in ("url", "status", "status_date", "bill_number", "bill_type",
                                               "body", "current_body", "title", "description")],
        F.col("b.committee.committee_id").alias("committee_id"),
        F.col("b.committee.name").alias("committee_name"))


PERSON_FIELDS: list[tuple[str, T.DataType]] = [
    ("people_id", L), ("person_hash", S), ("party", S), ("role", S), ("name", S), ("first_name", S),
    ("middle_name", S), ("last_name", S), ("suffix", S), ("nickname", S), ("district", S),
    ("votesmart_id", L), ("ballotpedia", S)]
PERSON = _struct(*PERSON_FIELDS)
LISTED_PERSON = _struct(*[f for f in PERSON_FIELDS if f[0] != "nickname"])
PEOPLE_DOC = _struct(("person", PERSON), ("status", S),
                     ("sessionpeople", _struct(("people", T.ArrayType(LISTED_PERSON)))))


def read_people(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """People rows from single-person documents and session people lists.

    A list entry has no nickname.  One row per ``people_id`` (and ``keep``),
    preferring the single-person form, then the smallest row.
    """
    parsed = docs.select(*keep, F.from_json(F.col("content"), PEOPLE_DOC).alias("d"))
    names = [n for n, _ in PERSON_FIELDS]
    single = (parsed.where(F.col("d.person").isNotNull())
              .select(*keep, F.lit(0).alias("_form"), *[F.col(f"d.person.{n}").alias(n) for n in names]))
    listed = (parsed.select(*keep, F.explode("d.sessionpeople.people").alias("p"))
              .select(*keep, F.lit(1).alias("_form"),
                      *[(F.col(f"p.{n}") if n != "nickname" else F.lit(None).cast("string")).alias(n)
                        for n in names]))
    both = single.unionByName(listed).where(F.col("people_id").isNotNull())
    best = both.groupBy(*keep, "people_id").agg(F.min(F.struct("_form", *[n for n in names if n != "people_id"])).alias("r"))
    return best.select(*keep, "people_id", *[F.col(f"r.{n}").alias(n) for n in names if n != "people_id"])


# Child lists of a bulk bill document, each a list of objects.
BULK_CHILDREN = ["progress", "referrals", "calendar", "amendments", "supplements", "votes", "texts", "subjects",
                 "history", "sponsors"]


def read_bulk_children(docs: DataFrame, child: str, element_schema: T.StructType | None = None) -> DataFrame:
    """One row per element of a bill document's ``child`` list, keyed by ``legiscan_bill_id``.

    Without ``element_schema`` each element arrives as ``fields``, a map of
    its keys to their values as text, so lists whose members differ in shape
    load without loss; with a schema the element's fields become columns.
    ``position`` is the element's 0-based place in its list.
    """
    if child not in BULK_CHILDREN:
        raise ValueError(f"unknown child list {child!r}; expected one of {BULK_CHILDREN}")
    element = element_schema or T.MapType(S, S)
    doc = _struct(("bill", _struct(("bill_id", L), (child, T.ArrayType(element)))))
    parsed = docs.select(F.from_json(F.col("content"), doc)["bill"].alias("b"))
    rows = parsed.select(F.col("b.bill_id").alias("legiscan_bill_id"),
                         F.posexplode(F.col(f"b.{child}")).alias("position", "e"))
    if element_schema is None:
        return rows.select("legiscan_bill_id", F.col("position").cast("bigint").alias("position"),
                           F.col("e").alias("fields"))
    return rows.select("legiscan_bill_id", F.col("position").cast("bigint").alias("position"),
                       *[F.col(f"e.{f.name}").alias(f.name) for f in element_schema.fields])


DATASET_LIST_DOC = _struct(("datasetlist", T.ArrayType(_struct(
    ("session_id", L), ("session_tag", S), ("session_name", S), ("session_title", S), ("year_start", L),
    ("dataset_hash", S), ("dataset_date", S), ("access_key", S)))))


def read_dataset_list(docs: DataFrame) -> DataFrame:
    """The bulk data set's catalogue: one row per listed session data set."""
    parsed = docs.select(F.from_json(F.col("content"), DATASET_LIST_DOC)["datasetlist"].alias("l"))
    return parsed.select(F.inline("l"))
