"""Bill ids and session codes as column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-shaped bill id: letters, then a number.
BILL_ID_SHAPE = r"^([A-Za-z]+)([0-9]+)\z"


def strip_spaces(col: Column | str) -> Column:
    """Remove every space: ``HB 12`` gives ``HB12``."""
    return F.replace(F.col(col) if isinstance(col, str) else col, F.lit(" "), F.lit(""))


def split_bill_attribute(attr: Column | str) -> tuple[Column, Column]:
    """Split a document's bill attribute into ``(bill_id, leg_id)``.

    ``89(R) HB 3`` gives ``HB3`` and ``89R``; ``89(2) SJR 14`` gives ``SJR14``
    and ``892``.  The attribute must hold exactly one ``") "``; otherwise both
    parts are NULL.
    """
    attr = F.col(attr) if isinstance(attr, str) else attr
    parts = F.split(attr, r"\) ", -1)
    ok = F.size(parts) == 2
    leg_id = F.when(ok, F.replace(F.get(parts, 0), F.lit("("), F.lit("")))
    bill_id = F.when(ok, strip_spaces(F.get(parts, 1)))
    return bill_id, leg_id


def bill_prefix(col: Column | str) -> Column:
    """Leading letters of an id (``''`` when there are none)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(col, r"^([A-Za-z]*)", 1)


def bill_number(col: Column | str) -> Column:
    """The digits that follow the leading letters, as a long; NULL if absent."""
    col = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(col, r"^[A-Za-z]*([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def legislature_number(leg_id: Column | str) -> Column:
    """The legislature number of a session code: ``89R`` and ``891`` give ``89``."""
    leg_id = F.col(leg_id) if isinstance(leg_id, str) else leg_id
    return F.substring(leg_id, 1, 2)


def session_code_from_name(name: Column | str) -> Column:
    """Session code from a dataset's session name.

    ``89th Legislature Regular Session`` gives ``89R``;
    ``89th Legislature 2 Special Session`` gives ``892``.  Any ordinal suffix
    is accepted.  A name that fits neither form gives NULL.
    """
    name = F.col(name) if isinstance(name, str) else name
    number = F.regexp_extract(name, r"^(\d+)", 1)
    special = F.regexp_extract(name, r"(\d)\D* Special Session", 1)
    return (F.when(number == "", F.lit(None).cast("string"))
            .when(name.contains("Regular Session"), F.concat(number, F.lit("R")))
            .when(special != "", F.concat(number, special)))


def chamber_of_bill(bill_id: Column | str) -> Column:
    """``House`` for ids starting with ``H``, otherwise ``Senate``."""
    bill_id = F.col(bill_id) if isinstance(bill_id, str) else bill_id
    return F.when(bill_id.startswith("H"), F.lit("House")).otherwise(F.lit("Senate"))


def decode_chamber_letter(letter: Column | str) -> Column:
    """``H``, ``S``, ``J``, ``E`` to House, Senate, Joint, Executive; else Unknown."""
    letter = F.col(letter) if isinstance(letter, str) else letter
    return (F.when(letter == "H", "House").when(letter == "S", "Senate")
            .when(letter == "J", "Joint").when(letter == "E", "Executive")
            .otherwise("Unknown"))


def decode_chamber_tag(tag: Column | str) -> Column:
    """Committee element tag ``house``/``senate`` to House/Senate; else Unknown."""
    tag = F.col(tag) if isinstance(tag, str) else tag
    return F.when(tag == "house", "House").when(tag == "senate", "Senate").otherwise("Unknown")


def agenda_session_code(leg_id: Column | str) -> Column:
    """Agenda rows carry ``89`` for a regular session; give it the full code ``89R``.

    Special sessions (``891``) already carry their full code.
    """
    leg_id = F.col(leg_id) if isinstance(leg_id, str) else leg_id
    return F.when(F.length(leg_id) == 2, F.concat(leg_id, F.lit("R"))).otherwise(leg_id)
