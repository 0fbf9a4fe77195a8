"""Committee names, video titles, name lists and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def committee_display_name(col: Column | str) -> Column:
    """Committee name trimmed, with ``&`` written as ``and``."""
    return F.replace(F.trim(_c(col)), F.lit("&"), F.lit("and"))


def committee_key(col: Column | str) -> Column:
    """Matching key of a committee name: ``&`` as ``and``, lower case, only a-z0-9.

    ``Ways & Means`` and ``ways and means `` share the key ``waysandmeans``.
    """
    return F.regexp_replace(F.lower(F.replace(_c(col), F.lit("&"), F.lit("and"))), r"[^a-z0-9]", "")


# Trailing part marker of a hearing video title, such as `` (Part II)``.
PART_SUFFIX = r" \(Part ([IVXLCDM]+)\)$"
SENATE_PREFIX = r"^Senate Committee on "


def video_program(program: Column | str, chamber: Column | str,
                  replace_ampersand: bool = True) -> tuple[Column, Column]:
    """Clean a hearing video title; returns ``(program_clean, part)``.

    ``&`` becomes ``and``, a leading ``Senate Committee on `` is removed for
    the Senate, and a trailing `` (Part <numeral>)`` is removed; the numeral
    is returned as ``part`` (NULL when absent).
    """
    program, chamber = _c(program), _c(chamber)
    text = F.replace(program, F.lit("&"), F.lit("and")) if replace_ampersand else program
    text = F.when(chamber == "Senate", F.regexp_replace(text, SENATE_PREFIX, "")).otherwise(text)
    part = F.regexp_extract(text, PART_SUFFIX, 1)
    return F.regexp_replace(text, PART_SUFFIX, ""), F.when(part != "", part)


def split_names(col: Column | str) -> Column:
    """Pipe-separated names as an array: each trimmed, blanks dropped.

    A NULL list gives an empty array, so concatenating lists never turns NULL.
    """
    parts = F.split(F.coalesce(_c(col), F.lit("")), r"\|", -1)
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def hyperlink(url: Column | str, label: Column | str) -> Column:
    """Spreadsheet ``=HYPERLINK("url", "label")``; NULL when either part is NULL.

    Quotes inside the label are doubled so the formula stays valid.
    """
    label = F.replace(_c(label), F.lit('"'), F.lit('""'))
    return F.concat(F.lit('=HYPERLINK("'), _c(url), F.lit('", "'), label, F.lit('")'))


# Pages of the bill lookup site, by output column.
BILL_PAGES = [
    ("history", "History.aspx"),
    ("text", "Text.aspx"),
    ("actions", "Actions.aspx"),
    ("companions", "Companions.aspx"),
    ("amendments", "Amendments.aspx"),
    ("authors", "Authors.aspx"),
    ("sponsors", "Sponsors.aspx"),
    ("captions", "Captions.aspx"),
    ("bill_stages", "BillStages.aspx"),
]

DEFAULT_BASE_URL = "https://capitol.example/BillLookup/"


def bill_page_link(base_url: str, page: str, leg_id: Column | str, bill_id: Column | str) -> Column:
    """``<base_url><page>?LegSess=<leg_id>&Bill=<bill_id>``."""
    return F.concat(F.lit(f"{base_url}{page}?LegSess="), _c(leg_id), F.lit("&Bill="), _c(bill_id))


def plain_text(col: Column | str) -> Column:
    """Text trimmed, with each stretch of white space as one space; blank text is NULL."""
    return F.nullif(F.trim(F.regexp_replace(_c(col), r"\s+", " ")), F.lit(""))
