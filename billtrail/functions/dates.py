"""Dates, times and the free-text meeting times, as column expressions.

Text timestamps are split with a regular expression and assembled with
``try_make_timestamp_ntz``, so parsing never depends on the session time zone
and an impossible date gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_mdy(col: Column | str) -> Column:
    """``M/D/YYYY`` (one or two digit month and day) to a date; else NULL."""
    col = _c(col)
    m = F.regexp_extract(col, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 1)
    d = F.regexp_extract(col, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 2)
    y = F.regexp_extract(col, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3)
    ts = F.try_make_timestamp_ntz(y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(m != "", ts.cast("date"))


def parse_mmddyyyy(col: Column | str) -> Column:
    """``MM/DD/YYYY`` (two-digit month and day) to a date; else NULL."""
    col = _c(col)
    return F.when(col.rlike(r"^\d{2}/\d{2}/\d{4}$"), parse_mdy(col))


def pad_mdy(col: Column | str) -> Column:
    """Rewrite an ``M/D/YYYY`` date as ``MM/DD/YYYY``; other text stays as is."""
    col = _c(col)
    return F.coalesce(F.date_format(parse_mdy(col), "MM/dd/yyyy"), col)


def parse_us_timestamp(col: Column | str, seconds: bool) -> Column:
    """``M/D/YYYY h:mm[:ss] AM|PM`` to a zone-less timestamp; else NULL.

    ``seconds`` selects whether the seconds field is required.  Hours run
    from 1 to 12, as on a 12-hour clock.
    """
    col = _c(col)
    sec = r":(\d{2})" if seconds else r"()"
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})" + sec + r" ([AaPp][Mm])$"

    def part(i: int) -> Column:
        return F.regexp_extract(col, pattern, i)

    hour12 = part(4).try_cast("int")
    pm = F.upper(part(7)) == "PM"
    hour = F.when((hour12 >= 1) & (hour12 <= 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    second = part(6).try_cast("int") if seconds else F.lit(0)
    ts = F.try_make_timestamp_ntz(part(3).try_cast("int"), part(1).try_cast("int"),
                                  part(2).try_cast("int"), hour, part(5).try_cast("int"), second)
    return F.when(part(1) != "", ts)


def observation_minute(ts: Column | str) -> Column:
    """Truncate an observation time to its minute, keeping it zone-less."""
    ts = _c(ts)
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def meeting_clock_and_label(time: Column | str) -> tuple[Column, Column]:
    """Free-text meeting time to a clock time and a display label.

    The first matching rule wins; only the last two ignore case.

    - contains ``Canceled/see``: the first 8 characters without parentheses,
      labelled ``Canceled - <clock>``
    - equals ``30 minutes``: 12:00 PM, ``30 minutes after session``
    - contains ``upon adjournment``: 5:00 PM, ``Upon adjournment``
    - contains ``upon final``: 6:00 PM, ``Upon final adjournment``
    - contains ``during reading``: 2:00 PM, ``During reading & referral``
    - contains ``upon lunch`` in any case: 1:00 PM, ``Upon lunch``
    - contains ``upon`` in any case: 1:00 PM, the text unchanged
    - anything else is both clock and label.
    """
    time = _c(time)
    lowered = F.lower(time)
    canceled = F.regexp_replace(F.substring(time, 1, 8), r"[()]", "")
    rules = [
        (time.contains("Canceled/see"), canceled, F.concat(F.lit("Canceled - "), canceled)),
        (time == "30 minutes", F.lit("12:00 PM"), F.lit("30 minutes after session")),
        (time.contains("upon adjournment"), F.lit("5:00 PM"), F.lit("Upon adjournment")),
        (time.contains("upon final"), F.lit("6:00 PM"), F.lit("Upon final adjournment")),
        (time.contains("during reading"), F.lit("2:00 PM"), F.lit("During reading & referral")),
        (lowered.contains("upon lunch"), F.lit("1:00 PM"), F.lit("Upon lunch")),
        (lowered.contains("upon"), F.lit("1:00 PM"), time),
    ]
    clock = label = None
    for cond, clk, lab in rules:
        clock = F.when(cond, clk) if clock is None else clock.when(cond, clk)
        label = F.when(cond, lab) if label is None else label.when(cond, lab)
    return clock.otherwise(time), label.otherwise(time)


def meeting_datetime(date: Column | str, clock: Column) -> Column:
    """Meeting date (``M/D/YYYY``) plus trimmed clock time as a timestamp."""
    return parse_us_timestamp(F.concat(_c(date), F.lit(" "), F.trim(clock)), seconds=False)
