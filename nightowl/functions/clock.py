"""Post dates and post times read from a trimmed time line.

A time line is ``T <date> <clock>``. The hour histograms never look at the
date, but date-aware jobs need it: the second whitespace token is a POST DATE
when it is an ISO ``yyyy-MM-dd`` in ASCII digits that exists in the calendar
(year 0001 or later). A POST TIME also needs the third token to be a clock
``H:mm`` or ``H:mm:ss`` in ASCII digits (hour 0-23, minutes and seconds
00-59, a missing second read as 0). Times carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightowl.functions.text import NON_WHITESPACE_CLASS, WHITESPACE_CLASS, leading_token

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
# A time line whose second token has the form of a date and whose third is a clock.
_DATE_AND_CLOCK = (
    rf"\A{NON_WHITESPACE_CLASS}+{WHITESPACE_CLASS}+(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    rf"{WHITESPACE_CLASS}+{_CLOCK}(?!{NON_WHITESPACE_CLASS})"
)


def post_date_of(time_line: Column) -> Column:
    """The POST DATE of a trimmed time line, or null."""
    second = leading_token(time_line, 2)
    parsed = F.try_to_date(second, "yyyy-MM-dd")
    return F.when(second.rlike(_ISO_DATE) & (F.substring(second, 1, 4) != "0000"), parsed)


def post_time_of(time_line: Column) -> Column:
    """The POST TIME (TIMESTAMP_NTZ) of a trimmed time line, or null."""
    stamp = F.concat_ws(" ", leading_token(time_line, 2), leading_token(time_line, 3))
    return F.when(time_line.rlike(_DATE_AND_CLOCK), stamp.try_cast("timestamp_ntz"))


def seconds_of(time: Column) -> Column:
    """Seconds from 1970 to a TIMESTAMP_NTZ by its own clock, whatever the session's time zone."""
    day = F.unix_date(time.cast("date")).cast("bigint")
    return day * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
