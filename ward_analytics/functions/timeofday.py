"""Times of day stored as text, instants built from a date plus a time, hour counts.

The extract keeps a day (``timestamp_ntz`` at midnight) and a time of day (text,
normally ``HH:mm:ss``) in separate columns. An *instant* is the day plus the
time. Text is trimmed of spaces; a blank time means midnight; a one-digit hour
(``9:05:00``) is accepted. Text that is not a valid time gives NULL rather than
failing the whole job.

Hours between two instants count the hour boundaries crossed (24 per calendar
day plus the difference of the clock hours), so 10:59 to 11:01 is one hour and
10:00 to 10:59 is none. Everything works on ``timestamp_ntz`` and is therefore
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day as the extract writes it: hours 0-23 with one or two digits,
# then two-digit minutes and seconds.
TIME_TEXT = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# The strict form: zero-padded HH:mm:ss with hours 00-23 and minutes, seconds 00-59.
WELL_FORMED_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day_seconds(text: Column | str) -> Column:
    """Seconds after midnight of a time text; blank is 0, NULL or invalid text is NULL."""
    t = F.trim(_col(text))
    # Counted from the end, as only the hour may have one digit; every row pays for this, and cutting is cheaper than splitting.
    secs = F.substring_index(t, ":", 1).cast("int") * 3600 + F.substring(t, -5, 2).cast("int") * 60 + F.substring(t, -2, 2).cast("int")
    return F.when(t == "", F.lit(0)).when(t.rlike(TIME_TEXT), secs)


def instant(day: Column | str, time_text: Column | str) -> Column:
    """The ``timestamp_ntz`` instant of a day plus a time of day; NULL if either is NULL."""
    secs = time_of_day_seconds(time_text)
    zero = F.lit(0)
    return _col(day) + F.make_dt_interval(zero, zero, zero, secs.cast("decimal(18,6)"))


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Signed number of hour boundaries crossed from ``start`` to ``end`` (bigint)."""
    a, b = _col(start), _col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * 24 + F.hour(b).cast("long") - F.hour(a).cast("long")


def is_well_formed_time(text: Column | str) -> Column:
    """True for exactly zero-padded ``HH:mm:ss`` text; NULL for NULL."""
    return _col(text).rlike(WELL_FORMED_TIME)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a date or datetime, without any time-zone conversion."""
    if hasattr(value, "hour"):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d") + " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A ``date`` literal from a date or datetime."""
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as an exact decimal, whatever the session time zone."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
