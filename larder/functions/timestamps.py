"""Modification-time parsing, free of the session time zone.

Accepted forms, tried in order:

1. ISO-8601 date and time with ``T``, optional fraction, optional ``Z`` or
   ``+hh:mm`` offset.  The offset is dropped and the wall-clock time kept.
2. A decimal number: seconds since 1970-01-01 00:00:00 UTC, fraction kept and
   rounded to milliseconds; values outside years 1 to 9999 give NULL.
3. ``YYYY-MM-DD HH:MM:SS`` with an optional fraction.

Text fractions are cut to milliseconds.  Everything stays in
``timestamp_ntz``, so no session zone can move a value into another month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import trim_ws

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
SPACED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
#: Characters of epoch text: sign, digits and one decimal point.
EPOCH_CHARS = "+-0123456789."

#: Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

#: Stand-in day and month for rows without a usable time.
EPOCH_DATE = "1970-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_millis(ts: Column) -> Column:
    """Cut a ``timestamp_ntz`` to whole milliseconds, without any time zone."""
    micros = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", -(micros % F.lit(1000)), ts)


def _from_epoch(text: Column) -> Column:
    seconds = F.when((F.length(text) > 0) & (F.translate(text, EPOCH_CHARS, "") == ""), text.try_cast("decimal(38,18)"))
    millis = F.round(seconds * F.lit(1000), 0)
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    origin = F.lit(EPOCH_DATE + " 00:00:00").cast("timestamp_ntz")
    return F.when(in_range, F.timestamp_add("MILLISECOND", millis.cast("bigint"), origin))


def parse_timestamp(c: Column | str) -> Column:
    """First successful reading of the text as a ``timestamp_ntz``, else NULL.

    The pattern check admits only the accepted text forms; the cast then
    validates the calendar (``02-30`` fails) and, for ISO text, drops the
    offset while keeping the wall-clock time.
    """
    t = trim_ws(c)
    return F.coalesce(
        F.when(t.rlike(ISO_PATTERN), _to_millis(t.try_cast("timestamp_ntz"))),
        _from_epoch(t),
        F.when(t.rlike(SPACED_PATTERN), _to_millis(t.try_cast("timestamp_ntz"))),
    )


def day_bucket(ts: Column | str) -> Column:
    """The timestamp's date, or 1970-01-01 when it is NULL."""
    return F.coalesce(F.to_date(_col(ts)), F.lit(EPOCH_DATE).cast("date"))


def month_bucket(ts: Column | str) -> Column:
    """First day of the timestamp's month, or 1970-01-01 when it is NULL."""
    return F.coalesce(F.trunc(F.to_date(_col(ts)), "month"), F.lit(EPOCH_DATE).cast("date"))
