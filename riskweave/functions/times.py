"""Time columns.

Event times are epoch text whose first ten characters are whole seconds
(millisecond values are cut). Application times are ``yyyy-MM-dd`` (midnight)
or ``yyyy-MM-dd HH:mm:ss`` text in UTC. All arithmetic is on epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_FULL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def valid_event_time(raw: Column) -> Column:
    """True when the first ten characters of the event time are ASCII digits."""
    return F.coalesce(raw.rlike("^[0-9]{10}"), F.lit(False))


def event_seconds(raw: Column) -> Column:
    """Whole epoch seconds of an event time text, NULL when the text is not valid."""
    return F.when(valid_event_time(raw), F.substring(raw, 1, 10).cast("bigint"))


def apply_timestamp(text: Column) -> Column:
    """Application time as a timestamp; a bare date means midnight, anything else is NULL.

    Only the exact forms ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss`` with a real
    calendar date and time are read; other separators, outer spaces and
    impossible days give NULL.
    """
    full = (
        F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit(" 00:00:00")))
        .when(text.rlike(_DATE_TIME), text)
    )
    return F.try_to_timestamp(full, F.lit(_FULL_FORMAT))


def apply_seconds(text: Column) -> Column:
    """UTC epoch seconds of an application time, NULL when unreadable."""
    return F.unix_seconds(apply_timestamp(text))


def full_datetime_seconds(text: Column) -> Column:
    """Epoch seconds of text in exactly the full date-time form; a bare date gives NULL."""
    return F.unix_seconds(
        F.try_to_timestamp(F.when(text.rlike(_DATE_TIME), text), F.lit(_FULL_FORMAT))
    )


def seconds_to_text(seconds: Column) -> Column:
    """Epoch seconds written as ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC)."""
    return F.date_format(F.timestamp_seconds(seconds), _FULL_FORMAT)


def utc_day(seconds: Column) -> Column:
    """UTC day number of an epoch second."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def whole_days(later_seconds: Column, earlier_seconds: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (minus one second gives -1)."""
    return F.floor((later_seconds - earlier_seconds) / F.lit(SECONDS_PER_DAY)).cast("bigint")
