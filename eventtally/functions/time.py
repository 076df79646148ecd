"""Event-time parsing and minute buckets as built-in column expressions.

Buckets are computed from epoch microseconds, so they are UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000

# Date-time forms accepted in log messages: seconds, an optional fraction, then Z or an offset.
LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# Date-time form accepted at ingest: as above, but only the UTC designator Z.
INGEST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text, pattern: str = LOG_TIME_PATTERN) -> Column:
    """The instant of an ISO date-time text, or null when its form or calendar is wrong.

    The form is checked first, since a cast alone would take bare dates and years; the cast
    then rejects impossible dates such as 30 February. Fractions are truncated to microseconds.
    """
    t = _col(text)
    return F.when(t.rlike(pattern), t.try_cast("timestamp"))


def floor_to(ts, unit_us: int) -> Column:
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def minute_of(ts) -> Column:
    """Floor a timestamp to its UTC minute."""
    return floor_to(ts, MINUTE_US)


def hour_of(ts) -> Column:
    """Floor a timestamp to its UTC hour."""
    return floor_to(ts, HOUR_US)


DAY_US = 86_400_000_000


def bucket_text(bucket) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:00.000Z`` of a timestamp's UTC minute, so that text order
    equals time order. It is built from epoch arithmetic (days since 1970 and the minute of
    the day), so it is UTC whatever the session zone."""
    us = F.unix_micros(_col(bucket))
    days = F.floor(us / F.lit(DAY_US)).cast("int")
    of_day = F.pmod(us, F.lit(DAY_US))
    hour = F.floor(of_day / F.lit(HOUR_US)).cast("int")
    minute = F.floor(F.pmod(of_day, F.lit(HOUR_US)) / F.lit(MINUTE_US)).cast("int")
    date = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")
    text = F.concat(date, F.lit("T"), F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(minute.cast("string"), 2, "0"), F.lit(":00.000Z"))
    return F.when(us.isNotNull(), text)


def bucket_from_text(text) -> Column:
    """Read an ISO minute text back as a UTC timestamp."""
    return _col(text).try_cast("timestamp")


def minute_bucket_or_fail(occurred_text, event_id) -> Column:
    """Minute of a counted event's time; fails the job when the time cannot be read.

    Only counted copies reach this expression, so a bad time on a discarded copy is harmless.
    """
    ts = parse_time(occurred_text)
    message = F.concat(F.lit("unreadable occurredAt on counted event "), F.coalesce(_col(event_id), F.lit("<null>")),
                       F.lit(": "), F.coalesce(_col(occurred_text), F.lit("<null>")))
    return F.when(ts.isNull(), F.raise_error(message).cast("timestamp")).otherwise(minute_of(ts))
