"""Event-time parsing. Every parse is gated by a shape pattern, so malformed
text yields NULL instead of an error under ANSI mode, and timestamps are read
with an explicit offset so the result does not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of the event-time texts the feeds carry.
SQL_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"          # 2024-02-03 08:15:00
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"              # 2024-02-03T08:15:00Z
CLF_TIME = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z"  # 03/Feb/2024:08:15:00 +0000
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def leading_date(c: Column) -> Column:
    """The date in the first ten characters when they form a valid yyyy-MM-dd date."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def sql_datetime_utc(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC."""
    return F.when(c.rlike(SQL_DATETIME),
                  F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def iso_utc(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' read as UTC."""
    return F.when(c.rlike(ISO_UTC),
                  F.try_to_timestamp(F.concat(F.substring(c, 1, 19), F.lit(" +0000")),
                                     F.lit("yyyy-MM-dd'T'HH:mm:ss Z")))


def clf_time(c: Column) -> Column:
    """Combined-log-format 'dd/MMM/yyyy:HH:mm:ss Z' with its offset applied."""
    return F.when(c.rlike(CLF_TIME), F.try_to_timestamp(c, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def clf_local_date(c: Column) -> Column:
    """The local calendar date written in a combined-log-format time (zone ignored)."""
    head = F.substring(c, 1, 11)
    return F.when(c.rlike(CLF_TIME), F.try_to_date(head, "dd/MMM/yyyy"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` containing the instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)
